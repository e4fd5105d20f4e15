"""Load jobs: decode and transform stages, batch and streaming loads, merges and archives.

Every job takes the folder holding the tables (``sf_dir``) and returns a DataFrame; jobs
that write do so under a fresh run folder (see :mod:`topicland.sources.workspace`) and
return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicland.functions.time import utc_day
from topicland.operators import joins, records, targets, transforms
from topicland.plans import pipeline
from topicland.plans.reports import read_messages, read_table
from topicland.schemas import COORDINATES, MESSAGE, RECORD, STAMP_COLUMN
from topicland.sources import tables, topic, workspace
from topicland.streaming import runner

# The clock the encode stages use unless told otherwise (epoch ms of 2025-02-25T12:58:49Z).
FIXED_CLOCK = 1740488329000

LANDING = "orbit_landing"
WIDE = "orbit_landing_wide"
SLIM = "orbit_slim"
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value binary, verdict string"


def _columns(spark: SparkSession, sf_dir: str, table: str) -> list[targets.TableColumn]:
    return targets.table_columns(read_table(spark, sf_dir, "target_columns"), table)


def load_target(spark: SparkSession, sf_dir: str, run: str, table: str, **kw) -> pipeline.LoadTarget:
    """A load into ``table`` (defined in ``sf_dir``'s target_columns) under the run folder, with a quarantine."""
    return pipeline.LoadTarget(
        table=f"{run}/{table}",
        columns=_columns(spark, sf_dir, table),
        quarantine=f"{run}/quarantine",
        **kw,
    )


def read_target(spark: SparkSession, target: pipeline.LoadTarget) -> DataFrame:
    """The rows of a load's table, read back with its declared columns."""
    carried = [MESSAGE[c] for c in target.carry]
    schema = StructType(carried + list(targets.target_schema(target.columns).fields))
    return tables.read_table(spark, target.table, schema)


def stream_source(spark: SparkSession, sf_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The topic table of ``sf_dir`` read as a stream of fetched records.

    A file is one task of a file stream; each micro-batch is spread round-robin over the
    cluster's cores before the JSON work. (A Kafka source splits offset ranges itself, with
    its ``minPartitions`` option, and needs no such shuffle.)
    """
    options = {"pathGlobFilter": "messages.parquet", "maxFilesPerTrigger": str(files_per_batch)}
    stream = topic.read_topic(spark, fmt="parquet", path=sf_dir, options=options, streaming=True)
    return stream.repartition(spark.sparkContext.defaultParallelism)


# --- stages of the load ------------------------------------------------------------------


def json_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decoded records of the distinct good messages, with the record class's defaults."""
    return records.decode_json(read_messages(spark, sf_dir))


def project_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The enrichment projection of the decoded records: the nested block set to NULL."""
    return transforms.project(json_decode(spark, sf_dir), carry=COORDINATES)


def processing_time_stamp(spark: SparkSession, sf_dir: str, at_millis: int | None = None) -> DataFrame:
    """Projected records with ``flinked_at``, the processing time in epoch ms (or ``at_millis``)."""
    projected = project_fields(spark, sf_dir).drop("ase_internal")
    return transforms.stamp(projected, STAMP_COLUMN, at_millis)


def conform_to_table(spark: SparkSession, sf_dir: str, table: str = LANDING) -> DataFrame:
    """The load's flattened rows fitted to a target table's columns."""
    enriched = transforms.enrich(json_decode(spark, sf_dir))
    flat = transforms.flatten(enriched, sep="_")
    return targets.conform(flat, _columns(spark, sf_dir, table))


def target_table_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every target table definition checked against the record and the naming rule."""
    return targets.check_targets(read_table(spark, sf_dir, "target_columns"))


def json_encode(spark: SparkSession, sf_dir: str, at_millis: int = FIXED_CLOCK) -> DataFrame:
    """Each enriched record (block carried through, fixed clock) as one compact JSON message."""
    enriched = transforms.enrich(
        json_decode(spark, sf_dir), keep=[f.name for f in RECORD.fields], at_millis=at_millis, carry=COORDINATES
    )
    return transforms.encode_record(enriched, carry=COORDINATES)


def encode_decode_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether decoding the encoded record gives back the decoded record, per good message."""
    fields = RECORD.fieldNames()
    decoded = json_decode(spark, sf_dir).select(*COORDINATES, F.struct(*fields).alias("decoded"), *fields)
    encoded = transforms.encode_record(decoded, carry=[*COORDINATES, "decoded"], columns=fields)
    encoded = encoded.withColumn("value", F.col("value").cast("binary"))
    again = records.classify(encoded, keep=[*COORDINATES, "decoded"])  # the record travels with its text
    same = F.col("verdict") == "ok"
    for name in fields:
        same = same & F.col(f"decoded.{name}").eqNullSafe(F.col(name))
    return again.select(*COORDINATES, F.coalesce(same, F.lit(False)).alias("same"))


# --- batch loads ----------------------------------------------------------------------------


def topic_to_table_load(spark: SparkSession, sf_dir: str, restarts: int = 3, delay_s: float = 10.0) -> DataFrame:
    """The strict load: any rejected message fails it (after the restarts), writing nothing."""
    run = workspace.new_run(spark, "topic_to_table_load")
    target = load_target(spark, sf_dir, run, LANDING, on_error="fail")
    pipeline.load_with_restarts(read_messages(spark, sf_dir), target, restarts=restarts, delay_s=delay_s)
    return read_target(spark, target)


def topic_to_table_load_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The load that keeps going: good rows land, rejected messages go to quarantine."""
    run = workspace.new_run(spark, "topic_to_table_load_quarantine")
    target = load_target(spark, sf_dir, run, LANDING)
    pipeline.load(read_messages(spark, sf_dir), target)
    return read_target(spark, target)


def quarantine_replay(spark: SparkSession, sf_dir: str, runs: int = 2) -> DataFrame:
    """Load the topic, then land its repaired messages from quarantine (``runs`` times); return those."""
    run = workspace.new_run(spark, "quarantine_replay")
    target = load_target(spark, sf_dir, run, LANDING, carry=COORDINATES)
    pipeline.load(read_messages(spark, sf_dir), target)
    for _ in range(runs):
        pipeline.replay_quarantine(read_table(spark, sf_dir, "repaired_messages"), target)
    repaired = pipeline.replayed(spark, target).select(*COORDINATES)
    return read_target(spark, target).join(repaired, COORDINATES, "left_semi")


def wide_table_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The load that keeps the nested block, flattened into ``ase_internal_<field>`` columns."""
    run = workspace.new_run(spark, "wide_table_load")
    target = load_target(spark, sf_dir, run, WIDE, keep=[f.name for f in RECORD.fields])
    pipeline.load(read_messages(spark, sf_dir), target)
    return read_target(spark, target)


def slim_table_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The load into a table whose columns differ from the record's."""
    run = workspace.new_run(spark, "slim_table_load")
    target = load_target(spark, sf_dir, run, SLIM)
    pipeline.load(read_messages(spark, sf_dir), target)
    return read_target(spark, target)


def backfill_time_range(
    spark: SparkSession,
    sf_dir: str,
    start: str = "2026-03-09T00:00:00Z",
    end: str = "2026-03-16T00:00:00Z",
) -> DataFrame:
    """Load only messages whose message time lies in ``[start, end)``; the filter reaches the scan."""
    lo = datetime.fromisoformat(start.replace("Z", "+00:00")).astimezone(timezone.utc)
    hi = datetime.fromisoformat(end.replace("Z", "+00:00")).astimezone(timezone.utc)
    run = workspace.new_run(spark, "backfill_time_range")
    target = load_target(spark, sf_dir, run, LANDING, carry=COORDINATES)
    messages = topic.read_records(spark, f"{sf_dir}/messages.parquet", spread=False)
    in_range = messages.where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))
    pipeline.load(topic.spread_scan(in_range), target)
    return read_target(spark, target).select(*COORDINATES, "name", "planet", "galaxy")


def resume_from_committed_offsets(spark: SparkSession, sf_dir: str, group: str = "warehouse-loader") -> DataFrame:
    """Load only messages past the group's latest valid committed position, then commit anew."""
    from topicland.operators import commits

    messages = read_messages(spark, sf_dir)
    offsets = messages.select(*COORDINATES).distinct()
    starts = joins.broadcast_if_small(commits.resume_points(offsets, read_table(spark, sf_dir, "committed_offsets"), group))
    pending = messages.join(starts, on=["topic", "partition"]).where(F.col("offset") >= F.col("start_offset"))
    pending = pending.drop("start_offset")
    run = workspace.new_run(spark, "resume_from_committed_offsets")
    # The load notes the messages it took, good or bad: the new positions come from those.
    target = load_target(spark, sf_dir, run, LANDING, carry=COORDINATES, across_batches=True)
    pipeline.load(pending, target)
    taken = pipeline.handled_ranges(spark, target.seen).withColumnRenamed("last_offset", "offset")
    positions = commits.new_positions(taken, group)
    tables.append_batch(positions, f"{run}/committed_offsets", "commit", 0)
    return read_target(spark, target).select(*COORDINATES, "name", "planet", "galaxy")


def idempotent_offset_merge(spark: SparkSession, sf_dir: str, runs: int = 2) -> DataFrame:
    """Insert-only merge of good messages into a table keyed by coordinates, run ``runs`` times."""
    run = workspace.new_run(spark, "idempotent_offset_merge")
    table = f"{run}/orbit_landing_keyed"
    decoded = records.decode_json(read_messages(spark, sf_dir)).select(*COORDINATES, "name", "planet", "galaxy")
    with tables.staged(decoded, table) as messages:  # decoded once for all runs
        for i in range(runs):
            tables.merge_insert_only(spark, transforms.stamp(messages), table, COORDINATES, load=f"merge{i}")
    schema = "topic string, partition int, offset bigint, name string, planet string, galaxy string, flinked_at bigint"
    return tables.read_table(spark, table, ddl_schema(spark, schema))


HISTORY_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, name string, planet string, galaxy string"
STATE_SCHEMA = "name string, planet string, galaxy string, timestamp timestamp, partition int, offset bigint, versions bigint"


def _winner_order(w):
    """Order of state rows: newest message time, then partition, then offset."""
    return F.struct(F.unix_micros(w.getField("timestamp")), w.getField("partition"), w.getField("offset"))


def merge_latest_per_name(spark: SparkSession, rows: DataFrame, history: str, state: str, merge: int) -> None:
    """Merge good messages into a current-state table with one row per record name.

    Only messages whose coordinates the history does not hold yet count: they are added
    to the history (insert-only, keyed by coordinates), aggregated per name (newest
    message time, then partition, then offset wins; ``versions`` counts them), and
    combined with the previous state version into the next one. A merge of messages
    already merged changes nothing, and the work of a merge grows with the new messages
    and the number of names, not with the whole history.
    """
    tables.merge_insert_only(spark, rows, history, COORDINATES, load="merge", batch=merge)
    fresh = tables.read_batch(spark, history, "merge", merge, ddl_schema(spark, HISTORY_SCHEMA))
    w = F.struct("planet", "galaxy", "timestamp", "partition", "offset")
    delta = fresh.groupBy("name").agg(F.max_by(w, _winner_order(w)).alias("w"), F.count(F.lit(1)).alias("versions"))
    if merge > 0:
        previous = tables.read_batch(spark, state, "version", merge - 1, ddl_schema(spark, STATE_SCHEMA))
        old = previous.select("name", F.struct("planet", "galaxy", "timestamp", "partition", "offset").alias("w"), "versions")
        delta = old.unionByName(delta).groupBy("name").agg(
            F.max_by("w", _winner_order(F.col("w"))).alias("w"), F.sum("versions").cast("bigint").alias("versions")
        )
    out = delta.select("name", "w.planet", "w.galaxy", "w.timestamp", "w.partition", "w.offset", "versions")
    tables.append_batch(out, state, "version", merge)


def latest_per_name_upsert(spark: SparkSession, sf_dir: str, merges: int = 2) -> DataFrame:
    """Current state per record name, upserted from the topic; the newest good message wins.

    The topic is merged ``merges`` times (the second merge finds nothing new and leaves
    the state as it was); the last state version is returned.
    """
    run = workspace.new_run(spark, "latest_per_name_upsert")
    decoded = records.decode_json(read_messages(spark, sf_dir), keep=[*COORDINATES, "timestamp"])
    rows = decoded.where(F.col("name").isNotNull()).select(*COORDINATES, "timestamp", "name", "planet", "galaxy")
    with tables.staged(rows, f"{run}/history") as messages:  # decoded once for all merges
        for merge in range(merges):
            merge_latest_per_name(spark, messages, f"{run}/history", f"{run}/state", merge)
    return tables.read_batch(spark, f"{run}/state", "version", merges - 1, ddl_schema(spark, STATE_SCHEMA))


def archive_topic(messages: DataFrame, path: str) -> None:
    """Land the raw topic as-is in a folder partitioned by UTC message date; reruns add nothing.

    Records already archived (same coordinates, hence same day) are left out by an
    anti-join on (day, coordinates). Rows are range-partitioned by day, partition and
    offset, so each task writes a contiguous slice and a busy day is split across tasks.
    """
    spark = messages.sparkSession
    fresh = topic.distinct_records(messages).withColumn("day", utc_day(F.col("timestamp")))
    if tables.exists(spark, path):
        present = spark.read.parquet(path).select("day", *COORDINATES)
        fresh = fresh.join(present, on=["day", *COORDINATES], how="left_anti")
    fresh = fresh.repartitionByRange("day", "partition", "offset")
    fresh.write.mode("append").partitionBy("day").parquet(path)


def raw_archive_by_day(spark: SparkSession, sf_dir: str, runs: int = 2) -> DataFrame:
    """The raw topic archived by message date (written ``runs`` times), read back."""
    path = workspace.new_run(spark, "raw_archive_by_day") + "/archive"
    for _ in range(runs):
        archive_topic(read_messages(spark, sf_dir), path)
    return spark.read.parquet(path).select(*topic.MESSAGE_COLUMNS, "day")


# --- streaming loads ------------------------------------------------------------------------


def topic_to_table_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The load as a checkpointed stream on a 2 s trigger; a second run adds nothing."""
    run = workspace.new_run(spark, "topic_to_table_stream")
    target = load_target(spark, sf_dir, run, LANDING)
    for _ in range(2):
        runner.drain(runner.start_load(stream_source(spark, sf_dir), target, f"{run}/checkpoint", trigger="2 seconds"))
    return read_target(spark, target)


def watermark_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Good messages streamed through the load with a 20 s watermark: late rows are kept."""
    run = workspace.new_run(spark, "watermark_late_rows")
    target = pipeline.LoadTarget(
        table=f"{run}/passed",
        columns=[targets.TableColumn("name", "STRING", True)],
        quarantine=f"{run}/quarantine",
        carry=[*COORDINATES, "timestamp"],
    )
    runner.drain(runner.start_load(stream_source(spark, sf_dir), target, f"{run}/checkpoint", trigger="2 seconds"))
    return read_target(spark, target)


def publish_target(run: str, **kw) -> pipeline.PublishTarget:
    """The topic ``output`` as a table under the run folder, with a quarantine for bad messages."""
    return pipeline.PublishTarget(topic="output", path=f"{run}/output", quarantine=f"{run}/quarantine", **kw)


def read_published(spark: SparkSession, target: pipeline.PublishTarget) -> DataFrame:
    """The messages a job has published to a topic table."""
    return tables.read_table(spark, target.path, ddl_schema(spark, topic.PUBLISHED_SCHEMA))


def topic_republish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the topic's good messages, projected and stamped, to ``output`` as compact JSON; bad ones to quarantine."""
    run = workspace.new_run(spark, "topic_republish")
    target = publish_target(run)
    runner.drain(runner.start_load(stream_source(spark, sf_dir), target, f"{run}/checkpoint", available_now=True))
    return read_published(spark, target)


def topic_publish(spark: SparkSession, sf_dir: str, at_millis: int = FIXED_CLOCK) -> DataFrame:
    """Stream the encoded records (nested block kept, fixed clock) to ``output`` as keyless messages, read back."""
    run = workspace.new_run(spark, "topic_publish")
    target = publish_target(run, keep=[f.name for f in RECORD.fields])
    stream = runner.start_load(
        stream_source(spark, sf_dir), target, f"{run}/checkpoint", available_now=True, at_millis=at_millis
    )
    runner.drain(stream)
    return read_published(spark, target)


def multi_target_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One stream of the topic feeding the landing table and the republished topic; both read back.

    Every micro-batch is read and checked once. Each target keeps its own committed batches, so
    a batch replayed after a failure adds only what a target still lacks.
    """
    run = workspace.new_run(spark, "multi_target_fanout")
    published = publish_target(run)
    target = load_target(spark, sf_dir, run, LANDING, also=[published.output()])
    runner.drain(runner.start_load(stream_source(spark, sf_dir), target, f"{run}/checkpoint"))
    return read_fanout(spark, target, published)


def read_fanout(spark: SparkSession, table: pipeline.LoadTarget, published: pipeline.PublishTarget) -> DataFrame:
    """The rows of a landing table and of a published topic, each with the name of its target."""
    fields = ddl_schema(spark, f"name string, planet string, galaxy string, {STAMP_COLUMN} bigint")
    messages = read_published(spark, published).select(F.from_json(F.col("value").cast("string"), fields).alias("m"))
    landed = read_target(spark, table).select(F.lit(LANDING).alias("target"), *fields.names)
    return landed.unionByName(messages.select(F.lit(published.topic).alias("target"), "m.*"))


def start_windowed_counts(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    window: str = "1 minute",
    delay: str = "20 seconds",
    state_partitions: int | None = None,
    available_now: bool = True,
    trigger: str | None = "2 seconds",
):
    """Start a stream of event-time counts of good messages per window and planet.

    Copies within the watermark are dropped; a window is written once the watermark
    passes its end (append mode), and a row whose window was already written is dropped.
    (A late row arriving in the very micro-batch that closes its window is still counted:
    Spark guarantees the drop only for windows finalized in an earlier micro-batch.) ``state_partitions`` (default: the cluster's parallelism) fixes
    the number of state-store partitions when the query first starts; the checkpoint keeps
    it for later runs. Each micro-batch is appended to ``table`` as a keyed batch.
    """
    spark = messages.sparkSession
    timed = runner.watermark(messages, "timestamp", delay)
    good = records.classify(timed, keep=[*COORDINATES, "timestamp"], fields=["planet"]).where(F.col("verdict") == "ok")
    good = good.dropDuplicatesWithinWatermark(COORDINATES)  # once decoded, as whole messages would be shuffled for it
    counts = good.groupBy(F.window("timestamp", window), "planet").agg(F.count(F.lit(1)).alias("messages"))
    rows = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "planet", "messages"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.append_batch(batch, table, "counts", int(batch_id))

    partitions = state_partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        stream = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
        stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime=trigger)
        return stream.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


WINDOW_COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, planet string, messages bigint"


def ddl_schema(spark: SparkSession, ddl: str) -> StructType:
    """A schema from DDL text (parsed by the session's JVM)."""
    return StructType.fromDDL(ddl)
