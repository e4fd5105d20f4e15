"""Reports over the topic, its consumer commits and the landing table.

Every report reads the tables from a folder (``sf_dir``) and returns a DataFrame. Reports on
message content parse each message once (see :mod:`topicland.operators.records`), keep the
few derived columns they need, drop re-fetched copies, then aggregate with Spark's partial
(map-side) aggregation, so a hot key or partition never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicland.functions import json_rules as J
from topicland.functions.text import unify_label, unify_name
from topicland.functions.time import utc_day, utc_day_of_millis, utc_hour
from topicland.operators import commits, joins, records, sequence
from topicland.schemas import COORDINATES, META, RECORD, REJECTED
from topicland.sources import tables, topic, workspace

PARTITION = ["topic", "partition"]


def read_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return topic.read_records(spark, f"{sf_dir}/messages.parquet")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _good(spark: SparkSession, sf_dir: str, keep=COORDINATES, extra=None, fields=None) -> DataFrame:
    """Distinct messages with verdict ok, with ``keep`` columns, decoded ``fields`` and ``extra`` facts."""
    df = records.classify(read_messages(spark, sf_dir), keep=keep, extra=extra, fields=fields)
    return records.distinct_messages(df).where(F.col("verdict") == "ok").drop("verdict")


def _verdicts(spark: SparkSession, sf_dir: str, keep=COORDINATES, extra=None) -> DataFrame:
    df = records.classify(read_messages(spark, sf_dir), keep=keep, with_record=False, extra=extra)
    return records.distinct_messages(df)


# --- validation reports -------------------------------------------------------------


def schema_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict of every distinct message."""
    return _verdicts(spark, sf_dir)


def verdict_counts_by_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many distinct messages of each verdict every partition holds."""
    return _verdicts(spark, sf_dir).groupBy(*PARTITION, "verdict").agg(F.count(F.lit(1)).alias("messages"))


def rejected_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which producers send bad messages: per message key, distinct messages by outcome.

    A NULL key is a group of its own. The aggregation combines on the map side, so the hot
    key costs one partial row per task.
    """
    df = _verdicts(spark, sf_dir, keep=[*COORDINATES, "key"])
    agg = df.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("verdict") == "ok").alias("ok"),
        F.count_if(F.col("verdict").isin(REJECTED)).alias("rejected"),
        F.count_if(F.col("verdict") == "skipped").alias("skipped"),
    )
    return agg.withColumn("rejected_share", F.col("rejected") / F.col("messages"))


def dead_letter_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every rejected message to a quarantine table, with its verdict and raw text; return the table.

    Invalid UTF-8 is replaced in the text.
    """
    df = records.classify(
        read_messages(spark, sf_dir),
        keep=[*COORDINATES, "timestamp", "key"],
        with_record=False,
        raw_if_rejected=True,
    )
    rejected = records.distinct_messages(df).where(F.col("verdict").isin(REJECTED))
    letters = rejected.select(
        *COORDINATES, "timestamp", "key", F.make_valid_utf8(F.col("raw").cast("string")).alias("raw"), "verdict"
    )
    quarantine = workspace.new_run(spark, "dead_letter_messages") + "/quarantine"
    tables.append_batch(letters, quarantine, "letters")
    return tables.read_table(spark, quarantine, letters.schema)


def unknown_key_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Undeclared keys per level: where they arrive, how often, and since when."""
    declared = F.array(*[F.lit(f.name) for f in RECORD.fields])

    def extra(p: records.Parsed) -> dict[str, Column]:
        is_object = p.json.isNotNull() & p.keys.isNotNull()
        return {
            "top": F.when(is_object, F.array_except(p.keys, declared)),
            "nested": F.when(is_object, J.undeclared_keys("ase_internal", META)),
        }

    df = records.classify(read_messages(spark, sf_dir), keep=[*COORDINATES, "timestamp"], with_record=False, extra=extra)
    found = records.distinct_messages(df.drop("verdict")).where(
        (F.size("top") > 0) | (F.size("nested") > 0)
    )
    keys = found.select(
        "timestamp",
        F.explode(
            F.concat(
                F.transform(F.coalesce("top", F.array().cast("array<string>")), lambda k: F.struct(F.lit("top").alias("level"), k.alias("key_name"))),
                F.transform(
                    F.coalesce("nested", F.array().cast("array<string>")),
                    lambda k: F.struct(F.lit("ase_internal").alias("level"), k.alias("key_name")),
                ),
            )
        ).alias("k"),
    )
    return keys.groupBy("k.level", "k.key_name").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


_PATHS = ["name", "planet", "galaxy", "ase_internal"] + [f"ase_internal.{f.name}" for f in META.fields]


def field_presence_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per declared field: how often it is missing, JSON null or present in good messages."""

    def extra(p: records.Parsed) -> dict[str, Column]:
        block = J.is_object(p.leaf_kind("ase_internal"))
        out = {}
        for path in _PATHS:
            k = p.leaf_kind(path)
            state = F.when(k.isNull(), "missing").when(k == "VOID", "null").otherwise("present")
            out["s_" + path.replace(".", "__")] = F.when(block, state) if "." in path else state
        return out

    good = _good(spark, sf_dir, extra=extra, fields=[])
    states = F.array(*[F.struct(F.lit(path).alias("field"), F.col("s_" + path.replace(".", "__")).alias("state")) for path in _PATHS])
    rows = good.select(F.inline(states)).where(F.col("state").isNotNull())
    return rows.groupBy("field").agg(
        F.count_if(F.col("state") == "missing").alias("missing"),
        F.count_if(F.col("state") == "null").alias("null_value"),
        F.count_if(F.col("state") == "present").alias("present"),
    )


def coercion_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted values that needed a type coercion, per field and JSON kind of the source."""
    strings = ["name", "planet", "galaxy", "ase_internal.schemaName", "ase_internal.timestamp"]

    def extra(p: records.Parsed) -> dict[str, Column]:
        block = J.is_object(p.leaf_kind("ase_internal"))
        out = {}
        for path in strings:
            kind = p.json_kind(path)
            coerced = kind.isin("integer", "fraction", "boolean")
            out["c_" + path.replace(".", "__")] = F.when(coerced & (block if "." in path else F.lit(True)), kind)
        valid = p.json_kind("ase_internal.valid")
        out["c_ase_internal__valid"] = F.when(block & valid.isin("string", "integer", "fraction"), valid)
        version = p.json_kind("ase_internal.schemaVersion")
        out["c_ase_internal__schemaVersion"] = F.when(block & version.isin("string", "fraction"), version)
        items = p.item_kinds("ase_internal.errors")
        out["c_errors"] = F.when(block, F.filter(items, lambda k: k.isin("integer", "fraction", "boolean")))
        return out

    good = _good(spark, sf_dir, extra=extra, fields=[])
    fields = strings + ["ase_internal.valid", "ase_internal.schemaVersion"]
    singles = F.array(*[F.struct(F.lit(f).alias("field"), F.col("c_" + f.replace(".", "__")).alias("json_kind")) for f in fields])
    elements = F.transform(
        F.coalesce("c_errors", F.array().cast("array<string>")),
        lambda k: F.struct(F.lit("ase_internal.errors").alias("field"), k.alias("json_kind")),
    )
    rows = good.select(F.inline(F.concat(singles, elements))).where(F.col("json_kind").isNotNull())
    return rows.groupBy("field", "json_kind").agg(F.count(F.lit(1)).alias("values"))


# --- volume and content reports -----------------------------------------------------


def hourly_message_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages, good, rejected and skipped ones, and bytes, per UTC hour of message time."""

    def extra(p: records.Parsed) -> dict[str, Column]:
        return {"bytes": F.coalesce(F.length(p.value), F.lit(0)).cast("bigint")}

    df = _verdicts(spark, sf_dir, keep=[*COORDINATES, "timestamp"], extra=extra)
    return df.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("verdict") == "ok").alias("ok"),
        F.count_if(F.col("verdict").isin(REJECTED)).alias("rejected"),
        F.count_if(F.col("verdict") == "skipped").alias("skipped"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


def schema_version_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Good messages with a metadata block, by declared schema name and version."""
    good = _good(spark, sf_dir, fields=["ase_internal"]).where(F.col("ase_internal").isNotNull())
    return good.groupBy(
        F.col("ase_internal.schemaName").alias("schema_name"), F.col("ase_internal.schemaVersion").alias("schema_version")
    ).agg(F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("ase_internal.valid")).alias("invalid"))


def error_code_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Occurrences of each error text in the producers' lists, and messages holding it.

    Each message contributes one row per distinct error with its count in the list, so a
    single aggregation (combined on the map side) gives both figures.
    """
    errors = F.filter(F.col("ase_internal.errors"), lambda e: e.isNotNull())
    per_error = F.transform(
        F.array_distinct(errors), lambda e: F.struct(e.alias("error"), F.size(F.filter(errors, lambda x: x == e)).alias("n"))
    )
    rows = _good(spark, sf_dir, fields=["ase_internal"]).select(F.inline(per_error))
    return rows.groupBy("error").agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("messages"))


def invalid_share_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC day: good messages with a block, those marked not valid, and their share."""
    good = _good(spark, sf_dir, keep=[*COORDINATES, "timestamp"], fields=["ase_internal"]).where(
        F.col("ase_internal").isNotNull()
    )
    daily = good.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("ase_internal.valid")).alias("invalid")
    )
    return daily.withColumn("share", F.col("invalid") / F.col("messages"))


def key_skew_top_k(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most distinct messages, with their partitions and share."""
    distinct = read_messages(spark, sf_dir).select(*COORDINATES, "key").distinct()
    per_key_partition = distinct.groupBy("key", "partition").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_key_partition.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.sum("n").cast("bigint").alias("messages"), F.count(F.lit(1)).alias("partitions")
    )
    total = per_key_partition.agg(F.sum("n").alias("total"))
    top = per_key.orderBy(F.col("messages").desc(), F.col("key").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("key").asc())))
    return ranked.crossJoin(total).select(
        F.col("rank").cast("int"), "key", "messages", "partitions", (F.col("messages") / F.col("total")).alias("share")
    )


def _sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    msgs = read_messages(spark, sf_dir).where(F.col("value").isNotNull())
    return msgs.select(*COORDINATES, F.length("value").cast("bigint").alias("size")).distinct()


def message_size_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per partition: messages with a value, smallest, largest, total and mean size in bytes."""
    return _sizes(spark, sf_dir).groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("size").alias("min_bytes"),
        F.max("size").alias("max_bytes"),
        F.sum("size").cast("bigint").alias("total_bytes"),
        (F.sum("size") / F.count(F.lit(1))).alias("mean_bytes"),
    )


def approx_value_size_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per partition: estimated median, 95th and 99th percentile of message size."""
    q = F.percentile_approx("size", [0.5, 0.95, 0.99], 10_000)
    agg = _sizes(spark, sf_dir).groupBy(*PARTITION).agg(q.alias("q"))
    return agg.select(*PARTITION, *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def approx_distinct_names_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct record names per UTC day (HyperLogLog++, 1% relative error).

    Copies of a message carry the same name and day, so they cannot change a distinct
    count: the estimate needs no de-duplication shuffle, only fixed-size sketches.
    """
    df = records.classify(read_messages(spark, sf_dir), keep=["timestamp"], fields=["name"])
    named = df.where((F.col("verdict") == "ok") & F.col("name").isNotNull())
    return named.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("name", 0.01).cast("bigint").alias("names")
    )


def planet_galaxy_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Good messages per unified galaxy and planet, with galaxy subtotals and a grand total.

    Exact spellings are counted first (few distinct values), then unified and rolled up,
    so the normalization runs once per spelling rather than once per message.
    """
    spellings = _good(spark, sf_dir, fields=["galaxy", "planet"]).groupBy("galaxy", "planet").agg(F.count(F.lit(1)).alias("n"))
    unified = spellings.select(unify_label(F.col("galaxy")).alias("galaxy"), unify_label(F.col("planet")).alias("planet"), "n")
    rolled = unified.rollup("galaxy", "planet").agg(F.sum("n").cast("bigint").alias("messages"), F.grouping_id().alias("g"))
    level = F.when(F.col("g") == 0, 2).when(F.col("g") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "galaxy", "planet", "messages")


def event_time_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC day: good messages, parseable record times, and the largest skew in seconds."""
    pattern = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
    good = _good(spark, sf_dir, keep=[*COORDINATES, "timestamp"], fields=["ase_internal"])
    text = F.col("ase_internal.timestamp")
    record_time = F.when(text.rlike(pattern), text.try_cast("timestamp"))
    rows = good.select("timestamp", record_time.alias("record_time"))
    skew = F.floor(F.abs(F.unix_micros("timestamp") - F.unix_micros("record_time")) / F.lit(1_000_000)).cast("bigint")
    return rows.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("record_time").isNotNull()).alias("parsed"),
        F.count_if(F.col("record_time").isNull()).alias("unparsed"),
        F.max(skew).alias("max_abs_skew_s"),
    )


def hourly_anomalies(messages: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Hours whose message count departs from the partition's normal hourly volume.

    ``messages`` holds one row per message with ``topic, partition, offset, timestamp``. Normal
    is learned per partition from every hour with messages, and from the empty hours between two
    of them that are at most a day apart, counted as 0: the median hourly count, and the median
    absolute deviation as spread. Longer silences aren't counted, so that a message with a wrong
    date only adds its own hour. ``score`` is the robust z-score of all these hours; those beyond
    ``threshold`` are flagged.
    """
    hourly = messages.groupBy(*PARTITION, utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    before = F.lag("hour").over(Window.partitionBy(*PARTITION).orderBy("hour"))  # one row an hour
    one, day = F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 24 HOURS")
    since = F.when(before + day >= F.col("hour"), before + one).otherwise(F.col("hour"))
    hours = hourly.select(*PARTITION, "hour", since.alias("since"))
    hours = hours.select(*PARTITION, F.explode(F.sequence("since", "hour", one)).alias("hour"))
    counted = hours.join(hourly, on=[*PARTITION, "hour"], how="left").fillna(0, subset=["messages"])
    normal = counted.groupBy(*PARTITION).agg(F.median("messages").alias("expected"))
    spread = (
        counted.join(normal, on=PARTITION)
        .groupBy(*PARTITION)
        .agg(F.median(F.abs(F.col("messages") - F.col("expected"))).alias("mad"))
    )
    scored = (
        counted.join(normal.join(spread, on=PARTITION), on=PARTITION)
        .withColumn("score", (F.col("messages") - F.col("expected")) / F.greatest(F.col("mad") * 1.4826, F.lit(1.0)))
    )
    return scored.select(
        *PARTITION,
        "hour",
        F.col("messages").cast("bigint").alias("messages"),
        F.col("expected").cast("double").alias("expected"),
        F.col("score").cast("double").alias("score"),
        (F.abs(F.col("score")) > threshold).alias("anomaly"),
    )


def volume_anomaly_detection(spark: SparkSession, sf_dir: str, threshold: float = 3.5) -> DataFrame:
    """Hours whose distinct-message count departs from the partition's normal hourly volume."""
    return hourly_anomalies(_distinct_slim(spark, sf_dir, "timestamp"), threshold)


# --- topic structure reports ---------------------------------------------------------


def topic_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The topic read as a batch from the earliest offset: one row per coordinates, as stored."""
    return topic.distinct_records(read_messages(spark, sf_dir))


def redelivered_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coordinates fetched more than once, with the number of copies."""
    counts = read_messages(spark, sf_dir).groupBy(*COORDINATES).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def _distinct_slim(spark: SparkSession, sf_dir: str, *cols: str) -> DataFrame:
    return read_messages(spark, sf_dir).select(*COORDINATES, *cols).distinct()


def offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Holes in each partition's offsets between its smallest and largest offset."""
    return sequence.offset_gaps(_distinct_slim(spark, sf_dir))


def producer_retry_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages equal in key and value to the message just before them in their partition.

    Candidates are found by key plus value length and SHA-256 digest (the window shuffle
    carries 40 bytes per message, not the value); the few candidates are then confirmed
    byte by byte against the stored values, fetched with a broadcast semi-join (a checked
    size) so the topic is scanned again but not shuffled.
    """
    messages = read_messages(spark, sf_dir)
    slim = sequence.value_fingerprint(messages.select(*COORDINATES, "timestamp", "key", "value"))
    candidates = sequence.retry_pairs(slim.distinct())
    wanted = candidates.select(*COORDINATES).unionByName(
        candidates.select("topic", "partition", F.col("prior_offset").alias("offset"))
    )
    wanted = joins.broadcast_if_small(wanted.distinct())
    values = messages.select(*COORDINATES, "value").join(wanted, on=COORDINATES, how="left_semi").distinct()
    prior = values.select("topic", "partition", F.col("offset").alias("prior_offset"), F.col("value").alias("prior_value"))
    confirmed = candidates.join(values, on=COORDINATES).join(prior, on=["topic", "partition", "prior_offset"])
    return confirmed.where(F.col("value").eqNullSafe(F.col("prior_value"))).select(
        *COORDINATES, "prior_offset", "delay_ms"
    )


def late_rows_by_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per partition: messages, rows more than 20 s behind the running maximum, largest shortfall."""
    return sequence.late_rows(_distinct_slim(spark, sf_dir, "timestamp"), bound_seconds=20)


def partition_watermarks(spark: SparkSession, sf_dir: str, delay_seconds: int = 20) -> DataFrame:
    """Per partition: offset range, newest message time, the watermark it implies and rows behind it."""
    rows = _distinct_slim(spark, sf_dir, "timestamp")
    ends = rows.groupBy(*PARTITION).agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.max("timestamp").alias("max_event_time"),
    )
    ends = ends.withColumn("watermark", F.col("max_event_time") - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
    ends = joins.broadcast_if_small(ends)
    behind = rows.join(ends.select(*PARTITION, "watermark"), on=PARTITION).groupBy(*PARTITION).agg(
        F.count_if(F.col("timestamp") < F.col("watermark")).alias("behind")
    )
    return ends.join(behind, on=PARTITION).select(
        *PARTITION, "min_offset", "max_offset", "messages", "max_event_time", "watermark", "behind"
    )


# --- consumer positions ----------------------------------------------------------------


def latest_commit_per_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest commit of each consumer group for each partition."""
    return commits.latest_commits(read_table(spark, sf_dir, "committed_offsets"))


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each group's latest position trails the end of each partition."""
    return commits.consumer_lag(_distinct_slim(spark, sf_dir), read_table(spark, sf_dir, "committed_offsets"))


def commit_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Commits that cannot be resumed from: no position, beyond the end, or moving backwards."""
    return commits.commit_anomalies(_distinct_slim(spark, sf_dir), read_table(spark, sf_dir, "committed_offsets"))


# --- landing table reports --------------------------------------------------------------


def landed_double_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed rows repeated under the same values, with their load stamps."""
    landed = read_table(spark, sf_dir, "landed_rows")
    groups = landed.groupBy("name", "planet", "galaxy").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("flinked_at").alias("loads"),
        F.min("flinked_at").alias("first_at"),
        F.max("flinked_at").alias("last_at"),
    )
    return groups.where(F.col("rows") > 1)


def landed_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows landed per UTC day of load, distinct names and rows without a galaxy."""
    landed = read_table(spark, sf_dir, "landed_rows")
    return landed.groupBy(utc_day_of_millis(F.col("flinked_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("name").alias("names"),
        F.count_if(F.col("galaxy").isNull()).alias("no_galaxy"),
    )


def landed_vs_topic_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names already landed against names waiting in the topic: new, continuing, stopped."""
    landed = (
        read_table(spark, sf_dir, "landed_rows")
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("landed_rows"))
    )
    waiting = (
        _good(spark, sf_dir, fields=["name"])
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("topic_messages"))
    )
    both = landed.join(waiting, on="name", how="full_outer")
    return both.select(
        "name",
        F.col("landed_rows").isNotNull().alias("in_landed"),
        F.col("topic_messages").isNotNull().alias("in_topic"),
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce("topic_messages", F.lit(0)).cast("bigint").alias("topic_messages"),
    )


def name_spelling_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names that a case-folding warehouse would merge, with their spellings and occurrences.

    Occurrences are counted per exact spelling first; only the distinct spellings are
    normalized and grouped.
    """
    topic_names = _good(spark, sf_dir, fields=["name"]).where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    landed = read_table(spark, sf_dir, "landed_rows").where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("n")
    )
    spellings = topic_names.unionByName(landed).groupBy("name").agg(F.sum("n").alias("n"))
    unified = spellings.select(unify_name(F.col("name")).alias("unified"), "name", "n")
    groups = unified.groupBy("unified").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("occurrences")
    )
    return groups.where(F.col("spellings") > 1)
