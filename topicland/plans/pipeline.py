"""The topic-to-table load: validate, decode, project, stamp, flatten, conform and append.

One function builds the per-message columns (:func:`prepare`) and one writes a batch of
them (:func:`write_batch`); a batch backfill calls both once, a stream calls
:func:`prepare` on its input and :func:`write_batch` for every micro-batch, so both paths
run the same code.

Per message, the load keeps only what its outputs need: the coordinates, the verdict, the
decoded kept fields, the stamp and, for rejected messages only, the raw value for the
quarantine. The raw value of a good message never crosses a shuffle.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicland.operators import records, sequence, targets, transforms
from topicland.schemas import COORDINATES, KEPT_FIELDS, RECORD, RECORD_DEFAULTS, REJECTED, STAMP_COLUMN
from topicland.sources import tables, topic

RANGES_SCHEMA = "topic string, partition int, first_offset bigint, last_offset bigint"
PROGRESS_SCHEMA = (
    "batch bigint, topic string, partition int, first_offset bigint, last_offset bigint,"
    " landed bigint, rejected bigint, skipped bigint, watermark timestamp"
)
FOLD_AFTER = 64  # batches whose ranges the log of handled coordinates keeps apart


@dataclass(frozen=True)
class Output:
    """One place that prepared messages go to.

    ``rows`` makes its rows from a batch of them, ``append`` writes those as a batch of a load:
    ``append(rows, load, batch)``. A batch that is written already must not be added again.
    """

    rows: Callable[[DataFrame], DataFrame]
    append: Callable[[DataFrame, str, int], object]


def into_table(path: str) -> Callable[[DataFrame, str, int], object]:
    """An ``append`` for a Parquet-folder table."""
    return lambda rows, load, batch: tables.append_batch(rows, path, load, batch)


@dataclass(kw_only=True)
class Target:
    """What a job takes from a topic, and what becomes of messages it cannot take.

    ``schema`` and ``defaults`` declare the record; ``keep`` names the record fields the
    projection keeps (others are NULL). ``on_error="fail"`` stops the job on the first
    rejected message, ``"quarantine"`` writes rejected messages to ``quarantine`` and
    carries on. ``across_batches`` also drops messages whose coordinates an earlier batch
    already handled (a file-backed stream can deliver copies in different micro-batches; a
    broker source delivers each offset once). ``load`` names the load: a batch of one load
    is written once, however often it is started, and other loads into the same place add to
    it. By default every target is a load of its own; a stream keeps its load's name with
    its checkpoint. ``also`` lists further outputs fed by the same batches.
    """

    load: str = field(default_factory=lambda: f"load-{uuid.uuid4().hex[:16]}")
    quarantine: str | None = None
    keep: Sequence[str] = field(default_factory=lambda: list(KEPT_FIELDS))
    on_error: str = "quarantine"
    schema: StructType = RECORD
    defaults: Mapping[str, Any] = field(default_factory=lambda: RECORD_DEFAULTS)
    across_batches: bool = False
    also: Sequence[Output] = ()

    @property
    def folder(self) -> str:
        """Folder for the job's own notes: hidden sub-folders that readers of a table there don't see."""
        raise NotImplementedError

    @property
    def seen(self) -> str:
        """Log of the coordinates that batches have handled, as ranges of offsets."""
        return f"{self.folder.rstrip('/')}/_coordinates"

    def output(self) -> Output:
        """Where good messages go."""
        raise NotImplementedError

    def outputs(self) -> list[Output]:
        found = [self.output(), *self.also]
        if self.on_error == "quarantine":
            found.append(Output(quarantine_rows, into_table(self.quarantine)))
        if self.across_batches:  # last, so that a batch is noted only when all of it is written
            found.append(Output(sequence.as_ranges, self._note))
        return found

    def _note(self, ranges: DataFrame, load: str, batch: int) -> None:
        spark = ranges.sparkSession
        tables.append_batch(ranges, self.seen, load, batch)
        if len(tables.current(spark, self.seen).folders) > FOLD_AFTER:
            fold_coordinates(spark, self.seen)

    def check(self, prepared: DataFrame) -> None:
        """Refuse an unusable target before any row is read or written."""
        if self.on_error not in ("fail", "quarantine"):
            raise ValueError("on_error must be 'fail' or 'quarantine'")
        if self.on_error == "quarantine" and not self.quarantine:
            raise ValueError("a quarantining job needs a quarantine table")


@dataclass(kw_only=True)
class LoadTarget(Target):
    """A table that good messages land in.

    ``columns`` is the table's definition; ``sep`` joins a struct and its fields when
    flattening. ``carry`` lists message columns (coordinates, message time) kept in front of
    the table columns. ``enrich`` may add columns to the stamped records before they are
    flattened. ``append`` writes a batch to a table that is not a Parquet folder, say a
    database's (see :class:`Output`); ``table`` is then only the folder for the job's notes.
    """

    table: str
    columns: Sequence[targets.TableColumn]
    sep: str = "_"
    carry: Sequence[str] = ()
    enrich: Callable[[DataFrame], DataFrame] | None = None
    append: Callable[[DataFrame, str, int], object] | None = None

    @property
    def folder(self) -> str:
        return self.table

    def output(self) -> Output:
        return Output(lambda prepared: table_rows(prepared, self), self.append or into_table(self.table))

    def check(self, prepared: DataFrame) -> None:
        super().check(prepared)
        targets.refuse_unusable(_flat_rows(prepared, self), self.columns, self.carry)


@dataclass(kw_only=True)
class PublishTarget(Target):
    """A topic that good messages are published to again, as compact JSON without a key.

    ``fmt`` and ``options`` are the topic's (see :func:`topicland.sources.topic.publish`); a
    file format writes a topic table at ``path``. For a broker, ``path`` only holds the job's
    notes. A broker may get a message again after a failure.
    """

    topic: str
    path: str
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return self.path

    def output(self) -> Output:
        def append(rows: DataFrame, load: str, batch: int) -> None:
            topic.publish(rows, self.fmt, self.path, dict(self.options), load, batch)

        return Output(lambda prepared: topic.as_messages(encoded_records(prepared, self), self.topic), append)


def prepare(messages: DataFrame, target: Target, at_millis: int | None = None) -> DataFrame:
    """Per-message columns of the load: coordinates, time, verdict, raw value if rejected, record, stamp."""
    keep = [*COORDINATES, "timestamp"]
    df = records.classify(
        messages, keep=keep, schema=target.schema, defaults=target.defaults, raw_if_rejected=True, fields=target.keep
    )
    if target.on_error == "fail":
        df = records.fail_on_rejected(df)
    return transforms.stamp(df, STAMP_COLUMN, at_millis)


def _good_records(prepared: DataFrame, target: Target, carry: Sequence[str] = ()) -> DataFrame:
    """The projected records and their stamp, of the prepared messages whose verdict is ok."""
    good = prepared.where(F.col("verdict") == "ok")
    absent = [f for f in target.schema.fields if f.name not in good.columns]
    present = good.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in absent])
    return transforms.project(present, target.keep, target.schema, carry=[*carry, STAMP_COLUMN])


def _flat_rows(prepared: DataFrame, target: LoadTarget) -> DataFrame:
    rows = _good_records(prepared, target, target.carry)
    rows = target.enrich(rows) if target.enrich else rows
    while any(isinstance(f.dataType, StructType) for f in rows.schema.fields):
        rows = transforms.flatten(rows, sep=target.sep)
    return rows


def table_rows(prepared: DataFrame, target: LoadTarget) -> DataFrame:
    """Rows for the table from the prepared messages whose verdict is ok."""
    return targets.fit(_flat_rows(prepared, target), target.columns, carry=target.carry)


def encoded_records(prepared: DataFrame, target: Target) -> DataFrame:
    """One JSON ``value`` for each good message: the scalar fields, the stamp, then the nested blocks."""
    nested = [f.name for f in target.schema.fields if isinstance(f.dataType, StructType)]
    plain = [f.name for f in target.schema.fields if f.name not in nested]
    return transforms.encode_json(_good_records(prepared, target), [*plain, STAMP_COLUMN, *nested])


def quarantine_rows(prepared: DataFrame) -> DataFrame:
    """Rejected messages with their coordinates, time, raw value and verdict."""
    rejected = prepared.where(F.col("verdict").isin(REJECTED))
    return rejected.select("topic", "partition", "offset", "timestamp", F.col("raw").alias("value"), "verdict")


def write_batch(prepared: DataFrame, target: Target, batch: int = 0) -> None:
    """Write one batch of prepared messages: good ones to the target, rejected ones to quarantine.

    Copies of a message are dropped first. A batch that feeds more than one output is staged once
    and all outputs read that. Each output is written as its own keyed batch, so a replay adds
    nothing.
    """
    outputs, distinct = target.outputs(), records.distinct_messages(prepared)
    if len(outputs) > 1:
        with tables.staged(distinct, target.folder) as written:
            rows = _unseen(written, target) if target.across_batches else written
            for output in outputs:
                output.append(output.rows(rows), target.load, batch)
    else:
        outputs[0].append(outputs[0].rows(distinct), target.load, batch)


def _unseen(batch: DataFrame, target: Target) -> DataFrame:
    """The messages of a written batch whose coordinates no earlier batch of the load handled."""
    ranges, asked = handled_ranges(batch.sparkSession, target.seen), batch.select(*COORDINATES)
    if sequence.near_ranges(asked, ranges).isEmpty():
        return batch  # as a rule: offsets go on where the batches before ended
    if sequence.outside_ranges(asked, ranges, inside=True).isEmpty():
        return batch  # the outputs then need no join
    return sequence.outside_ranges(batch, ranges)


def handled_ranges(spark: SparkSession, log: str) -> DataFrame:
    """The offset ranges in a log of handled coordinates; they may touch or overlap until folded."""
    return tables.read_table(spark, log, StructType.fromDDL(RANGES_SCHEMA))


def fold_coordinates(spark: SparkSession, log: str) -> None:
    """Replace the ranges that batches logged one by one by the longest runs of offsets.

    The log answers as before at any moment; a failure leaves it as it was.
    """
    tables.rewrite(spark, log, lambda ranges: sequence.merge_ranges(ranges).coalesce(1))


def load(messages: DataFrame, target: Target, at_millis: int | None = None) -> None:
    """Batch load of a whole topic into the target (one batch)."""
    prepared = prepare(messages, target, at_millis)
    target.check(prepared)
    write_batch(prepared, target, 0)


def load_with_restarts(
    messages: DataFrame,
    target: Target,
    restarts: int = 3,
    delay_s: float = 10.0,
    at_millis: int | None = None,
) -> None:
    """:func:`load`, started again after a failure up to ``restarts`` times, ``delay_s`` apart.

    A failed attempt commits nothing, and the batch is keyed, so an attempt after a
    partial failure neither loses nor repeats rows. The last failure is raised.
    """
    target.check(prepare(messages, target, at_millis))
    for attempt in range(restarts + 1):
        try:
            load(messages, target, at_millis)
            return
        except Exception:
            if attempt == restarts:
                raise
            time.sleep(delay_s)


def replay_quarantine(repairs: DataFrame, target: LoadTarget) -> None:
    """Land quarantined messages whose values have been repaired, each exactly once.

    ``repairs`` holds coordinates, ``repaired_at`` and the new ``value``. Of the repairs of a
    message that pass validation, the earliest counts (then the smallest value). Landed messages
    leave the quarantine. What a replay lands is written down first (:func:`replayed`), and a
    replay that broke off is finished before the next one starts.
    """
    spark = repairs.sparkSession
    log = _replays(target)
    load = tables.load_id(spark, log, f"replay-{uuid.uuid4().hex[:16]}")
    batch = max((last + 1 for _, last in tables.current(spark, log).batches.get(load, ())), default=0)
    if batch > 0:
        _land_replayed(spark, target, load, batch - 1)
    order = ["repaired_at", "value"]
    checked = records.classify(
        repairs, keep=[*COORDINATES, *order], schema=target.schema, defaults=target.defaults, fields=target.keep
    )
    good = checked.where(F.col("verdict") == "ok")
    first = good.groupBy(*COORDINATES).agg(F.min_by(F.struct("verdict", *target.keep), F.struct(*order)).alias("r"))
    waiting = tables.read_table(spark, target.quarantine).select(*COORDINATES, "timestamp")
    known = first.join(waiting, COORDINATES)
    tables.append_batch(transforms.stamp(known.select(*COORDINATES, "timestamp", "r.*"), STAMP_COLUMN), log, load, batch)
    _land_replayed(spark, target, load, batch)


def _replays(target: Target) -> str:
    return f"{target.quarantine.rstrip('/')}/_replays"


def _land_replayed(spark: SparkSession, target: LoadTarget, load: str, batch: int) -> None:
    """Land what a replay has written down and take it out of the quarantine, as far as that isn't done yet."""
    if not tables.current(spark, target.quarantine).holds(load, batch):
        repaired = tables.read_batch(spark, _replays(target), load, batch)
        target.output().append(table_rows(repaired, target), load, batch)
        landed = repaired.select(*COORDINATES)
        tables.rewrite(spark, target.quarantine, lambda rows: rows.join(landed, COORDINATES, "left_anti"), load, batch)


def replayed(spark: SparkSession, target: LoadTarget) -> DataFrame:
    """The repaired messages that replays have landed, with their coordinates and decoded fields."""
    return tables.read_table(spark, _replays(target))


def progress_log(path: str) -> Output:
    """An output that logs what each batch took from every topic partition, and how far event time has come.

    One row for each batch and partition seen so far: the smallest and largest offset taken, the
    numbers of messages that landed, were rejected or skipped, and the partition's ``watermark``, its
    largest message time up to then less 20 seconds. A partition's watermark depends on no other
    partition and never moves back. The counts come from the rows that the batch has at hand.
    """
    schema = StructType.fromDDL(PROGRESS_SCHEMA)

    def rows(prepared: DataFrame) -> DataFrame:
        verdict = F.col("verdict")
        return prepared.groupBy("topic", "partition").agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count_if(verdict == "ok").alias("landed"),
            F.count_if(verdict.isin(REJECTED)).alias("rejected"),
            F.count_if(verdict == "skipped").alias("skipped"),
            (F.max("timestamp") - F.expr("interval 20 seconds")).alias("watermark"),
        )

    def append(taken: DataFrame, load: str, batch: int) -> None:
        spark = taken.sparkSession
        try:  # the batch before names every partition seen so far
            earlier = tables.read_batch(spark, path, load, batch - 1, schema)
        except ValueError:
            earlier = tables.read_table(spark, path, schema)
        reached = earlier.groupBy("topic", "partition").agg(F.max("watermark").alias("reached"))
        taken = taken.join(reached, ["topic", "partition"], "full")
        taken = taken.withColumns({"batch": F.lit(batch).cast("long"), "watermark": F.greatest("watermark", "reached")})
        taken = taken.fillna(0, ["landed", "rejected", "skipped"]).select(*schema.names)
        tables.append_batch(taken.coalesce(1), path, load, batch)

    return Output(rows, append)
