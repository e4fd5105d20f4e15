"""Order-dependent facts within each topic partition: predecessor rows and running maxima.

A window over a whole topic partition puts that partition in one task, and one partition
may hold a large share of a topic. These operators instead cut each partition into fixed
offset buckets (``2**20`` offsets by default, so at most that many rows per window task),
compute the facts inside each bucket with a window, and carry the last value of earlier
buckets in through a per-bucket summary that is small (one row per bucket). The summary
join reuses the buckets' hash partitioning, so only the summary moves.

Inputs hold one row per ``(topic, partition, offset)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]
DEFAULT_BUCKET = 1 << 20


def _bucketed(df: DataFrame, order: str, bucket: int, partition: Sequence[str] = PARTITION) -> DataFrame:
    # Coordinates are never NULL; saying so up front gives the row side and the summary side
    # the same plan, so Spark reuses one shuffle for both instead of computing the input twice.
    present = F.col(order).isNotNull()
    for c in partition:
        present = present & F.col(c).isNotNull()
    return df.where(present).withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket)))


def with_previous(
    df: DataFrame,
    carry: Sequence[str],
    order: str = "offset",
    partition: Sequence[str] = PARTITION,
    bucket: int = DEFAULT_BUCKET,
    prefix: str = "prior_",
) -> DataFrame:
    """Add ``prior_<c>`` for ``order`` and each carried column: the row at the nearest smaller ``order``.

    The first row of a partition gets NULLs.
    """
    cols = [order, *carry]
    rows = _bucketed(df, order, bucket, partition)
    keys = [*partition, "_bucket"]
    in_bucket = Window.partitionBy(*keys).orderBy(order)
    rows = rows.select(
        "*",
        *[F.lag(c).over(in_bucket).alias(prefix + c) for c in cols],
        (F.row_number().over(in_bucket) == 1).alias("_first"),
    )
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    across = Window.partitionBy(*partition).orderBy("_bucket")
    carried = last.select(*keys, F.lag("_last").over(across).alias("_carry"))
    joined = rows.join(carried, on=keys, how="left")
    out = [F.col(c) for c in df.columns]
    for c in cols:
        out.append(F.when(F.col("_first"), F.col("_carry." + c)).otherwise(F.col(prefix + c)).alias(prefix + c))
    return joined.select(*out)


def with_running_max_before(
    df: DataFrame,
    value: str,
    order: str = "offset",
    partition: Sequence[str] = PARTITION,
    bucket: int = DEFAULT_BUCKET,
    name: str = "running_max",
) -> DataFrame:
    """Add the largest ``value`` among rows of the partition with a smaller ``order`` (NULL if none)."""
    rows = _bucketed(df, order, bucket, partition)
    keys = [*partition, "_bucket"]
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inner", F.max(value).over(before))
    summary = rows.groupBy(*keys).agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, F.max("_bucket_max").over(earlier).alias("_carry"))
    joined = rows.join(carried, on=keys, how="left")
    running = F.greatest(F.col("_inner"), F.col("_carry"))
    return joined.select(*[F.col(c) for c in df.columns], running.alias(name))


def with_number(df: DataFrame, order: str, partition: Sequence[str], bucket: int, name: str) -> DataFrame:
    """Add each row's place in its partition by ``order``, from 1."""
    rows = _bucketed(df, order, bucket, partition)
    keys = [*partition, "_bucket"]
    rows = rows.withColumn("_inner", F.row_number().over(Window.partitionBy(*keys).orderBy(order)))
    earlier = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    carried = carried.select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_carry"))
    joined = rows.join(carried, on=keys)
    return joined.select(*[F.col(c) for c in df.columns], (F.col("_inner") + F.col("_carry")).alias(name))


def offset_gaps(offsets: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Holes between consecutive present offsets: ``gap_start, gap_end, missing`` per partition."""
    prev = with_previous(offsets.select(*PARTITION, "offset"), [], bucket=bucket)
    gaps = prev.where(F.col("offset") - F.col("prior_offset") > 1)
    return gaps.select(
        *PARTITION,
        (F.col("prior_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prior_offset") - 1).alias("missing"),
    )


RANGE = ["first_offset", "last_offset"]
_BLOCK_BITS = 16  # runs are found in blocks of 2**16 offsets


def as_ranges(offsets: DataFrame) -> DataFrame:
    """Runs of consecutive offsets, cut at the edges of blocks: ``first_offset`` and ``last_offset``, both inclusive."""
    rows = offsets.select(*PARTITION, "offset", F.shiftright("offset", _BLOCK_BITS).alias("_block"))
    place = F.dense_rank().over(Window.partitionBy(*PARTITION, "_block").orderBy("offset"))
    runs = rows.withColumn("_run", F.col("offset") - place).groupBy(*PARTITION, "_block", "_run")
    return runs.agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")).select(*PARTITION, *RANGE)


def merge_ranges(ranges: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Ranges that overlap, touch or repeat merged into the longest runs, however they were split."""
    rows = ranges.groupBy(*PARTITION, "first_offset").agg(F.max("last_offset").alias("last_offset"))
    rows = with_running_max_before(rows, "last_offset", order="first_offset", bucket=bucket, name="_reached")
    begins = F.col("_reached").isNull() | (F.col("first_offset") > F.col("_reached") + 1)
    rows = rows.withColumn("_begin", F.when(begins, F.col("first_offset")))
    rows = with_running_max_before(rows, "_begin", order="first_offset", bucket=bucket, name="_run")
    runs = rows.groupBy(*PARTITION, F.coalesce("_begin", "_run").alias("first_offset"))
    return runs.agg(F.max("last_offset").alias("last_offset"))


def near_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ``ranges`` that reach in between the smallest and largest offset of their partition's messages."""
    span = messages.groupBy(*PARTITION).agg(F.min("offset").alias("_low"), F.max("offset").alias("_high"))
    near = ranges.join(span, PARTITION).where("last_offset >= _low and first_offset <= _high")
    return near.select(*PARTITION, *RANGE)


def outside_ranges(messages: DataFrame, ranges: DataFrame, inside: bool = False, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """The messages whose offset lies in none of the ``ranges``, or with ``inside`` those that lie in one.

    Messages (which are read more than once) and the ranges between their smallest and largest offset are
    put in order of offsets together. A message lies in a range if one that begins at or before it reaches
    it. So the work grows with messages and ranges, not with their product.
    """
    asked = messages.select(*PARTITION, "offset")
    rows = asked.withColumn("_last", F.lit(None).cast("bigint")).union(near_ranges(asked, ranges))
    rows = rows.groupBy(*PARTITION, "offset").agg(F.max("_last").alias("_last"))
    rows = with_running_max_before(rows, "_last", bucket=bucket, name="_reached")
    held = rows.where(F.greatest("_last", "_reached") >= F.col("offset")).select(*PARTITION, "offset")
    return messages.join(held, [*PARTITION, "offset"], "left_semi" if inside else "left_anti").select(*messages.columns)


def _micros_between_as_millis(later: Column, earlier: Column) -> Column:
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / F.lit(1000)).cast("bigint")


def value_fingerprint(messages: DataFrame) -> DataFrame:
    """Replace ``value`` by its length and SHA-256 digest (``_len``, ``_digest``)."""
    others = [c for c in messages.columns if c != "value"]
    return messages.select(*others, F.length("value").alias("_len"), F.sha2("value", 256).alias("_digest"))


def retry_pairs(messages: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Candidate messages whose key and value equal those of the nearest smaller offset.

    ``messages`` holds ``topic, partition, offset, timestamp, key`` and the value's
    fingerprint (:func:`value_fingerprint`): values are compared by length and SHA-256
    digest, so the window shuffle carries 40 bytes per message instead of the value. Keys
    are compared as they are; NULL equals NULL.
    """
    prev = with_previous(messages, ["timestamp", "key", "_len", "_digest"], bucket=bucket)
    same = (
        F.col("prior_offset").isNotNull()
        & F.col("key").eqNullSafe(F.col("prior_key"))
        & F.col("_len").eqNullSafe(F.col("prior__len"))
        & F.col("_digest").eqNullSafe(F.col("prior__digest"))
    )
    return prev.where(same).select(
        *PARTITION,
        "offset",
        "prior_offset",
        _micros_between_as_millis(F.col("timestamp"), F.col("prior_timestamp")).alias("delay_ms"),
    )


def late_rows(messages: DataFrame, bound_seconds: int = 20, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Per partition: messages, rows more than the bound behind the running maximum, largest shortfall of any row."""
    rows = with_running_max_before(messages.select(*PARTITION, "offset", "timestamp"), "timestamp", bucket=bucket)
    shortfall = _micros_between_as_millis(F.col("running_max"), F.col("timestamp"))
    late = F.col("running_max").isNotNull() & (
        F.unix_micros("running_max") - F.unix_micros("timestamp") > F.lit(bound_seconds * 1_000_000)
    )
    return rows.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(late).alias("late_rows"),
        F.greatest(F.max(shortfall), F.lit(0)).cast("bigint").alias("max_lateness_ms"),
    )
