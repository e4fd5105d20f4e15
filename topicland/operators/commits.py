"""Consumer-group positions: latest commits, lag, unusable commits and resume points.

Commit history is small next to the topic (one row per commit of a group for a
partition). The topic side is reduced to one row per partition, or to one row per
present offset, before it meets the commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]
GROUP = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit of each group for each partition.

    Latest: the largest ``committed_at``, then the largest ``committed_offset``; among rows
    differing only in metadata, the non-NULL one, then the smallest text. ``commits``
    counts the distinct commit rows of the triple. One aggregation, no sort.
    """
    rows = commits.select(*GROUP, "committed_offset", "committed_at", "metadata").distinct()
    rank = F.struct(
        (-F.unix_micros("committed_at")).alias("a"),
        (-F.col("committed_offset")).alias("b"),
        F.col("metadata").isNull().alias("c"),
        F.col("metadata").alias("d"),
    )
    chosen = F.struct("committed_offset", "committed_at", "metadata")
    agg = rows.groupBy(*GROUP).agg(F.min_by(chosen, rank).alias("_c"), F.count(F.lit(1)).alias("commits"))
    return agg.select(*GROUP, "_c.committed_offset", "_c.committed_at", "_c.metadata", "commits")


def partition_ends(offsets: DataFrame) -> DataFrame:
    """Per partition of the topic: smallest offset, end offset (largest + 1) and distinct offsets."""
    return offsets.groupBy(*PARTITION).agg(
        F.min("offset").alias("min_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("offsets"),
    )


def consumer_lag(offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group's latest position trails the end of each partition.

    ``offsets`` holds one row per present (topic, partition, offset). ``lag`` counts present
    offsets at or above the committed one; a commit of -1 or past the end counts as a reset
    to the earliest offset.
    """
    latest = latest_commits(commits).select(*GROUP, "committed_offset")
    ends = partition_ends(offsets)
    positions = latest.join(ends, on=PARTITION, how="inner").withColumn(
        "reset", (F.col("committed_offset") == -1) | (F.col("committed_offset") > F.col("end_offset"))
    )
    start = F.when(F.col("reset"), F.lit(None)).otherwise(F.col("committed_offset"))
    counted = (
        offsets.join(positions.select(*GROUP, start.alias("_start")), on=PARTITION, how="inner")
        .where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
        .groupBy(*GROUP)
        .agg(F.count(F.lit(1)).alias("lag"))
    )
    return positions.join(counted, on=GROUP, how="left").select(
        *GROUP,
        "committed_offset",
        "end_offset",
        F.coalesce("lag", F.lit(0)).cast("bigint").alias("lag"),
        "reset",
    )


def commit_anomalies(offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """Commits that cannot be resumed from as they stand: ``none``, ``beyond_end`` or ``backwards``."""
    rows = commits.select(*GROUP, "committed_at", "committed_offset").distinct()
    ends = partition_ends(offsets).select(*PARTITION, "end_offset")
    ordered = Window.partitionBy(*GROUP).orderBy("committed_at", "committed_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    best_before = F.max(F.when(F.col("committed_offset") != -1, F.col("committed_offset"))).over(ordered)
    flagged = rows.join(ends, on=PARTITION, how="left").select(
        *GROUP,
        "committed_at",
        "committed_offset",
        F.when(F.col("committed_offset") == -1, "none")
        .when(F.col("end_offset").isNull() | (F.col("committed_offset") > F.col("end_offset")), "beyond_end")
        .when(F.col("committed_offset") < best_before, "backwards")
        .alias("kind"),
    )
    return flagged.where(F.col("kind").isNotNull())


def resume_points(offsets: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Start offset per partition for ``group``: its latest position, or the earliest offset.

    The latest commit is used when it lies within the partition's offsets (from the
    smallest to the end); -1, a missing commit or a position outside falls back to the
    smallest offset.
    """
    latest = latest_commits(commits.where(F.col("group_id") == group)).select(*PARTITION, "committed_offset")
    ends = partition_ends(offsets)
    c = F.col("committed_offset")
    valid = c.isNotNull() & (c != -1) & (c >= F.col("min_offset")) & (c <= F.col("end_offset"))
    return ends.join(latest, on=PARTITION, how="left").select(
        *PARTITION, F.when(valid, c).otherwise(F.col("min_offset")).alias("start_offset")
    )


def new_positions(loaded: DataFrame, group: str) -> DataFrame:
    """Commit rows recording the next offset to read after the loaded messages."""
    return loaded.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"),
        *PARTITION,
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    )
