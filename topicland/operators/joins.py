"""Joining a large table with a small summary of it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest summary broadcast to every executor (rows); beyond it the join shuffles.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(summary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``summary`` for broadcast when it has at most ``max_rows`` rows.

    The summary is persisted and counted first, so the size is known rather than estimated
    and the summary is computed once. A larger one is returned as it is and joined with a
    shuffle, where Spark's adaptive execution can still split skewed keys.
    """
    kept = summary.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept
