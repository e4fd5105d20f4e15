"""Labelled rows to fit a model on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(documents: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents, one row each.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Rows are picked by a hash of their id, so a
    rerun picks the same ones. Null ids and labels are passed over, an id with several labels
    counts once with the largest. Texts of more than ``max_chars`` characters are not fitted on,
    which bounds the sample to ``rows * max_chars`` characters.
    """
    picked = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64(F.col("doc_id")), "doc_id")
        .limit(rows)
    )
    return (
        documents.select("doc_id", "text")
        .where(F.length("text") <= max_chars)
        .join(F.broadcast(picked), "doc_id")  # at most ``rows`` rows
        .groupBy("doc_id")
        .agg(F.min_by("text", F.length("text")).alias("text"), F.max("label").alias("label"))
    )


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int) -> pa.Table:
    """``text`` and ``label`` of the documents of :func:`labelled` by id, for fitting on the driver."""
    return labelled(documents, labels, label, rows, max_chars).orderBy("doc_id").select("text", "label").toArrow()
