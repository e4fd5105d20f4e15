"""Ready-made jobs over a folder of corpus tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicland.llm import (
    decontaminate,
    licenses,
    line_dedup,
    mixing,
    near_copies,
    nearest,
    quality,
    secret_scan,
    token_counts,
    toxicity,
    vector_copies,
)
from topicland.llm.storage import read_table
from topicland.sources import workspace


def held_out(fold: int, folds: int) -> Column:
    """Whether a document is kept from training: its id's checksum modulo ``folds`` is ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _predictions(scores: DataFrame, kept: Column, least: float) -> DataFrame:
    return scores.select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model trained on three of four folds of the labels."""
    documents, kept = read_table(spark, folder, "documents"), held_out(2, 4)
    model = quality.train(documents, read_table(spark, folder, "labels").where(~kept))
    return _predictions(quality.score(documents, model), kept, 0.7)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model trained on four of five folds of the labels."""
    documents, kept = read_table(spark, folder, "documents"), held_out(0, 5)
    model = toxicity.train(documents, read_table(spark, folder, "labels").where(~kept))
    return _predictions(toxicity.score(documents, model), kept, 0.5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, with item and place."""
    return decontaminate.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without passages of 50 words or more that occur earlier."""
    return line_dedup.drop_repeats(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with sources weighing 5, 2, 1, repeating."""
    found = mixing.plan(read_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    found = nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", "vec_id", "score")


def word_piece_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document; ``vocabulary`` defaults to a file in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    automaton = token_counts.build(token_counts.read_vocabulary(path))
    return token_counts.count_tokens(read_table(spark, folder, "documents"), automaton)


def secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document; ``ledger`` keeps what earlier scans found (default: a new one)."""
    ledger = ledger or f"{workspace.new_run(spark, 'secrets')}/ledger"
    found = secret_scan.scan(read_table(spark, folder, "documents"), ledger)
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = secret_scan.spans_text(F.col("findings"), secret_scan.BASE)
    return found.select(
        "doc_id",
        *map(count, secret_scan.BASE),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("findings")).alias("spans"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_copies.link(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, with coverage and place."""
    return licenses.scan(read_table(spark, folder, "documents"))


def vector_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its links to near duplicates of the same label and the group they make."""
    return vector_copies.link(read_table(spark, folder, "embeddings"))
