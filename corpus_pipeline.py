"""From raw documents to a training mix.

Every stage takes (spark, docs, folder) and returns a table that is written and read again as the
next stage's ``docs``. ``folder`` holds the labels and the benchmark. All stages but the last
return the columns of ``docs``. Ids may be null or repeat: what happens to a document depends on
its id and text together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicland.llm import decontaminate, line_dedup, mixing, near_copies, toxicity
from topicland.llm.storage import free_name, identified, identity, read_table, spread_join, staged, without


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored 0.5 or more for toxicity go."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    toxic = toxicity.score(identified(docs), model).where("score >= 0.5").select("doc_id").distinct()
    return without(docs, staged(toxic, "pipeline"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Later repeats of passages are cut from the texts; all documents stay."""
    return line_dedup.drop_repeats(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, one row of the document with the smallest id (null last) stays."""
    groups = near_copies.link(identified(docs)).where("n_shingles > 0").groupBy("doc_id")
    groups = groups.agg(F.min("component_id").alias("first"), F.count("*").alias("n")).where("doc_id <> first or n > 1")
    groups, key = staged(groups, "pipeline"), free_name(docs, "key")
    repeated = groups.where("doc_id = first").select(F.col("doc_id").alias(key), "n")
    once = spread_join(docs.withColumn(key, identity(docs)), repeated, key, "left_semi").dropDuplicates([key])
    return without(docs, groups).unionByName(once.drop(key))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontaminate.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, with ``copies``: how often each one is taken."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, on the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline/{name}")
    return docs
