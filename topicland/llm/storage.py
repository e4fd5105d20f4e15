"""Reading corpus tables and cutting lineage with tables in the shared folder."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicland.sources import tables, workspace

Keep = Callable[[DataFrame], DataFrame]  # writes a table and reads it back
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to a fresh folder that all executors share, and read back.

    Later uses read the files, so a lost executor costs no recomputation and Spark knows the
    table's size when it plans a join.
    """
    return _written(frame, workspace.new_run(frame.sparkSession, job))


def _written(frame: DataFrame, path: str) -> DataFrame:
    with _dropping_shuffles(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def _dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries in the block leave no shuffle files behind.

    Otherwise these stay on the executors' disks until the driver happens to collect its garbage, so
    a job of many steps can fill the disks with shuffles that nothing will read again.
    """
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)


@contextmanager
def scratch(spark: SparkSession, job: str) -> Iterator[Keep]:
    """A function that writes tables as :func:`staged` does; they are removed when the block ends.

    What the block returns must not read them.
    """
    folder, number = workspace.new_run(spark, job), itertools.count()
    try:
        yield lambda frame: _written(frame, f"{folder}/{next(number)}")
    finally:
        tables.remove_own(spark, folder)


def spread_join(rows: DataFrame, found: DataFrame, key: str | list[str], how: str = "inner", parts: int = 10_000) -> DataFrame:
    """``rows`` joined with ``found`` on ``key`` (one column or several), without any key's rows meeting in one task.

    ``found`` has one row for each key, with the number of its ``rows`` in ``n``. A key with over
    1/``parts`` of all rows is joined by broadcast, where its rows are: there are fewer than
    ``parts`` such keys, whatever the size of the tables. The others are shuffled. Both tables
    should be written ones, as they are read twice.
    """
    frequent = F.col("n") > rows.count() / parts
    hot = F.broadcast(found.where(frequent).drop("n"))
    rest = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key, how).unionByName(rest.join(found.where(~frequent).drop("n"), key, how))


def identity(documents: DataFrame) -> Column:
    """What tells a document from others where ids are null or repeat: id (null last) and a hash of id and text."""
    doc_id, text = documents["doc_id"], documents["text"]
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), F.xxhash64(doc_id, text).alias("version"))


def identified(documents: DataFrame) -> DataFrame:
    """``documents`` with their identity as ``doc_id``."""
    return documents.withColumn("doc_id", identity(documents))


def without(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``documents`` but those whose identity is a ``doc_id`` of ``found``, a written table."""
    gone = found.select(F.col("doc_id").alias("gone"))
    return documents.join(gone, identity(documents) == gone["gone"], "left_anti")


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` has it (column names ignore case)."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
