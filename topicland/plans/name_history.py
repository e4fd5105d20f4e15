"""A lasting history of what each record name reported: which planet and galaxy, from when until when.

The history is derived from the messages themselves, which are kept beside it, so a late message
takes its place in time and corrects versions that are written already. A merge only works on names
with new messages, which move once, to where all messages of their name are. No task holds all
messages of a very frequent name: those are sorted over the whole table, and facts that depend on
order carry over from one part to the next (:mod:`topicland.operators.sequence`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicland.operators import records, sequence
from topicland.plans.reports import read_messages
from topicland.schemas import COORDINATES
from topicland.sources import tables, workspace

MESSAGES_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, name string, planet string, galaxy string"
HISTORY_SCHEMA = (
    "name string, version bigint, planet string, galaxy string, valid_from timestamp, valid_to timestamp, messages bigint"
)
MANY = 1 << 20  # messages of a name that one task may hold
_ORDER = ["timestamp", "partition", "offset", "topic"]  # of a name's messages
_PART = 1 << 33  # places in the sorted table that one of its parts may hold

_CUT = {"partition": ["name"], "bucket": _PART}


def runs(ordered: DataFrame) -> DataFrame:
    """One row for each version of a name, by the place of its first message.

    ``ordered`` is a written table of messages with their place in time (:func:`in_order`).
    """
    rows = sequence.with_previous(ordered, ["planet", "galaxy"], order="place", **_CUT)
    same = F.col("planet").eqNullSafe(F.col("prior_planet")) & F.col("galaxy").eqNullSafe(F.col("prior_galaxy"))
    begins = F.when(F.col("prior_place").isNull() | ~same, F.col("place"))
    rows = rows.select("name", "place", "timestamp", "planet", "galaxy", begins.alias("begin"))
    rows = sequence.with_running_max_before(rows, "begin", order="place", name="began", **_CUT)
    first = F.min_by(F.struct("planet", "galaxy", F.col("timestamp").alias("valid_from")), "place").alias("first")
    rows = rows.groupBy("name", F.coalesce("begin", "began").alias("place")).agg(first, F.count("*").alias("messages"))
    return rows.select("name", "place", "first.*", "messages")


def versions(starts: DataFrame) -> DataFrame:
    """The history's rows from a written table of :func:`runs`."""
    numbered = sequence.with_number(starts.withColumn("back", -F.col("place")), "place", name="version", **_CUT)
    numbered = sequence.with_previous(numbered, ["valid_from"], order="back", prefix="next_", **_CUT)
    return numbered.withColumnRenamed("next_valid_from", "valid_to").select(*StructType.fromDDL(HISTORY_SCHEMA).names)


def in_order(messages: DataFrame) -> DataFrame:
    """Messages with ``place``, which rises with name, message time, partition, offset and topic."""
    ordered = messages.orderBy("name", *_ORDER)
    return ordered.select("name", "timestamp", "planet", "galaxy", F.monotonically_increasing_id().alias("place"))


def versions_by_name(messages: DataFrame) -> DataFrame:
    """The history's rows from messages of names that one task can hold, each with all messages of its name."""
    in_time, said = Window.partitionBy("name").orderBy(*_ORDER), F.struct("planet", "galaxy")
    rows = messages.withColumn("begins", F.when(said.eqNullSafe(F.lag(said).over(in_time)), 0).otherwise(1))
    rows = rows.withColumn("version", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.groupBy("name", "version", "planet", "galaxy").agg(F.min("timestamp").alias("valid_from"), F.count("*").alias("messages"))
    rows = rows.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("name").orderBy("version")))
    return rows.select(*StructType.fromDDL(HISTORY_SCHEMA).names)


def merge(messages: DataFrame, table: str, load: str, batch: int = 0) -> None:
    """Merge good messages (``MESSAGES_SCHEMA``, names not null) into the history at ``table``.

    Messages that the history has already change nothing, whichever merge brought them. A merge
    that broke off must be repeated with the same ``load`` and ``batch``.
    """
    spark, kept = messages.sparkSession, f"{table.rstrip('/')}/_messages"
    schema = StructType.fromDDL(MESSAGES_SCHEMA)
    fresh = messages.select(*schema.names).dropDuplicates(COORDINATES)  # dealt as the merge needs them
    tables.merge_insert_only(spark, fresh, kept, COORDINATES, load, batch)
    names = tables.read_batch(spark, kept, load, batch, schema).select("name").distinct()
    if names.isEmpty():
        return
    known = tables.read_table(spark, kept, schema)
    with tables.staged(known.groupBy("name").count().where(F.col("count") > MANY).select("name"), table) as found:
        frequent = F.broadcast(found)  # few, whatever the size of the table
        sorted_ = in_order(known.join(frequent, "name", "left_semi").join(names, "name", "left_semi"))
        with tables.staged(sorted_, table) as ordered, tables.staged(runs(ordered), table) as starts:
            others = known.join(frequent, "name", "left_anti").join(names, "name", "left_semi")
            now = versions(starts).unionByName(versions_by_name(others))
            corrected = lambda history: history.join(names, "name", "left_anti").unionByName(now)
            tables.rewrite(spark, table, corrected, load, batch, StructType.fromDDL(HISTORY_SCHEMA))


def name_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The history of all names in the topic: messages at even offsets are merged first, then the whole topic."""
    table = workspace.new_run(spark, "name_history") + "/history"
    decoded = records.decode_json(read_messages(spark, sf_dir), keep=[*COORDINATES, "timestamp"]).where("name is not null")
    with tables.staged(decoded, table) as messages:
        for batch, part in enumerate((messages.where("offset % 2 = 0"), messages)):
            merge(part, table, "merge", batch)
    return tables.read_table(spark, table, StructType.fromDDL(HISTORY_SCHEMA))
