"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words, and each of its documents the same expected number of
copies. Whole copies are certain; whether a document gets one more is drawn with the remaining
fraction as its inclusion probability. To draw samples of fixed size, a document's random odds
``u / (1 - u)`` are divided by its inclusion odds ``p / (1 - p)``, and the documents with the
smallest ratios are taken until the source has its words. With an ``appeal`` column, documents
of one source have unequal expected copies, in proportion to it.

The drawing depends on a document's id and text only, so reruns agree. All that is gathered about
a source is its totals and the ratio up to which documents are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicland.llm.storage import free_name, staged

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 1 << 16  # slices of the ratio in which words are summed before documents are ranked


def ranked(sources: DataFrame) -> DataFrame:
    """``source`` and its ``rank`` from 0, by code point with null last, for any number of sources."""
    order = F.col("source").asc_nulls_last()
    place = F.monotonically_increasing_id()  # counts on within a partition, partitions follow in order
    placed = staged(
        sources.select("source").distinct().repartitionByRange(order).sortWithinPartitions(order).withColumn("place", place),
        "mixing",
    )
    part = F.shiftright("place", 33)
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row a partition
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return placed.join(parts, part == F.col("part")).select("source", (F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("rank"))


def levels(rows: DataFrame, group: str) -> DataFrame:
    """``group`` and the ``level`` at which ``min(cap, level * weight)`` adds up to ``total`` in it.

    ``rows`` has ``weight``, ``cap`` and ``total`` (the same in a group). What a cap cuts off goes
    to the other rows by weight until no row is above its cap; if all are capped, the level is
    infinite.
    """
    weight, cap = F.col("weight").cast("double"), F.col("cap").cast("double")
    name = F.col(group)
    found = staged(rows.groupBy(group).agg(F.coalesce(F.try_divide(F.max("total"), F.sum(weight)), F.lit(0.0)).alias("level")), "mixing")
    while True:
        known = found.select(name.alias("known"), "level")
        capped = weight * F.col("level") >= cap
        left = F.max("total") - F.coalesce(F.sum(F.when(capped, cap)), F.lit(0.0))
        share = F.sum(F.when(~capped, weight))
        after = (
            rows.join(known, name.eqNullSafe(F.col("known")))
            .groupBy(group)
            .agg(F.coalesce(F.try_divide(left, share), F.lit(float("inf"))).alias("next"), F.max("level").alias("level"))
        )
        after = staged(after, "mixing")
        found = after.select(group, F.greatest("next", "level").alias("level"))
        if after.where(F.col("next") > F.col("level") * (1 + 1e-12)).isEmpty():
            return found


def _ratio(copies: Column, draw: Column) -> Column:
    """Random odds over inclusion odds, from a 64-bit ``draw`` and the expected ``copies``."""
    u = (F.shiftrightunsigned(draw, 11) + 0.5) / float(1 << 53)
    p = copies - F.floor(copies)
    return u / (1 - u) * F.try_divide(1 - p, p)  # null where nothing is left to draw


def _by_source(rows: DataFrame, facts: DataFrame) -> DataFrame:
    facts = facts.withColumnRenamed("source", "named")
    return rows.join(facts, F.col("source").eqNullSafe(F.col("named"))).drop("named")


def _sized(documents: DataFrame, appeal: str | None) -> dict[str, Column]:
    """What decides about a document beside its source: its words, its random draw and how much it is liked."""
    likes = F.greatest(F.coalesce(F.col(appeal).cast("double"), F.lit(1.0)), F.lit(1e-6)) if appeal else F.lit(1.0)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return {"size": size, "draw": F.xxhash64("doc_id", "text"), "appeal": likes}


def _drawn(rows: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """``rows`` with their source's targets, the ``whole`` copies they are sure of and the ``ratio`` that ranks them for one more."""
    copies = F.least(F.lit(float(most)), F.col("level") * F.col("appeal"))
    rows = _by_source(rows, targets).withColumn("copies", F.coalesce(copies, F.lit(0.0)))
    return rows.withColumns({"whole": F.floor("copies"), "ratio": _ratio(F.col("copies"), F.col("draw"))})


def _copies() -> Column:
    """How often a row of :func:`_drawn` is taken, by its source's limits (:func:`_limits`)."""
    # Without a limit, a source either needs all that is left or nothing.
    extra = F.when(F.col("ratio").isNull(), 0).when(F.col("limit").isNull(), F.col("more").cast("int"))
    extra = extra.otherwise((F.col("ratio") <= F.col("limit")).cast("int"))
    return F.col("whole") + F.coalesce(extra, F.lit(0))


def plan(documents: DataFrame, weights: DataFrame | None = None, most: int = 3, appeal: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` of every row.

    ``size`` counts words (null text: 0). ``weights`` has ``source`` and ``weight``; by default
    sources weigh 5, 2, 1, repeating, by code point with null last. Targets share the corpus's
    words by weight; no source, and no document, is taken more than ``most`` times. Rows that
    repeat another's id and text are drawn together. Without words, nothing is taken.
    """
    sizes = staged(documents.select("doc_id", "source", *[c.alias(n) for n, c in _sized(documents, appeal).items()]), "mixing")
    found = _drawn(sizes, _limits(sizes, weights, most, appeal), most)
    taken = (_copies() * F.col("size")).cast("long").alias("taken")
    return found.select("doc_id", "source", "size", "source_size", "target", taken)


def _limits(sizes: DataFrame, weights: DataFrame | None, most: int, appeal: str | None) -> DataFrame:
    """One row for each source: its size, target and level, and the ``limit`` up to which documents are taken once more."""
    sources = staged(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing")
    if weights is None:
        weight = F.element_at(F.array(*map(F.lit, (5, 2, 1))), (F.col("rank") % 3 + 1).cast("int"))
        weights = ranked(sources).select("source", weight.alias("weight"))
    weighed = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    total = sources.agg(F.sum("source_size").alias("total"))
    sources = sources.join(weighed, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0.0, ["weight"])
    sources = staged(sources.join(F.broadcast(total)).withColumns({"cap": most * F.col("source_size"), "all": F.lit(1)}), "mixing")
    level = levels(sources, "all").first()
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(level["level"] if level else 0.0))
    targets = staged(sources.select("source", "source_size", F.when(F.col("weight") > 0, target).otherwise(0.0).alias("target")), "mixing")

    if appeal:
        capped = _by_source(sizes, targets).where("size > 0").select(
            "source", (F.col("size") * F.col("appeal")).alias("weight"), (most * F.col("size")).alias("cap"), F.col("target").alias("total")
        )
        targets = staged(_by_source(targets, levels(capped, "source")), "mixing")
    else:
        targets = targets.withColumn("level", F.try_divide(F.col("target"), F.col("source_size")))
    drawn = _drawn(sizes, targets, most)

    # Where in each source the ranking ends: sum words by slices of the ratio, then rank one slice.
    part = F.floor(F.col("ratio") / (1 + F.col("ratio")) * SLICES)
    slices = drawn.groupBy("source", part.alias("slice")).agg(
        F.sum(F.col("whole") * F.col("size")).alias("certain"), F.sum("size").alias("words"), F.max("target").alias("target")
    )
    own = Window.partitionBy("source")
    slices = slices.withColumn("missing", F.col("target") - F.sum("certain").over(own)).where("slice is not null")
    slices = slices.withColumn("before", F.sum("words").over(own.orderBy("slice")) - F.col("words"))
    edge = slices.where("before < missing and before + words >= missing").select("source", "slice", F.col("missing") - F.col("before"))
    edge = staged(edge.toDF("source", "slice", "missing"), "mixing")
    last = _by_source(drawn.withColumn("part", part), edge).where("part = slice and size > 0")
    upto = F.sum("size").over(own.orderBy("ratio"))
    last = last.withColumn("over", upto - F.col("size") / 2 - F.col("missing")).groupBy("source")
    # Below the slice all are taken; within it, those that bring the sum nearer to what is missing.
    last = last.agg(F.max(F.when(F.col("over") <= 0, F.col("ratio"))).alias("within"), F.min("slice").alias("slice"))
    below = F.col("slice") / SLICES
    limits = staged(last.select("source", F.coalesce("within", below / (1 - below) * (1 - 1e-12)).alias("limit")), "mixing")
    missing = slices.groupBy("source").agg((F.max("missing") > 0).alias("more"))
    for facts in (limits, missing):
        facts = facts.withColumnRenamed("source", "named")
        targets = targets.join(facts, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
    return staged(targets, "mixing")


def mix(documents: DataFrame, weights: DataFrame | None = None, most: int = 3, appeal: str | None = None) -> DataFrame:
    """The documents that ``plan`` takes, with all their columns and ``copies``, how often each is taken."""
    copies, facts = free_name(documents, "copies"), _sized(documents, appeal)
    sizes = staged(documents.select("source", *[c.alias(n) for n, c in facts.items()]), "mixing")
    # The few limits of a source go to its documents, so that no text moves.
    rows = documents.select(F.struct("*").alias("row"), "source", *[c.alias(n) for n, c in facts.items()])
    rows = _drawn(rows, _limits(sizes, weights, most, appeal), most).withColumn("times", _copies().cast("int"))
    return rows.where("times > 0 and size > 0").select("row.*", F.col("times").alias(copies))
