"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Each distinct sequence of first turns is a node. The totals over a node's subtree come from
parallel tree contraction: rounds of joins alternately compress unary chains and rake leaves until
nothing is left, and the contracted nodes are then expanded in reverse order. The number of rounds
grows with the logarithm of the tree, however deep it is.

No conversation has to fit into a task: turns are sorted once over the whole table, and a
conversation that continues in the next part of the sorted table takes up the hashes of the parts before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicland.llm.storage import Keep, scratch, spread_join, staged

PREFIX = ["depth", "x", "y"]  # a sequence of turns: its length and two hashes of it
_TOTALS = ["n_leaves", "saved_tokens"]


def in_order(turns: DataFrame) -> DataFrame:
    """The conversations' turns with ``place``, which rises with turn (null first), role and text.

    ``place`` counts rows within a part of the table; its upper 31 bits are the part. Null roles
    and texts are empty; turns without a ``conv_id`` are left out.
    """
    said = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return said.orderBy("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id())


def positions(turns: DataFrame) -> DataFrame:
    """``turns`` from :func:`in_order`, once written, with ``part`` and the turn's ``depth`` from 1."""
    turns = turns.withColumn("part", F.shiftright("place", 33))
    here = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("place"))
    turns = turns.withColumn("depth", here.cast("long"))
    return _carried(turns, {"depth": F.count("*")}, F.sum, lambda own, before: own + before)


def _carried(rows: DataFrame, totals: dict[str, Column], fold: Callable, add: Callable) -> DataFrame:
    """``rows`` with the ``totals`` of the conversation's earlier parts added to the columns of that name.

    Only a part's first conversation can have earlier parts, so there are fewer such totals than parts.
    """
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*[total.alias(f"{c}_before") for c, total in totals.items()])
    parts = parts.select("conv_id", "part", *[fold(f"{c}_before").over(before).alias(f"{c}_before") for c in totals])
    parts = parts.where(f"{next(iter(totals))}_before is not null")
    rows = rows.join(F.broadcast(parts), ["conv_id", "part"], "left")
    rows = rows.withColumns({c: add(F.col(c), F.coalesce(f"{c}_before", F.lit(0))) for c in totals})
    return rows.drop(*[f"{c}_before" for c in totals])


def _prefixes(turns: DataFrame, keep: Keep) -> DataFrame:
    """For every turn, the sequence it ends (``PREFIX``), its own share of the hashes and its size in bytes."""
    hashes = [F.xxhash64(F.lit(k), "role", "text").alias(c) for k, c in enumerate(("own_x", "own_y"))]
    size = F.octet_length("text").cast("long").alias("size")
    turns = positions(keep(in_order(turns).select("conv_id", "place", *hashes, size)))
    turns = turns.withColumns({c: F.xxhash64("depth", c) for c in ("own_x", "own_y")})
    so_far = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumns({"x": F.bit_xor("own_x").over(so_far), "y": F.bit_xor("own_y").over(so_far)})
    return _carried(turns, {"x": F.bit_xor("own_x"), "y": F.bit_xor("own_y")}, F.bit_xor, lambda own, before: own.bitwiseXOR(before))


def subtree_totals(tree: DataFrame, values: list[str], keep: Keep) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, for every row of ``tree``.

    ``tree`` holds ``node``, ``parent`` (null for a root) and the nodes' own ``values``; ``keep``
    writes the tables between the rounds.
    """
    rounds = []
    while not tree.isEmpty():
        kids = tree.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"), F.min("node").alias("next"))
        tree = keep(tree.join(kids, "node", "left"))
        # Compress: each node of a unary chain learns the chain's end and the sum up to there, in doubling steps.
        chain, moving = tree.where("kids = 1").select("node", "next", *values), True
        while moving:
            ahead = chain.select(F.col("node").alias("next"), F.col("next").alias("further"), *[F.col(v).alias(f"more_{v}") for v in values])
            sums = [(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]
            moved = F.col("further").isNotNull().alias("moved")
            steps = keep(chain.join(ahead, "next", "left").select("node", F.coalesce("further", "next").alias("next"), *sums, moved))
            chain, moving = steps.drop("moved"), not steps.where("moved").isEmpty()
        tops = tree.where("kids = 1").join(chain.select(F.col("node").alias("parent")), "parent", "left_anti")
        cut = keep(chain.join(tops.select("node", "parent"), "node").select("parent", "next", *values))
        ends = cut.select(F.col("next").alias("node"), F.col("parent").alias("above"), F.lit(True).alias("lifted"))
        rest = tree.where("kids is null or kids > 1").join(ends, "node", "left")
        rest = keep(rest.select("node", F.when(F.col("lifted"), F.col("above")).otherwise(F.col("parent")).alias("parent"), "kids", *values))
        # Rake: leaves, and the chains cut out above, hand their sums to their parents.
        leaves = rest.where("kids is null")
        given = leaves.select("parent", *values).union(cut.select("parent", *values))
        given = given.groupBy(F.col("parent").alias("node")).agg(*[F.sum(v).alias(f"more_{v}") for v in values])
        sums = [(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]
        tree = keep(rest.where("kids > 1").join(given, "node", "left").select("node", "parent", *sums))
        rounds.append((chain, leaves.select("node", *values)))
    totals = tree.select("node", *values)
    for chain, leaves in reversed(rounds):
        totals = totals.union(leaves)
        below = totals.select(F.col("node").alias("next"), *[F.col(v).alias(f"more_{v}") for v in values])
        sums = [(F.col(v) + F.col(f"more_{v}")).alias(v) for v in values]
        totals = keep(totals.union(chain.join(below, "next").select("node", *sums)))
    return totals


def id_digests(members: DataFrame, group: list[str], member: str, keep: Keep) -> DataFrame:
    """``group`` and ``sha256``, the digest of the group's ``member`` ids, ascending and joined by commas.

    Ids become texts of up to 65,536 each where they lie in the sorted table; only these are
    brought together, and a group's digest takes them one after the other.
    """
    placed = keep(members.select(*group, member).orderBy(*group, member).withColumn("place", F.monotonically_increasing_id()))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(member)), lambda i: i.cast("string")), ",")
    texts = placed.groupBy(*group, F.shiftright("place", 16).alias("run")).agg(text.alias("text"))
    names = [*group, "sha256"]

    def digest(batches):
        current, total = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*[batch.column(c).to_pylist() for c in [*group, "text"]]):
                if key == current:
                    total.update(b",")
                else:
                    if total:
                        done.append((*current, total.hexdigest()))
                    current, total = key, hashlib.sha256()
                total.update(text.encode())
            if done:
                yield pa.record_batch(list(map(pa.array, zip(*done))), names)
        if total:
            yield pa.record_batch([pa.array([v]) for v in (*current, total.hexdigest())], names)

    schema = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in group)
    dealt = texts.repartition(*group).sortWithinPartitions(*group, "run").select(*group, "text")
    return dealt.mapInArrow(digest, f"{schema}, sha256 string")


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, one row each.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts are empty,
    turns without a ``conv_id`` are left out, equal ``turn`` numbers are ordered by role and text,
    and repeated rows are repeated turns. ``conversations`` may name conversations (``conv_id``)
    that have no turns. A node is named by its ``depth`` and by ``conv_id``, the smallest conversation
    that begins with it. ``parent_conv_id`` names its parent (null for the root, the empty
    sequence), ``n_convs`` counts the conversations that begin with it, ``n_children`` the turns
    they go on with, ``n_leaves`` the childless nodes of its subtree (itself included) and
    ``saved_tokens`` the bytes of text that its subtree spares if each node is processed once.
    ``ends_sha256`` is the digest of the ids of conversations that end there. Without any
    conversation there is no node.
    """
    with scratch(turns.sparkSession, "conversation_trie") as keep:
        turns = keep(_prefixes(turns, keep))
        ends = turns.groupBy("conv_id").agg(F.max(F.struct(*PREFIX)).alias("end")).select("conv_id", "end.*")
        if conversations is not None:
            silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
            ends = ends.union(silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in PREFIX]))
        ends = keep(ends)
        root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
        root = root.select(*[F.lit(0).cast("long").alias(c) for c in PREFIX], "*", F.lit(0).cast("long").alias("size"))
        below = turns.groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("size", "own_x", "own_y")])
        before = {"above_depth": F.col("depth") - 1, "above_x": F.col("x").bitwiseXOR(F.col("own_x")), "above_y": F.col("y").bitwiseXOR(F.col("own_y"))}
        below = keep(below.withColumns(before).drop("own_x", "own_y"))
        above = list(before)
        kids = below.groupBy(*above).agg(F.count("*").alias("n")).toDF(*PREFIX, "n_children")
        nodes = keep(below.drop(*above).unionByName(root).join(kids, PREFIX, "left").fillna(0, ["n_children"]))
        parents = nodes.where("n_children > 0").select(*[F.col(c).alias(a) for c, a in zip(PREFIX, above)], F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n"))
        parents = spread_join(below, keep(parents), above).select(*PREFIX, "parent_conv_id")
        digests = id_digests(ends, PREFIX, "conv_id", keep)
        nodes = keep(nodes.join(parents, PREFIX, "left").join(digests, PREFIX, "left"))

        node, parent = F.struct("depth", "conv_id"), F.struct(F.col("depth") - 1, F.col("parent_conv_id").alias("conv_id"))
        own = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("size")
        tree = nodes.select(node.alias("node"), F.when(F.col("depth") > 0, parent).alias("parent"), *[v.alias(c) for c, v in zip(_TOTALS, own)])
        totals = subtree_totals(tree, _TOTALS, keep).select("node.*", *_TOTALS)
        digest = F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
        found = nodes.join(totals, ["depth", "conv_id"])
        return staged(found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *_TOTALS, digest), "conversation_trie")
