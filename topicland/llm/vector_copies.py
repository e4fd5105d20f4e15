"""Near duplicates among embeddings: vectors of one label whose cosine reaches a limit.

A cosine limit is a limit on the squared distance of unit vectors. All vectors are rotated alike and
split into blocks of few dimensions, and each block gets a share of that limit in proportion to its
dimensions. A pair within the limit must be within its share in at least one block (pigeonhole), so
a range search in every block finds it, and the cosine of the whole vectors decides. A pair counts
in the first block that finds it, so nothing has to be remembered between blocks.

Labels whose vectors fit into a task are searched there, block by block. Those of larger labels are
dealt to tasks by a tree of regions for each block, fitted on a sample; crowded regions are dealt on
in parts. Tasks return counts and spanning links, never pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicland.llm.kdtree import Tree
from topicland.llm.near_copies import components
from topicland.llm.storage import scratch, spread_join, staged

BLOCKS = 8
TASK = 1 << 19  # numbers in the vectors that a task keeps in its tree
SAMPLED = 1 << 16  # vectors read for fitting the regions, at most about this many
PER_CELL = 64  # sampled vectors for each region
LEAF = 64
PAIRS = 1 << 16  # pairs compared at a time

_GROUP = ["label", "dims", "block", "cell", "part"]
_PAYLOAD = ["vector", "n", "embedding"]


@lru_cache
def _rotation(dims: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.Generator(np.random.PCG64(dims)).normal(size=(dims, dims)))[0]


def _vectors(column: pa.ListArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims).astype(np.float64)


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in rotated coordinates; the same vector gives the same bits in every task."""
    largest = np.abs(vectors).max(1, keepdims=True)  # keeps squares within range
    vectors = vectors / largest
    unit = vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.einsum("ij,jk->ik", unit, _rotation(vectors.shape[1]))


def _shares(dims: int, least: float) -> list[tuple[slice, float]]:
    """Each block's coordinates and squared-distance budget, with room for rounding."""
    edges = np.linspace(0, dims, min(BLOCKS, dims) + 1).astype(int)
    return [(slice(a, b), 2 * (1 - least) * (b - a) / dims + 1e-12) for a, b in zip(edges, edges[1:])]


def _within(budget: float):
    def near(low, high, points):
        gap = np.maximum(low - points, 0) + np.maximum(points - high, 0)
        return np.einsum("ij,ij->i", gap, gap) <= budget

    return near


def _unite(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (each row's smallest known companion) after linking rows ``a`` with rows ``b``."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(group, group[group]):
            group = group[group]


def links(vectors: np.ndarray, weights: np.ndarray, guest: np.ndarray, blocks: list[int], least: float):
    """Links of the vectors with one another, but not between guests, as far as ``blocks`` find them first.

    Returns the summed ``weights`` of each vector's partners and the first row it is connected with.
    """
    turned, shares = _rotated(vectors), _shares(vectors.shape[1], least)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    norm = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    home, total, group = np.flatnonzero(~guest), np.zeros(len(vectors)), np.arange(len(vectors))

    def close(block, a, b):
        where, budget = shares[block]
        gap = turned[a, where] - turned[b, where]
        return np.einsum("ij,ij->i", gap, gap) <= budget

    for block in blocks:
        where, budget = shares[block]
        tree = Tree(turned[home, where], LEAF)
        own = np.full(len(vectors), -1)
        own[home] = tree.home(turned[home, where])
        for cell, rows, some in tree.reach(turned[:, where], _within(budget), own):
            rows = home[rows]
            for k in range(0, len(some), max(1, PAIRS // len(rows))):
                part = some[k : k + max(1, PAIRS // len(rows))]
                cosine = (vectors[rows] @ vectors[part].T) / (norm[rows][:, None] * norm[part][None])
                once = (own[part] != cell)[None] | (rows[:, None] < part[None])
                a, b = np.nonzero((cosine >= least) & once)
                a, b = rows[a], part[b]
                first = close(block, a, b)
                for earlier in range(block):
                    a, b = a[first], b[first]
                    first = ~close(earlier, a, b)
                a, b = a[first], b[first]
                if len(a):
                    total += np.bincount(a, weights[b], len(total)) + np.bincount(b, weights[a], len(total))
                    group = _unite(group, a, b)
    return total, group


def _search(least: float):
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("vector").combine_chunks()
        dims, block = table["dims"][0].as_py(), table["block"][0].as_py()
        blocks = [block] if block >= 0 else list(range(min(BLOCKS, dims)))
        ids, weights = table["vector"].to_numpy(), table["n"].to_numpy().astype(np.float64)
        guest = table["guest"].to_numpy(zero_copy_only=False)
        total, group = links(_vectors(table["embedding"].combine_chunks(), dims), weights, guest, blocks, least)
        found = np.flatnonzero(total)
        return pa.table([ids[found], total[found].astype(np.int64), ids[group[found]]], names=["vector", "n_links", "first"])

    return search


def _regions(vectors: DataFrame, large: DataFrame, task: int, least: float) -> dict[int, list[Tree]]:
    """For each large label, by its number, a tree of regions for every block."""
    sizes = {r.kind: (r.dims, r.n) for r in large.collect()}  # at most one row for each task
    numbers = sum(dims * n for dims, n in sizes.values())
    share = min(PER_CELL * numbers / task, SAMPLED) / sum(n for _, n in sizes.values())
    picked = F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    sample = vectors.where("kind >= 0").where(picked).select("kind", "embedding").toArrow().combine_chunks()
    trees, kinds = {}, sample["kind"].to_numpy()
    for kind, (dims, _) in sizes.items():
        own = sample["embedding"].combine_chunks().take(np.flatnonzero(kinds == kind))
        points = _rotated(_vectors(own, dims)) if len(own) else np.zeros((1, dims))
        trees[kind] = [Tree(np.ascontiguousarray(points[:, where]), PER_CELL, regions=True) for where, _ in _shares(dims, least)]
    return trees


def _dealt(trees: dict[int, list[Tree]], least: float):
    """Sends the vectors of large labels, for each block, to their own region and as guests to those in range."""

    def deal(batches):
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            for kind in np.unique(kinds):
                own = batch.take(np.flatnonzero(kinds == kind))
                dims = own.column("dims")[0].as_py()
                turned = _rotated(_vectors(own.column("embedding"), dims))
                for block, (tree, (where, budget)) in enumerate(zip(trees[kind], _shares(dims, least))):
                    points = turned[:, where]
                    home = tree.home(points)
                    visits = [(home, np.arange(len(own)), False)]
                    for cell, _, some in tree.reach(points, _within(budget), home):
                        some = some[home[some] < cell]
                        visits.append((np.full(len(some), cell), some, True))
                    for cell, some, guest in visits:
                        if len(some):
                            part = own.take(some)
                            place = [pa.array(np.full(len(some), block)), pa.array(cell), pa.array(np.full(len(some), guest))]
                            names = ["label", "dims", *_PAYLOAD]
                            yield pa.record_batch([*place, *map(part.column, names)], ["block", "cell", "guest", *names])

    return deal


def link(vectors: DataFrame, least: float = 0.98, task: int = TASK) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two rows link if their labels are equal and the cosine of their embeddings is at least ``least``
    (above 0), in double precision. ``n_links`` counts the other rows linked directly; a component is
    what links connect, named by its smallest ``vec_id``, whose row is ``kept``. Vectors of different
    length, with a null label, null, zero or with components that are null or not finite link with
    nothing. Repeated rows link with each other; null ids come last.
    """
    if not 0 < least <= 1:
        raise ValueError("the limit must be above 0 and at most 1")
    with scratch(vectors.sparkSession, "vector_copies") as keep:
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
        names = [F.when(usable, F.xxhash64(F.lit(k), "label", "embedding")).alias(c) for k, c in enumerate("xy")]
        rows = keep(vectors.select("vec_id", "label", "embedding", *names))
        same = rows.where("x is not null").groupBy("x", "y")
        same = same.agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("n"), F.min("vec_id").alias("vec_id"))
        same = keep(same.withColumns({"dims": F.size("embedding").cast("long"), "vector": F.monotonically_increasing_id()}))

        large = same.groupBy("label", "dims").agg(F.count("*").alias("n")).where(F.col("n") * F.col("dims") > task)
        large = keep(large.withColumn("kind", F.monotonically_increasing_id()))
        kinds = F.broadcast(large.select("label", "dims", "kind"))
        dealt = same.join(kinds, ["label", "dims"], "left").fillna(-1, ["kind"])
        place = {"block": F.lit(-1).cast("long"), "cell": F.lit(0).cast("long"), "part": F.lit(0).cast("long"), "guest": F.lit(False)}
        columns = [*_GROUP, "guest", *_PAYLOAD]
        groups = dealt.where("kind < 0").withColumns(place).select(*columns)
        if not large.isEmpty():
            kind, vector = same.schema["label"].dataType.simpleString(), same.schema["embedding"].dataType.simpleString()
            schema = f"block long, cell long, guest boolean, label {kind}, dims long, vector long, n long, embedding {vector}"
            dealt = keep(dealt.where("kind >= 0").mapInArrow(_dealt(_regions(dealt, large, task, least), least), schema))
            full = dealt.where("not guest").groupBy(*_GROUP[:4]).agg(F.ceil(F.count("*") * F.col("dims") / (2 * task)).alias("parts"))
            dealt = dealt.join(F.broadcast(full.where("parts > 1")), _GROUP[:4], "left").fillna(1, ["parts"])
            dealt = dealt.withColumn("own", F.when(F.col("guest"), -1).otherwise(F.pmod(F.xxhash64("vector"), "parts")))
            dealt = dealt.withColumn("part", F.explode(F.sequence(F.greatest("own", F.lit(0)), F.col("parts") - 1)))
            groups = groups.union(dealt.withColumn("guest", F.col("own") < F.col("part")).select(*columns))
        found = keep(groups.groupBy(*_GROUP).applyInArrow(_search(least), "vector long, n_links long, first long"))

        joined = components(found.where("vector <> first").select(F.col("vector").alias("a"), F.col("first").alias("b")), keep)
        counts = found.groupBy("vector").agg(F.sum("n_links").alias("n_links"))
        same = same.select("x", "y", "n", "vec_id", "vector").join(counts, "vector", "left").join(joined.withColumnRenamed("node", "vector"), "vector", "left")
        same = keep(same.withColumns({"n_links": F.coalesce("n_links", F.lit(0)) + F.col("n") - 1, "label": F.coalesce("label", "vector")}))
        smallest = same.groupBy("label").agg(F.min("vec_id").alias("component_id"), F.count("*").alias("n"))
        named = keep(spread_join(same.withColumnRenamed("n", "rows"), keep(smallest), "label").select("x", "y", F.col("rows").alias("n"), "n_links", "component_id"))
        linked = spread_join(rows.where("x is not null").select("vec_id", "x", "y"), named, ["x", "y"]).select("vec_id", "n_links", "component_id")
        alone = rows.where("x is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
        found = linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        return staged(found, "vector_copies")
