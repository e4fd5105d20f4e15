"""Groups of near copies: documents linked by the Jaccard similarity of their word shingles.

A document is the set of its distinct shingles of five words. Hashing the shingles into groups
and counting each group's members turns the set into a point, and the sum of two points'
coordinate minima bounds how many shingles the sets can share. An R-tree over such points
discards whole boxes of documents whose bound is too low; surviving pairs are verified on the
sets themselves.

Points of unrelated documents lie at much the same distance from each other, so one tree over a
whole corpus would prune little and its search would grow with the square of the corpus. The
points are therefore dealt to small trees first. Two sets that are similar enough share one of
their rarest shingles (a fixed share of each set, in one order for all), so each such shingle
that several sets have gets a tree of those sets. This loses no pair.

Equal sets are one point. Before the trees are searched, every point is compared with one or two
others of its tree, which joins large groups of near copies at the cost of a comparison for each
member; trees whose points all belong together by then are left out.

Near copies meet in many trees. Each point names a few of its trees, the smallest, and a tree
leaves a pair to any smaller one that both points name. So nearly every pair is found once, and
none is lost: the smallest tree that two points share never leaves it to another. Large trees are
searched in blocks, each pair of blocks in a task of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicland.llm import hashing
from topicland.llm.storage import Keep, scratch, staged

SHINGLE = 5
GROUPS = 128  # coordinates of a point
PARITIES = 1024  # finer groups, of which a set keeps only whether their counts are odd
NAMED = 16  # trees that a point names
BLOCK = 8192  # points of a tree that are searched in one task, or with those of one other block
SKETCH_BITS = 22  # counters for shingle frequencies, as a power of two
LEAF = 64  # points in a leaf of the tree, and boxes in a node
SMALL = 1_000_000  # rows of ids that may be sent to every executor

_LEVEL = np.uint64(58)  # a shingle's hash keeps 58 bits; the six above tell how common it is


def _row_shingles(texts: pa.Array):
    """Shingle hashes of all texts and the bounds of each text's own; short texts have one."""
    data, offsets = hashing.utf8(texts)
    starts = hashing.word_starts(data, offsets)
    words = hashing.word_hashes(data, starts)
    rows = hashing.words_of_rows(starts, offsets)
    count = np.diff(rows)
    hashes = hashing.shingles(np.append(words, np.zeros(SHINGLE, np.uint64)), SHINGLE)
    for k in np.flatnonzero((count > 0) & (count < SHINGLE)):
        own = np.append(words[rows[k] : rows[k + 1]], np.full(SHINGLE - count[k], count[k], np.uint64))
        hashes[rows[k]] = hashing.shingles(own, SHINGLE)[0]
    length = np.where(count < SHINGLE, np.minimum(count, 1), count - SHINGLE + 1)
    return hashes, rows[:-1], rows[:-1] + length


def shingle_levels(documents: DataFrame) -> np.ndarray:
    """How common shingles are, by the top bits of their hash: 0 for most, more for common ones.

    Counts cover all documents. Each task reports only counters well above its mean, so rare
    shingles cost nothing; a level steers the search and never decides on a pair.
    """
    size = 1 << SKETCH_BITS

    def count(batches):
        total = np.zeros(size, np.uint32)
        for batch in batches:
            for _, texts in hashing.parts(batch, "text"):
                hashes, begin, end = _row_shingles(texts)
                for low, high in zip(begin, end):
                    np.add.at(total, hashes[low:high] >> np.uint64(64 - SKETCH_BITS), np.uint32(1))
        often = np.flatnonzero(total >= max(4, 4 * total.mean()))
        for k in range(0, len(often), 1 << 16):
            some = often[k : k + (1 << 16)]
            yield pa.record_batch([pa.array(some, pa.int32()), pa.array(total[some].astype(np.int64))], ["slot", "n"])

    found = documents.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = found.select("slot", F.least(F.lit(63), F.floor(2 * F.log2("n"))).cast("byte").alias("level")).toArrow()
    levels = np.zeros(size, np.uint8)  # at most one row a counter came back
    levels[found["slot"].to_numpy()] = found["level"].to_numpy()
    return levels


def _set(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Distinct shingles, rare ones first."""
    level = levels[hashes >> np.uint64(64 - SKETCH_BITS)].astype(np.uint64)
    return np.unique((level << _LEVEL) | (hashes & np.uint64((1 << 58) - 1)))


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set: equal sets have equal names."""
    mixed = hashing.mix(shingles)
    return int(hashing.mix(np.array([mixed.sum(dtype=np.uint64) ^ hashing.mix(mixed + np.uint64(1)).sum(dtype=np.uint64)]))[0].view(np.int64))


def _parities(shingles: np.ndarray, groups: int = PARITIES) -> np.ndarray:
    """A bit for each fine group: two sets differ in at least as many shingles as in bits."""
    finer = (shingles // np.uint64(GROUPS) % np.uint64(groups)).astype(np.int64)
    return np.packbits((np.bincount(finer, minlength=groups) & 1).astype(np.uint8)).view(np.int64)


def _outline(shingles: np.ndarray) -> np.ndarray:
    """Parities of four to eight groups a shingle, in a power of two of them: a small part of the set's size."""
    return _parities(shingles, max(64, 1 << (4 * len(shingles) - 1).bit_length()))


def _sketches(levels: np.ndarray, percent: int):
    def sketch(batches):
        for batch in batches:
            for part, texts in hashing.parts(batch, "text"):
                hashes, begin, end = _row_shingles(texts)
                sizes, ids, points, odd, keys = [], [], [], [], []
                for low, high in zip(begin, end):
                    own = _set(hashes[low:high], levels)
                    n = len(own)
                    ids.append(_set_id(own))
                    sizes.append(n)
                    points.append(np.bincount((own % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32))
                    odd.append(_parities(own))
                    keys.append(own[: n - -(-percent * n // 100) + 1].view(np.int64) if n else own.view(np.int64))
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(ids, pa.int64()),
                        pa.array(points, pa.list_(pa.int32())),
                        pa.array(odd, pa.list_(pa.int64())),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "point", "odd", "keys"],
                )

    return sketch


def _sets(levels: np.ndarray):
    def sets(batches):
        for batch in batches:
            for part, texts in hashing.parts(batch, "text"):
                hashes, begin, end = _row_shingles(texts)
                found = [_set(hashes[low:high], levels).view(np.int64) for low, high in zip(begin, end)]
                check = [_set_id(x.view(np.uint64)) for x in found]
                outlines = pa.array([_outline(x.view(np.uint64)) for x in found], pa.list_(pa.int64()))
                yield pa.record_batch(
                    [part.column("set_id"), pa.array(check, pa.int64()), outlines, pa.array(found, pa.list_(pa.int64()))],
                    ["set_id", "check", "outline", "shingles"],
                )

    return sets


def close_pairs(points: np.ndarray, sizes: np.ndarray, groups: np.ndarray, guests: np.ndarray, percent: int):
    """Pairs of points of different groups, not both guests, whose overlap bound allows a link.

    The points are packed into an R-tree by group and size; the tree is joined with itself.
    """
    order = np.lexsort((sizes, groups))
    points, sizes, groups, guests = points[order], sizes[order], groups[order], guests[order]
    edges = np.arange(0, len(order), LEAF)
    tree = [(np.maximum.reduceat(points, edges), np.minimum.reduceat(sizes, edges), np.minimum.reduceat(groups, edges), np.maximum.reduceat(groups, edges))]
    while len(tree[-1][1]) > 1:
        high, small, first, last = tree[-1]
        edges = np.arange(0, len(small), LEAF)
        tree.append((np.maximum.reduceat(high, edges), np.minimum.reduceat(small, edges), np.minimum.reduceat(first, edges), np.maximum.reduceat(last, edges)))

    def may(high, small, other, other_small):
        """Shared shingles at most the summed minima; a link needs percent / (100 + percent) of both sizes."""
        shared = np.minimum(high[:, None], other[None]).sum(2, dtype=np.int64)
        return (100 + percent) * shared >= percent * (small[:, None] + other_small[None])

    def join(level: int, a: int, b: int):
        """Pairs below nodes a <= b of one level (level -1: the points)."""
        below = tree[level - 1] if level else (points, sizes, groups, groups)
        count = len(below[1])
        i, j = np.arange(a * LEAF, min(count, (a + 1) * LEAF)), np.arange(b * LEAF, min(count, (b + 1) * LEAF))
        keep = may(below[0][i], below[1][i], below[0][j], below[1][j])
        apart = ~((below[2][i][:, None] == below[3][j][None]) & (below[3][i][:, None] == below[2][j][None]) & (below[2][i] == below[3][i])[:, None])
        keep &= apart & (i[:, None] <= j[None])
        x, y = np.nonzero(keep)
        x, y = i[x], j[y]
        if level:
            for p, q in zip(x, y):
                yield from join(level - 1, p, q)
        elif len(x):
            keep = ~(guests[x] & guests[y]) & (100 * np.minimum(sizes[x], sizes[y]) >= percent * np.maximum(sizes[x], sizes[y]))
            yield order[x[keep]], order[y[keep]]

    if len(order) > 1:
        yield from join(len(tree) - 1, 0, 0)


def _elsewhere(x: np.ndarray, y: np.ndarray, tree: int) -> np.ndarray:
    """For rows of named trees, whether both name one that is smaller than ``tree``."""
    return ((x[:, :, None] == y[:, None]) & (x < tree)[:, :, None]).any((1, 2))


def _search(percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def search(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        points = table["point"].combine_chunks().flatten().to_numpy().reshape(len(ids), GROUPS)
        guests = table["guest"].to_numpy(zero_copy_only=False)
        named = table["named"].combine_chunks().flatten().to_numpy().reshape(len(ids), NAMED)
        tree, block, cell = table["tree"][0].as_py(), table["block"].to_numpy(), table["cell"][0].as_py()
        found = []
        for x, y in close_pairs(points, table["n_shingles"].to_numpy(), table["label"].to_numpy(), guests, percent):
            here = (block[x] != block[y]) | (cell["low"] == cell["high"])
            here[here] = ~_elsewhere(named[x[here]], named[y[here]], tree)
            found.append((x[here], y[here]))
        a = np.concatenate([ids[x] for x, _ in found] or [ids[:0]])
        b = np.concatenate([ids[y] for _, y in found] or [ids[:0]])
        return pa.table([np.minimum(a, b), np.maximum(a, b)], schema=schema)

    return search


def _linked(documents: DataFrame, pairs: DataFrame, points: DataFrame, levels: np.ndarray, percent: int, keep: Keep) -> DataFrame:
    """The ``pairs`` (a, b) of set ids whose sets are similar enough.

    Whole sets are made only for pairs that their points leave in question, and meet only if their
    outlines, a sixteenth to an eighth of their size, allow a link too.
    """
    with scratch(documents.sparkSession, "near_copies") as brief:
        pairs = brief(_possible(pairs.distinct(), points, percent))
        asked = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        ids = brief(asked.join(points, "set_id").select("set_id", F.col("doc_id").alias("id")))
        ids = F.broadcast(ids) if ids.count() <= SMALL else ids
        texts = documents.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("id"))).select("set_id", "text")
        sets = texts.mapInArrow(_sets(levels), "set_id long, check long, outline array<long>, shingles array<long>")
        sets = brief(sets.where("set_id = check").drop("check"))  # a row may repeat; so may its pairs
        pairs = brief(_alike(pairs, sets, percent))
        left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
        right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")).join(pairs.select("b").distinct(), "b", "left_semi")
        shared = F.size(F.array_intersect("x", "y"))
        both = F.size("x") + F.size("y") - shared
        return keep(pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * both).select("a", "b").distinct())


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose outlines differ in few enough places for a link.

    An outline twice as long as the other is folded in half, which gives the parities of half as many groups.
    """
    left = sets.select(F.col("set_id").alias("a"), F.col("outline").alias("v"), F.size("shingles").alias("n"))
    right = sets.select(F.col("set_id").alias("b"), F.col("outline").alias("w"), F.size("shingles").alias("m"))
    either, size = lambda x, y: x.bitwiseXOR(y), F.least(F.size("v"), F.size("w"))

    def fitted(outline: str) -> Column:
        halves = F.slice(outline, F.lit(1), size), F.slice(outline, size + 1, size)
        return F.when(F.size(outline) == size, F.col(outline)).when(F.size(outline) == 2 * size, F.zip_with(*halves, either))

    differ = F.aggregate(F.zip_with(fitted("v"), fitted("w"), either), F.lit(0), lambda total, x: total + F.bit_count(x))
    allowed = (100 + percent) * F.coalesce(differ, F.lit(0)) <= (100 - percent) * (F.col("n") + F.col("m"))
    return pairs.join(left, "a").join(right, "b").where(allowed).select("a", "b").distinct()


def components(edges: DataFrame, keep: Keep) -> DataFrame:
    """``node`` and ``label`` (the smallest node it is connected with) of all nodes in ``edges`` (a, b)."""
    with scratch(edges.sparkSession, "components") as brief:
        both = brief(edges.union(edges.select("b", "a")).toDF("node", "other").distinct())
        labels, moving = brief(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label"))), True
        while moving:
            seen = both.join(labels.toDF("other", "theirs"), "other").groupBy("node").agg(F.min("theirs").alias("theirs"))
            nearer = labels.join(seen, "node").select("node", F.least("label", "theirs").alias("next"), "label")
            jump = labels.toDF("next", "further")
            label = F.least("next", "further")
            after = brief(nearer.join(jump, "next").select("node", label.alias("label"), (label < F.col("label")).alias("moved")))
            labels, moving = after.select("node", "label"), not after.where("moved").isEmpty()
        return keep(labels)


def link(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Two documents link
    if the shingles they share are at least ``percent`` % of those that either has; a component
    is what links connect, named by its smallest doc_id. A text of one to four words is one
    shingle; an empty or null text has none, links with nothing and is its own component.
    Repeated rows are equal sets.
    """
    with scratch(documents.sparkSession, "near_copies") as keep:
        levels = shingle_levels(documents)
        kind = documents.schema["doc_id"].dataType.simpleString()
        rows = documents.select("doc_id", "text").mapInArrow(
            _sketches(levels, percent), f"doc_id {kind}, n_shingles long, set_id long, point array<int>, odd array<long>, keys array<long>"
        )
        rows = keep(rows)
        filled = rows.where("n_shingles > 0")
        copies = filled.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
        copies = keep(copies.drop("n"))
        single = filled.join(copies, "set_id", "left").where("first is null or doc_id = first")  # equal sets count once
        posts = single.select("set_id", F.explode("keys").alias("key")).repartition("key")
        member = F.xxhash64("set_id")
        shared = posts.groupBy("key").agg(
            F.min("set_id").alias("a"), F.max("set_id").alias("b"), F.bit_xor(member).alias("x"), F.count("*").alias("n")
        )
        # Shingles that the same sets have make one tree.
        shared = shared.where("a <> b").select("key", F.xxhash64("a", "b", "x", "n").alias("tree"))
        trees = keep(posts.join(shared.hint("shuffle_hash"), "key").select("tree", "set_id").distinct())
        points = single.join(trees.select("set_id").distinct(), "set_id")
        points = keep(points.select("set_id", "n_shingles", "point", "odd", "doc_id").dropDuplicates(["set_id"]))

        labels, edges = points.select("set_id", F.col("set_id").alias("label")), None
        for turn in (1, 2):
            placed = trees.join(labels, "set_id")
            centre = placed.groupBy("tree").agg(F.min_by(F.struct("set_id", "label"), F.xxhash64("set_id", F.lit(turn))).alias("centre"))
            pairs = placed.join(centre, "tree").where("label <> centre.label")
            pairs = pairs.select(F.least("set_id", "centre.set_id").alias("a"), F.greatest("set_id", "centre.set_id").alias("b"))
            found = _linked(documents, pairs, points, levels, percent, keep)
            edges = edges.union(found) if edges else found
            labels = _labelled(points, edges, keep)
        placed = trees.join(labels, "set_id")
        pairs = _apart(placed, points, percent, keep).groupBy("tree", "band", "cell").applyInArrow(_search(percent), "a long, b long")
        pairs = keep(_possible(pairs.distinct(), points, percent))
        # One pair between any two groups first: most links join groups that another link has joined.
        first = keep(_between(pairs, labels).groupBy("low", "high").agg(F.min(F.struct("a", "b")).alias("pair")).select("pair.*"))
        edges = edges.union(_linked(documents, first, points, levels, percent, keep))
        labels = _labelled(points, edges, keep)
        tried = _between(pairs, labels).select("a", "b").join(first, ["a", "b"], "left_anti")
        found = _linked(documents, tried, points, levels, percent, keep)
        labels = _labelled(points, edges.union(found), keep).where("label <> set_id").withColumnRenamed("label", "group")

        named = rows.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left")
        named = named.withColumn("group", F.coalesce("group", "set_id"))
        first = named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1").drop("n")
        alone = F.when(F.col("n_shingles") > 0, F.col("component_id"))
        return staged(named.join(first, "group", "left").select("doc_id", "n_shingles", F.coalesce(alone, "doc_id").alias("component_id")), "near_copies")


def _apart(placed: DataFrame, points: DataFrame, percent: int, keep: Keep) -> DataFrame:
    """What the trees (``placed``: tree, set_id, label) have to search: bands that hold several labels.

    Points come once in the ``band`` of their size and once as a ``guest`` of the next; those of
    a band with several blocks also come once for each ``cell``, a pair of blocks.
    """
    band = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 1e-9)) if percent < 100 else F.col("n_shingles")
    spread = placed.join(points.select("set_id", band.alias("band")), "set_id").withColumn("guest", F.explode(F.array(F.lit(False), F.lit(True))))
    spread = keep(spread.withColumn("band", F.col("band") + F.col("guest").cast("int")))
    bands = spread.groupBy("tree", "band").agg(F.min("label").alias("a"), F.max("label").alias("b"), F.min("guest").alias("guests"), F.count("*").alias("n"))
    bands = bands.where("a <> b and not guests").select("tree", "band", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    rest = keep(spread.join(bands, ["tree", "band"]))

    named = F.slice(F.concat(F.array_sort(F.collect_set("tree")), F.array_repeat(F.lit((1 << 63) - 1), NAMED)), 1, NAMED)
    asked = points.select("set_id", "n_shingles", "point").join(rest.groupBy("set_id").agg(named.alias("named")), "set_id")
    rest = rest.join(asked, "set_id").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "block").alias("low"), F.greatest(k, "block").alias("high")))
    return rest.withColumn("cell", F.explode(pair)).drop("blocks")


def _between(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of different labels, with these as ``low`` and ``high``."""
    left, right = labels.toDF("a", "one"), labels.toDF("b", "other")
    pairs = pairs.join(left, "a").join(right, "b").where("one <> other")
    return pairs.select("a", "b", F.least("one", "other").alias("low"), F.greatest("one", "other").alias("high"))


def _possible(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose summed coordinate minima and differing parities allow a link."""
    left = points.select(F.col("set_id").alias("a"), F.col("point").alias("p"), F.col("odd").alias("v"), F.col("n_shingles").alias("n"))
    right = points.select(F.col("set_id").alias("b"), F.col("point").alias("q"), F.col("odd").alias("w"), F.col("n_shingles").alias("m"))
    shared = F.aggregate(F.zip_with("p", "q", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    differ = F.aggregate(F.zip_with("v", "w", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    both = F.col("n") + F.col("m")
    allowed = ((100 + percent) * shared >= percent * both) & ((100 + percent) * differ <= (100 - percent) * both)
    return pairs.join(left, "a").join(right, "b").where(allowed).select("a", "b")


def _labelled(points: DataFrame, edges: DataFrame, keep: Keep) -> DataFrame:
    """``set_id`` and ``label`` of all points, those without edges labelled by themselves."""
    found = components(edges, keep).withColumnRenamed("node", "set_id")
    return points.select("set_id").join(found, "set_id", "left").select("set_id", F.coalesce("label", "set_id").alias("label"))
