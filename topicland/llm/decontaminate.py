"""Benchmark items in documents, found by SimHash fingerprints of item-sized windows.

An item's fingerprint has a bit for each hash bit that most of its words share. Windows of a
document that are as long as an item get fingerprints too, and a multi-index finds all items
within ``RADIUS`` bits of a window: fingerprints are cut into one block more than that, so two of
them that differ in no more bits agree in a whole block. Pairs found are verified by the exact
similarity of their word shingles, each shingle weighted by how often it occurs.

A window that is similar enough to an item holds most of its shingles in their order, so only
windows that line up one of their shingles with the same shingle of an item get a fingerprint.
That loses nothing, and spares almost all of a clean corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicland.llm.storage import identified, staged, without

SHINGLE = 5
RADIUS = 15
BLOCKS = RADIUS + 1
BITS = 64 // BLOCKS


def _words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _shingles(words: Column) -> Column:
    """Hashes of every five neighbouring words, by position; none with fewer words."""

    def hashes(words: Column) -> Column:
        last = F.size(words) - SHINGLE
        places = F.sequence(F.lit(0), F.greatest(last, F.lit(0)))
        each = F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))
        return F.when(last >= 0, each)

    return _let(words, hashes)


def _counted(shingles: Column) -> Column:
    """Each shingle hashed with its number among equal ones: as sets, these compare like multisets."""
    return _let(
        F.array_sort(shingles),
        lambda ordered: F.transform(ordered, lambda x, i: F.xxhash64(x, i - F.array_position(ordered, x).cast("int"))),
    )


def _fingerprint(words: Column) -> Column:
    """64 bits, each set if it is set in the hashes of more than half of the words."""

    def bits(hashes: Column) -> Column:
        def add(total: Column, k: Column) -> Column:
            ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, k).cast("int"))
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), k)
            return total.bitwiseOR(F.when(2 * ones > F.size(hashes), bit).otherwise(F.lit(0).cast("long")))

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), bits)


def _blocks(fingerprint: Column) -> Column:
    """Block number and bits, in one number a block."""
    mask = (1 << BITS) - 1
    return F.array(*[F.shiftrightunsigned(fingerprint, BITS * k).bitwiseAND(mask) + (k << BITS) for k in range(BLOCKS)])


def find_items(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``words`` and ``similarity`` of benchmark items in documents.

    One row for each document and item that it holds with ``similarity`` or more, at the most
    similar place; ``start`` counts the text's words from 0. Case and punctuation don't matter.
    Items of fewer than five words have no shingle and can't be told from prose: they are not
    searched, nor are null texts and items. Repeated rows give one result.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("item")).distinct()
    items = items.where(F.size("item") >= SHINGLE).withColumn("shingles", _shingles(F.col("item")))
    items = items.select(
        "item_id", F.size("item").alias("length"), "shingles", _counted(F.col("shingles")).alias("counted"), _fingerprint(F.col("item")).alias("mark")
    )
    items = staged(items, "decontaminate")
    posts = items.select("length", F.posexplode("shingles").alias("at", "shingle")).distinct()
    posts = staged(posts, "decontaminate")  # written, so that Spark knows if it is small enough to broadcast

    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("version"), "text").where("text is not null")
    places = texts.select("doc_id", "version", F.posexplode(_shingles(_words(F.col("text")))).alias("place", "shingle"))
    starts = places.join(posts, "shingle").select("doc_id", "version", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "length")
    starts = starts.distinct().groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "length")).alias("windows"))
    starts = staged(starts.withColumnsRenamed({"doc_id": "id", "version": "held"}), "decontaminate")
    held = texts.join(starts, (F.col("version") == F.col("held")) & F.col("doc_id").eqNullSafe(F.col("id")))
    held = held.select("doc_id", "windows", _words(F.col("text")).alias("all"))
    cut = F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["length"].alias("length"), F.slice("all", w["start"] + 1, w["length"]).alias("words")))
    windows = held.select("doc_id", F.inline(cut)).where(F.size("words") >= SHINGLE)
    windows = windows.select("doc_id", "start", "length", _counted(_shingles(F.col("words"))).alias("own"), _fingerprint(F.col("words")).alias("print"))
    windows = staged(windows.distinct(), "decontaminate")

    left = windows.select("doc_id", "start", "length", "own", "print", F.explode(_blocks(F.col("print"))).alias("block"))
    right = items.select("item_id", "length", "counted", "mark", F.explode(_blocks(F.col("mark"))).alias("block"))
    near = left.join(right, ["length", "block"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("mark"))) <= RADIUS)
    shared = F.size(F.array_intersect("own", "counted"))
    near = near.withColumn("similarity", shared / (F.size("own") + F.size("counted") - shared)).where(F.col("similarity") >= similarity)
    best = F.max_by(F.struct("start", F.col("length").alias("words"), "similarity"), F.struct("similarity", -F.col("start")))
    return near.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def drop_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents`` without those that hold a benchmark item, whether or not ids are null or repeat."""
    leaks = find_items(identified(documents), benchmark, similarity).select("doc_id").distinct()
    return without(documents, staged(leaks, "decontaminate"))
