"""Spelling variants: words one edit apart, and the common form that a rare one most likely means.

A word is a point of letter counts. Putting in or leaving out a letter moves it by one, replacing a
letter by at most two, so near words lie in a small range around it. Words of each length are kept
in k-d trees; a range search leaves out boxes that are further away, and what remains is compared
letter by letter. Every pair of lengths (equal, or one apart) is searched once.

Long lists of words are dealt to tasks by a tree of regions for each length, fitted on a sample; it
decides where words meet, never which words are near. Cells with too many words, say permutations
of the same letters, are dealt on in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicland.llm.kdtree import Tree
from topicland.llm.storage import scratch, staged

LETTERS = 32  # letter counts of a word; code points that agree modulo this number share one
MOST = 7  # counts stop here, so that the counts of a word add up within a byte
TASK = 1 << 19  # code points of the words that a task keeps in its tree
SAMPLED = 1 << 18  # words read for fitting the regions, at most about this many
PER_CELL = 64  # sampled words for each region
LEAF = 16
BLOCK = 1 << 22  # letters compared at a time

_ONES = np.uint64(0x0101010101010101)
_TASK = ["length", "cell", "block"]


def words_of(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of letters in the texts, with A-Z in lower case."""
    plain = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(F.regexp_extract_all(plain, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def _codes(words: pa.Array, width: int) -> np.ndarray:
    """The words' code points, one word a row, filled up with zeros."""
    size = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    codes = np.zeros((len(words), width), np.uint32)
    flat = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    codes[np.arange(width)[None] < size[:, None]] = flat
    return codes


def _counts(codes: np.ndarray) -> np.ndarray:
    """Letter counts of words of equal length, as bytes."""
    out = np.empty((len(codes), LETTERS), np.uint8)
    step = max(1, BLOCK // max(1, codes.shape[1]))
    for k in range(0, len(codes), step):
        some = codes[k : k + step]
        slots = np.arange(len(some))[:, None] * LETTERS + some % LETTERS
        out[k : k + step] = np.minimum(np.bincount(slots.ravel(), minlength=len(some) * LETTERS), MOST).reshape(-1, LETTERS)
    return out


def _sum(gaps: np.ndarray) -> np.ndarray:
    """Row sums of byte counts, eight at a time."""
    packed = gaps.view(np.uint64)
    total = packed[:, 0].copy()
    for k in range(1, packed.shape[1]):
        total += packed[:, k]
    return (total * _ONES) >> np.uint64(56)


def _one_swap(low, high, counts):
    """Which words may become a word of the box by replacing one letter."""
    return (_sum(np.maximum(low, counts) - counts) <= 1) & (_sum(counts - np.minimum(high, counts)) <= 1)


def _one_more(low, high, counts):
    """Which words may become a word of the box by putting in one letter."""
    return (_sum(np.maximum(low, counts) - counts) <= 1) & (_sum(counts - np.minimum(high, counts)) == 0)


def _inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``long`` is that of ``short`` with one letter put in."""
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= short.shape[1]


def near_pairs(home: np.ndarray, guests: np.ndarray):
    """Pairs (row of ``home``, row of ``guests`` or of ``home``) of words one edit apart.

    Both hold code points. ``home`` has words of one length; ``guests`` have the same length or are
    one letter shorter. A pair of ``home`` is given once, the second row counted from ``len(guests)`` on.
    """
    if not len(home):
        return
    counts, length = _counts(home), home.shape[1]
    tree = Tree(counts, LEAF)
    longer = guests.shape[1] == length
    others, meets = (np.concatenate([guests, home]), _one_swap) if longer else (guests, _one_more)
    own = np.concatenate([np.full(len(guests), -1), tree.home(counts)]) if longer else np.full(len(guests), -1)
    for cell, rows, some in tree.reach(_counts(others), meets, own):
        step = max(1, BLOCK // (len(rows) * length))
        for k in range(0, len(some), step):
            part = some[k : k + step]
            a, b = home[rows][:, None], others[part][None]
            if longer:
                found = (a != b).sum(2, dtype=np.uint32) == 1
                found &= (own[part] != cell)[None] | (rows[:, None] < (part - len(guests))[None])
                x, y = np.nonzero(found)
            else:
                x, y = np.nonzero(((a[..., :-1] == b) | (a[..., 1:] == b)).all(2))
                fits = _inserted(others[part[y]], home[rows[x]])
                x, y = x[fits], y[fits]
            if len(x):
                yield rows[x], part[y]


def _search(table: pa.Table) -> pa.Table:
    """For the words of a task, how many near words were found here and the first of them by count and spelling."""
    table = table.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    words, length = table["word"].combine_chunks(), table["length"][0].as_py()
    size, guest = pc.utf8_length(words).to_numpy(zero_copy_only=False), table["guest"].to_numpy(zero_copy_only=False)
    near, first = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    at = np.flatnonzero(~guest)
    home = _codes(words.take(at), length)
    for width in (length, length - 1):
        visiting = np.flatnonzero(guest & (size == width))
        everyone = np.concatenate([visiting, at])
        for x, y in near_pairs(home, _codes(words.take(visiting), width)):
            x, y = at[x], everyone[y]
            for a, b in ((x, y), (y, x)):
                near += np.bincount(a, minlength=len(words))
                np.minimum.at(first, a, b)  # rows are in order of preference
    found = np.flatnonzero(near)
    best = table.take(first[found])
    return pa.table([words.take(found), pa.array(near[found]), best["n"], best["word"]], names=["word", "n_near", "form_n", "form"])


def _regions(words: DataFrame) -> dict[int, Tree]:
    """A tree of regions for each length whose words are too many for a task."""
    sizes = words.groupBy("length").agg(F.count("*").alias("n")).where(F.col("n") * F.col("length") > TASK)
    sizes = {r.length: r.n for r in sizes.collect()}  # at most one row for each task
    if not sizes:
        return {}
    chars = sum(length * n for length, n in sizes.items())
    share = min(PER_CELL * chars / TASK, SAMPLED) / sum(sizes.values())
    picked = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    sample = words.where(F.col("length").isin(list(sizes)) & picked).select("length", "word").toArrow()
    lengths = sample["length"].to_numpy()
    trees = {}
    for length in sizes:
        own = sample["word"].filter(pa.array(lengths == length)).combine_chunks()
        if len(own):
            trees[length] = Tree(_counts(_codes(own, length)).astype(np.uint8), PER_CELL, regions=True, step=1)
    return trees


def _dealt(trees: dict[int, Tree]):
    """Sends each word to its own cell and, as a guest, to all cells that may hold near words."""

    def deal(batches):
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                own = batch.take(np.flatnonzero(lengths == length))
                tree, longer = trees.get(length), trees.get(length + 1)
                rows, cells, home = np.arange(len(own)), np.zeros(len(own), np.int64), None
                counts = _counts(_codes(own.column("word"), length)) if tree or longer else None
                visits = [(length, cells, rows, False)]
                if tree:
                    home = tree.home(counts)
                    visits = [(length, home, rows, False)]
                    visits += [(length, np.full(len(some), cell), some[home[some] < cell], True) for cell, _, some in tree.reach(counts, _one_swap, home)]
                if longer:
                    visits += [(length + 1, np.full(len(some), cell), some, True) for cell, _, some in longer.reach(counts, _one_more, np.full(len(own), -1))]
                else:
                    visits.append((length + 1, cells, rows, True))
                for at, cell, some, guest in visits:
                    if len(some):
                        part = own.take(some)
                        columns = [pa.array(np.full(len(some), at)), pa.array(cell[: len(some)]), pa.array(np.full(len(some), guest)), part.column("word"), part.column("n")]
                        yield pa.record_batch(columns, ["length", "cell", "guest", "word", "n"])

    return deal


def variants(words: DataFrame, least_length: int = 7, least_n: int = 2, factor: int = 10) -> DataFrame:
    """One row for each distinct ``word`` of at least ``least_length`` code points that occurs ``least_n`` times.

    ``words`` holds one row for each occurrence; null words are left out. ``n`` counts occurrences and
    ``n_near`` the near words, those that differ by exactly one code point put in, left out or
    replaced. The near word of the largest ``n`` (ties: the first in code-point order) is the word's
    ``form`` if it occurs at least ``factor`` times as often (``form_n`` times), else null. ``root``
    follows the forms to the last one and is the word itself if it has none.
    """
    if factor < 2:
        raise ValueError("a form must be more frequent than its variants")
    with scratch(words.sparkSession, "spelling") as keep:
        words = words.groupBy("word").agg(F.count("*").alias("n")).withColumn("length", F.length("word").cast("long"))
        words = keep(words.where((F.col("length") >= least_length) & (F.col("n") >= least_n)))
        dealt = keep(words.mapInArrow(_dealt(_regions(words)), "length long, cell long, guest boolean, word string, n long"))
        full = dealt.where("not guest").groupBy("length", "cell").agg(F.ceil(F.count("*") * F.col("length") / (2 * TASK)).alias("blocks"))
        dealt = dealt.join(F.broadcast(full.where("blocks > 1")), ["length", "cell"], "left").fillna(1, ["blocks"])
        own = F.when(F.col("guest"), -1).otherwise(F.pmod(F.xxhash64("word"), "blocks"))
        dealt = dealt.withColumn("own", own).withColumn("block", F.explode(F.sequence(F.greatest("own", F.lit(0)), F.col("blocks") - 1)))
        dealt = dealt.select(*_TASK, (F.col("own") < F.col("block")).alias("guest"), "word", "n")
        found = dealt.groupBy(*_TASK).applyInArrow(_search, "word string, n_near long, form_n long, form string")
        best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
        found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
        common = F.col("best.less") <= -factor * F.col("n")
        form, form_n = F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")
        found = keep(words.join(found, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form, form_n))
        roots, moving = found.where("form is not null").select("word", F.col("form").alias("root")), True
        while moving:  # forms are ever more frequent, so there are few steps
            ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
            moved = F.col("further").isNotNull().alias("moved")
            steps = keep(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), moved))
            roots, moving = steps.drop("moved"), not steps.where("moved").isEmpty()
        named = found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
        return staged(named.select("word", "form", "root", "n", "n_near", "form_n"), "spelling")
