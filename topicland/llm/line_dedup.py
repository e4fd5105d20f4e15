"""Removal of passages that earlier documents, or earlier lines, already hold.

Lines are hashed, and winnowing picks fingerprints among them: from every stretch of lines with
``min_words`` words, the line with the smallest hash. Two copies of a passage of that length
thus share a fingerprint, wherever they stand. Only fingerprints that occur more than once are
followed up: stretches around them are matched as a whole with their first occurrence, and
matching stretches that overlap grow into the full repeated run. For that, every line has the
shortest stretch that begins with it and the shortest one that ends with it: the former reach the
run's first line and the latter its last, however short these lines are. All occurrences of a run
but the first are deleted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicland.llm import hashing
from topicland.llm.storage import free_name, spread_join, staged

_NEWLINE = np.arange(256) == 10
_BYTES = np.random.Generator(np.random.PCG64(13)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[10] = 0


def stretches(texts: pa.Array, min_words: int) -> tuple[np.ndarray, ...]:
    """The shortest stretches with ``min_words`` words from each line on and up to each line.

    Lines without one are left out, and a stretch that is both comes once. Returns its row, first line (blank lines don't count), number of lines, fingerprint, the
    fingerprint's line, and the hash of all its lines.
    """
    data, offsets = hashing.utf8(texts)
    starts = hashing.word_starts(data, offsets, _NEWLINE)
    words = np.searchsorted(hashing.word_starts(data, offsets), np.append(starts, len(data)))
    spoken = np.flatnonzero(np.diff(words))  # lines that have words
    if not len(spoken):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    lines = hashing.word_hashes(data, starts, _BYTES)[spoken]
    rows = np.searchsorted(offsets, starts[spoken], "right") - 1
    total = np.append(words[spoken], words[-1])
    end = np.searchsorted(total, total[:-1] + min_words)
    row_end = np.searchsorted(rows, rows, "right")
    first = np.flatnonzero(end <= row_end)
    back = np.searchsorted(total, total[1:] - min_words, "right") - 1
    last = np.flatnonzero(back >= np.searchsorted(rows, rows))
    last = last[end[back[last]] <= last]  # the others are there already
    first, end = np.append(first, back[last]), np.append(end[first], last + 1)
    width = end - first
    smallest, at = lines[first], first.copy()
    for k in range(1, int(width.max(initial=1))):
        here = np.flatnonzero(width > k)
        better = here[lines[first[here] + k] <= smallest[here]]
        smallest[better], at[better] = lines[first[better] + k], first[better] + k
    powers = hashing._powers(0x9E3779B97F4A7C15, len(lines) + 1)
    inverse = hashing._powers(pow(0x9E3779B97F4A7C15, -1, 1 << 64), len(lines) + 1)
    sums = np.append(np.uint64(0), np.cumsum(lines * powers[:-1], dtype=np.uint64))
    runs = hashing.mix((sums[end] - sums[first]) * inverse[first] + width.astype(np.uint64))
    begin = np.searchsorted(rows, rows[first])
    return rows[first], first - begin, width, smallest, at - begin, runs


def _posts(min_words: int):
    def posts(batches):
        for batch in batches:
            for part, texts in hashing.parts(batch, "text"):
                row, line, width, fingerprint, at, run = stretches(texts, min_words)
                yield pa.record_batch(
                    [
                        part.column("doc_id").take(pa.array(row)),
                        part.column("version").take(pa.array(row)),
                        pa.array(line, pa.int32()),
                        pa.array(width, pa.int32()),
                        pa.array(fingerprint.view(np.int64)),
                        pa.array(at, pa.int32()),
                        pa.array(run.view(np.int64)),
                    ],
                    ["doc_id", "version", "line", "width", "fingerprint", "at", "run"],
                )

    return posts


def _without(text: pd.Series, gone: pd.Series) -> pd.Series:
    """``text`` without the lines in ``gone``, [first, number] of lines that have words."""

    def cut(text, gone):
        if text is None or gone is None:
            return None
        lines = text.split("\n")
        spoken = [k for k, line in enumerate(lines) if line.strip(" \t\n\r\x0b\x0c")]
        drop = set()
        for start, width in gone:
            drop.update(spoken[start : start + width])
        return "\n".join(line for k, line in enumerate(lines) if k not in drop)

    return pd.Series([cut(*x) for x in zip(text, gone)], dtype=object)


def repeated_stretches(documents: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``version`` and ``gone``: the stretches of each text that occur earlier.

    Earlier means a smaller doc_id (null first), or an earlier line of the same text.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    posts = staged(
        documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("version")).mapInArrow(
            _posts(min_words),
            f"doc_id {kind}, version long, line int, width int, fingerprint long, at int, run long",
        ),
        "line_dedup",
    )
    place = F.struct("doc_id", "version", "at")
    number = F.count("*").alias("n")
    repeated = posts.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b"), number).where("a <> b")
    repeated = staged(repeated.select("fingerprint", "n"), "line_dedup")
    near = spread_join(posts, repeated, "fingerprint", "left_semi")
    near = staged(near.drop("fingerprint", "at"), "line_dedup")
    place = F.struct("doc_id", "version", "line")
    first = near.groupBy("run").agg(F.min(place).alias("a"), F.max(place).alias("b"), number).where("a <> b")
    first = staged(first.select("run", "a", "n"), "line_dedup")
    # Where a text repeats its lines over and over, stretches overlap their own first occurrence: that one stays.
    inside = F.struct("doc_id", "version").eqNullSafe(F.struct("a.doc_id", "a.version")) & (F.col("line") < F.col("a.line") + F.col("width"))
    later = spread_join(near, first, "run").where((place > F.col("a")) & ~inside)
    return later.groupBy("doc_id", "version").agg(F.collect_set(F.array("line", "width")).alias("gone"))


def drop_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` with later repeats of passages of ``min_words`` words or more cut from ``text``.

    A passage is a run of whole lines; lines must be equal to the byte, blank lines don't count.
    All rows and columns stay: a text that only repeats others becomes empty, null stays null,
    and ``n_chars``, if there, is set to the new length. Rows that are equal in doc_id and text
    count as one document and are treated alike.
    """
    version, gone, key = (free_name(documents, x) for x in ("version", "gone", "key"))
    cuts = repeated_stretches(documents, min_words).select(
        F.col("doc_id").alias(key), F.col("version").alias(version), F.col("gone").alias(gone)
    )
    marked = documents.withColumn(version + "_", F.xxhash64("doc_id", "text"))
    joined = marked.join(
        cuts, (marked[version + "_"] == cuts[version]) & marked["doc_id"].eqNullSafe(cuts[key]), "left"
    )
    touched = F.col(gone).isNotNull()
    text = F.when(touched, F.pandas_udf(_without, "string")(F.when(touched, F.col("text")), F.col(gone))).otherwise(F.col("text"))
    out = joined.withColumn("text", text)
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))
    return out.select(*["`" + c.replace("`", "``") + "`" for c in documents.columns])
