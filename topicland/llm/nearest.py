"""Approximate nearest neighbours by a permutation index.

A bounded sample of vectors serves as pivots. Every vector is represented by the pivots nearest
to it, in order; near vectors see the pivots in much the same order. An inverted file lists for
each pivot the vectors that rank it, with the rank. A query reads the lists of its own nearest
pivots and sums up differences of ranks (Spearman's footrule; a pivot that the other doesn't rank
counts as just behind its last). The vectors with the smallest sums are then ranked by their true
inner product.

Rows are dealt to shards of bounded size, each with inverted files of its own, and queries to
blocks; every block meets every shard, and the best of all shards are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicland.llm.storage import staged

SHARD = 8192  # vectors in a shard
BLOCK = 2048  # queries in a block


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the vectors that take part.

    Null, empty and zero vectors don't, nor do those with null, NaN or infinite components, rows
    without an id, and vectors of another length than most have.
    """
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", vector.alias("vector")).where("vec_id is not null and vector is not null")
    rows = rows.where(F.coalesce(fine, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1)
    return rows.join(F.broadcast(length), F.size("vector") == F.col("length")).select("vec_id", "vector")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def ranked_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest pivots of each vector, nearest first."""
    near = vectors @ pivots.T
    some = np.argpartition(-near, count - 1, axis=1)[:, :count] if count < len(pivots) else np.tile(np.arange(len(pivots)), (len(vectors), 1))
    order = np.argsort(-np.take_along_axis(near, some, 1), axis=1, kind="stable")
    return np.take_along_axis(some, order, 1)


def search_shard(ids, vectors, query_ids, queries, pivots: np.ndarray, ranks: int, share: float, most: int):
    """Nearest of one shard for each query: query positions, vector positions, inner products."""
    ranks = min(ranks, len(pivots))
    seen = ranked_pivots(vectors, pivots, ranks)
    flat = seen.ravel()
    order = np.argsort(flat, kind="stable")
    rows, places = (order // ranks).astype(np.int32), (order % ranks).astype(np.int16)
    bounds = np.searchsorted(flat[order], np.arange(len(pivots) + 1))
    keep = min(len(ids), max(10 * most, math.ceil(share * len(ids))))
    found = []
    for q, asked in enumerate(ranked_pivots(queries, pivots, ranks)):
        lists = [slice(bounds[pivot], bounds[pivot + 1]) for pivot in asked]
        behind = np.concatenate([np.maximum(places[listed], rank) for rank, listed in enumerate(lists)])
        # A pivot that both rank brings the footrule down from its largest value by twice this.
        saved = np.bincount(np.concatenate([rows[listed] for listed in lists]), ranks - behind, len(ids))
        near = np.argpartition(-saved, keep - 1)[:keep] if keep < len(ids) else np.arange(len(ids))
        near = near[ids[near] != query_ids[q]]
        if not len(near):
            continue
        true = vectors[near] @ queries[q]
        if len(near) > most:
            # Rounding differs between equal vectors here, so keep a margin and sum the few left alike.
            near = near[true >= np.partition(true, -most)[-most] - 1e-9 * np.abs(true).max()]
        true = (vectors[near] * queries[q]).sum(1)
        best = np.lexsort((ids[near], -true))[:most]
        found.append((np.full(len(best), q), near[best], true[best]))
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]


def nearest(
    vectors: DataFrame, queries: DataFrame, most: int = 20, pivots: int = 128, ranks: int = 64, share: float = 0.25
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``most`` nearest vectors.

    Nearness is the inner product, ties go to the smaller id, and a query doesn't find its own
    id. ``queries`` has the columns of ``vectors``. ``pivots`` vectors, picked by a hash of their
    id, make up the index; ``share`` of each shard, by footrule, is ranked by inner product. Repeated rows are
    results of their own.
    """
    rows = staged(usable(vectors), "nearest")
    asked = staged(usable(queries).withColumnsRenamed({"vec_id": "query_id", "vector": "query"}), "nearest")
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").toArrow()
    points = _matrix(chosen["vector"]) if len(chosen) else np.zeros((0, 0))
    shards, blocks = max(1, -(-rows.count() // SHARD)), max(1, -(-asked.count() // BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda column, n: F.pmod(F.xxhash64(column, F.lit(3)), F.lit(n)).cast("int")
    left = rows.select(dealt("vec_id", shards).alias("shard"), every(blocks).alias("block"), "vec_id", "vector")
    right = asked.select(every(shards).alias("shard"), dealt("query_id", blocks).alias("block"), "query_id", "query")
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(own: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(own) or not len(wanted) or not len(points):
            return schema.empty_table()
        ids, query_ids = own["vec_id"].to_numpy(), wanted["query_id"].to_numpy()
        q, v, score = search_shard(ids, _matrix(own["vector"]), query_ids, _matrix(wanted["query"]), points, ranks, share, most)
        return pa.table([query_ids[q], ids[v], score], schema=schema)

    key = ("shard", "block")
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
