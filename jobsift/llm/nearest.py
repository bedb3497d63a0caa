"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it meets a fixed set of pivots, nearest first. Vectors
that are close see the pivots in much the same order, so the footrule distance between two orders
(how far each pivot moves) predicts which vectors are near. The index keeps, for each pivot, the
place it has for every vector of a block. A query adds up the moves of all pivots over these lists,
takes the share of the block with the smallest sums, and ranks those by exact inner product.

Orders only tell directions, while an inner product also grows with length. So vectors get one more
coordinate that makes all of them equally long, and queries a zero there: the inner products stay the
same, and the largest now belong to the nearest directions.

Queries and vectors meet block by block: each pair of blocks is one group of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

PIVOTS, RERANK_SHARE = 256, 0.2
VECTOR_BLOCK, QUERY_BLOCK = 8192, 2048
_LEAST = 256


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors with an id and finite numbers, not all zero, each (id, vector) once."""
    fit = F.expr("size(embedding) > 0 and "
                 "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) "
                 "and exists(embedding, x -> x != 0)")
    return vectors.where(F.col("vec_id").isNotNull() & fit).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding").distinct()


def _levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors in units of ``longest``, with the coordinate that gives each the length 1."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(1.0 - (scaled ** 2).sum(1), 0.0))
    return np.column_stack([scaled, rest])


def _places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector the place of each pivot, nearest first."""
    order = np.argsort(-vectors @ pivots.T, axis=1, kind="stable")
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None], 1)
    return places


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, pivots: np.ndarray,
                 longest: float, nearest: int, share: float) -> pd.DataFrame:
    """The best ``nearest`` vectors of a block for each query: query_id, vec_id, score. ``pivots`` are
    levelled to ``longest``, the length of the longest vector of all blocks."""
    ids = vectors["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    exact = np.stack(vectors["embedding"].to_numpy()).astype(np.float64)[order]
    asked = np.stack(queries["embedding"].to_numpy()).astype(np.float64)
    lists = np.ascontiguousarray(_places(_levelled(exact, longest), pivots).T)
    wanted = min(len(ids), max(_LEAST, nearest + 1, int(share * len(ids))))
    found = []
    asked_places = _places(asked / longest, pivots[:, :-1])
    for query, vector, places in zip(queries["vec_id"], asked, asked_places):
        moves = np.zeros(len(ids), np.int32)
        for other, place in zip(lists, places):
            moves += np.abs(other - place)
        near = np.sort(np.argpartition(moves, wanted - 1)[:wanted])
        near = near[ids[near] != query]
        scores = exact[near] @ vector
        best = np.argsort(-scores, kind="stable")[:nearest]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]],
                                   "score": scores[best]}))
    return pd.concat(found)


def nearest_vectors(vectors: DataFrame, every: int = 20, nearest: int = 20, pivots: int = PIVOTS,
                    share: float = RERANK_SHARE) -> DataFrame:
    """The ``nearest`` vectors by inner product for each row of ``vectors`` (vec_id, embedding) whose id
    is divisible by ``every``: query_id, rank (from 1), vec_id, score. Ties go to the smaller id.

    Vectors that are null, all zero or hold null or non-finite numbers take no part, nor do those of
    another length than most have. Repeated rows count once. The pivots are a fixed sample: the first
    ``pivots`` vectors in hash order. ``share`` of each block (at least 256) is ranked exactly."""
    usable = stored(_usable(vectors), "vectors")
    spark = vectors.sparkSession
    empty = "query_id long, rank int, vec_id long, score double"
    length = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(
        F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], empty)
    usable = usable.where(F.size("embedding") == length["length"])
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2)
    longest = max(usable.agg(F.sqrt(F.max(squares))).first()[0], 1e-300)
    points = _levelled(np.array([r["embedding"] for r in chosen], np.float64), longest)
    model = spark.sparkContext.broadcast(points)
    queries = usable.where(F.col("vec_id") % every == 0)
    vector_blocks = usable.count() // VECTOR_BLOCK + 1
    query_blocks = queries.count() // QUERY_BLOCK + 1

    def spread(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """``rows`` in ``blocks``, each repeated for every block of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(asked, block, model.value, longest, nearest, share)

    asked = spread(queries, "query_block", query_blocks, "vector_block", vector_blocks)
    blocks = spread(usable, "vector_block", vector_blocks, "query_block", query_blocks)
    found = (asked.groupBy("query_block", "vector_block")
             .cogroup(blocks.groupBy("query_block", "vector_block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))

