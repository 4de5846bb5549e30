"""Exact top-k search by inner product with MaxScore pruning.

Vectors are quantised to integers.  A shard keeps its components by dimension, as postings
with an upper bound of what each can add to a query's score.  A few full scores give a threshold that
the k best reach.  Dimensions are essential as long as those after them could reach it alone, and
scored for every vector; the others are looked up only for vectors that can still reach it.  The k best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.llm.staging import stage

QUERY_BLOCK = 1024
#: Copies of each query block, so that the shards of one block meet it in several tasks.
SPREAD = 16
STEP = 8  # non-essential dimensions looked up before vectors are dropped again
LARGEST = (1 << 63) - 1
PACKED = "ids binary, width int, data binary"


def quantised(vectors: pd.Series) -> np.ndarray:
    """floor(256 x) of every component; shorter vectors end in zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return np.floor(256 * out)


def _with_exact_scores(queries: np.ndarray, shard: np.ndarray) -> Iterator[np.ndarray]:
    """Scores of all vectors for each query in whole numbers of any size, cut to those a long can hold."""
    whole = np.array([[int(x) for x in row] for row in shard], object)
    for query in queries:
        scores = whole @ np.array([int(x) for x in query], object)
        yield np.array([max(-LARGEST, min(LARGEST, int(x))) for x in scores], np.int64)


def _competitive(query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray,
                 allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors that may be among the ``count`` best for a query, the best included, and their scores.

    Dimensions are ordered by how much they can tell vectors apart.
    """
    order = np.argsort(-np.abs(query) * (high - low), kind="stable")
    query, bounds = query[order], np.maximum(query * low, query * high)[order]
    after = np.append(np.cumsum(bounds[::-1])[::-1], 0.0)  # what the dimensions from here on can add
    alive = np.flatnonzero(allowed)
    # Full scores of some promising vectors give a threshold that the best reach.
    few = max(1, len(order) // 4)
    partial = query[:few] @ postings[order[:few]][:, alive]
    first = alive[np.argpartition(-partial, count - 1)[:count]]
    threshold = (query @ postings[np.ix_(order, first)]).min()
    # Essential are the dimensions without which a vector can't reach it.
    essential = max(few, int(np.argmax(after < threshold)) if (after < threshold).any() else len(order))
    partial += query[few:essential] @ postings[order[few:essential]][:, alive]
    for at in range(essential, len(order) + STEP, STEP):
        keep = partial + after[min(at, len(order))] >= threshold
        alive, partial = alive[keep], partial[keep]
        some = order[at:at + STEP]
        if len(some):
            partial = partial + query[at:at + STEP] @ postings[np.ix_(some, alive)]
    return alive, partial


def best_in_shard(queries: np.ndarray, own: np.ndarray, shard: np.ndarray, ids: np.ndarray,
                  k: int) -> list[tuple[int, int, int]]:
    """(query number, vector id, score) of each query's k best; ``own`` ids are left out.

    All values are integers in doubles.  Scores are exact below 2**53; where one could be larger, all
    are computed in whole numbers instead.
    """
    if not shard.size or not queries.size:
        return []
    postings = np.ascontiguousarray(shard.T)
    low, high = postings.min(axis=1), postings.max(axis=1)
    most = np.abs(queries).max(axis=0) @ np.maximum(np.abs(low), np.abs(high))
    exact = _with_exact_scores(queries, shard) if not most < 2.0 ** 53 else None
    out = []
    for number, query in enumerate(queries):
        allowed = ids != own[number]
        count = min(k, int(allowed.sum()))
        if exact:
            alive = np.flatnonzero(allowed)
            scores = next(exact)[alive]
        elif count:
            alive, scores = _competitive(query, postings, low, high, allowed, count)
        if count:
            top = np.lexsort((ids[alive], -scores))[:count]
            out += [(number, int(ids[alive[i]]), int(scores[i])) for i in top]
    return out


def nearest_vectors(vectors: DataFrame, is_query: str = "vec_id % 50 = 0", k: int = 5) -> DataFrame:
    """The ``k`` best other vectors for each row of ``vectors`` that ``is_query`` selects.

    Score: inner product of the components floor(256 x).  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, which is cut to the range of a long; equal scores rank by lower ``vec_id``.  Rows without an
    id or vector, or with a null or non-finite component, take no part.  A query's own id is no
    candidate; rows that repeat a query are answered once.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<double>").alias("embedding"))
    queries = stage(rows.filter(is_query).distinct(), "queries")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                data = quantised(batch["embedding"])
                yield pd.DataFrame({"ids": [batch["vec_id"].to_numpy(np.int64).tobytes()],
                                    "width": [data.shape[1]], "data": [data.tobytes()]})

    block = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).cast("int")
    asked = (queries.groupBy(block.alias("block"))
             .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
             .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    shards = (stage(rows.mapInPandas(pack, PACKED), "shards")
              .withColumn("copy", F.pmod(F.xxhash64("ids"), F.lit(SPREAD)).cast("int"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                own = np.array([q["vec_id"] for q in row.queries], np.int64)
                asked_for = quantised(pd.Series([q["embedding"] for q in row.queries]))
                ids = np.frombuffer(row.ids, np.int64)
                shard = np.frombuffer(row.data).reshape(len(ids), row.width)
                width = max(row.width, asked_for.shape[1])
                found = best_in_shard(
                    np.pad(asked_for, ((0, 0), (0, width - asked_for.shape[1]))), own,
                    np.pad(shard, ((0, 0), (0, width - row.width))), ids, k)
                yield pd.DataFrame([(own[n], (row.block << 32) + n, v, s) for n, v, s in found],
                                   columns=["query_id", "query", "vec_id", "score"])

    found = shards.join(asked, ["block", "copy"]).select("block", "ids", "width", "data", "queries") \
        .mapInPandas(search, "query_id long, query long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "query")
                               .orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
