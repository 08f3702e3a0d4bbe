"""Exact search for the largest inner products by segment statistics.

Vectors are cut into segments at several resolutions, and of each segment only the mean and
the deviation are kept. They bound the squared distance of two vectors from below, by the sum
over segments of width * ((difference of means)^2 + (difference of deviations)^2). With the
vectors' lengths this bounds their inner product from above. Candidates are ruled out coarse to
fine, and the products of the survivors are computed, so the result is exact.

Queries and candidates meet in blocks of bounded size; a block gives its best k for each
query, and of these the best k remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and candidates that meet in one group, and segments at each resolution.
QUERIES, CANDIDATES, RESOLUTIONS = 1024, 8192, (1, 4, 16)


def statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that distances bound distances."""
    edges = np.unique(np.linspace(0, x.shape[1], segments + 1).astype(int))
    width = np.diff(edges)
    mean = np.add.reduceat(x, edges[:-1], axis=1) / width
    square = np.add.reduceat(x * x, edges[:-1], axis=1) / width
    deviation = np.sqrt(np.maximum(0, square - mean * mean))
    return np.concatenate([mean, deviation], axis=1) * np.sqrt(np.concatenate([width, width]))


def whole_products(matrix: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers: in doubles where those are exact, else in Python's."""
    if np.abs(matrix).max(initial=0) * np.abs(x).max(initial=0) * len(x) < 2.0**53:
        return (matrix @ x).astype(np.int64)
    return np.array([sum(int(a) * int(b) for a, b in zip(row, x, strict=True)) for row in matrix], np.int64)


def best_of_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's id with the ids and scores of its k best candidates in the block."""
    levels = [(statistics(queries, n), statistics(vectors, n)) for n in RESOLUTIONS if n <= vectors.shape[1]]
    # |x|^2 + |y|^2 - distance^2 = 2 x.y, and the statistics keep the lengths; room for rounding
    room = 1e-9 * (np.square(queries).sum(1)[:, None] + np.square(vectors).sum(1)) + 1
    coarse = levels[0][0] @ levels[0][1].T + room
    for q, query_id in enumerate(query_ids.tolist()):
        left = np.flatnonzero(ids != query_id)
        if len(left) > k:
            # the most promising candidates set the mark that the others must reach
            first = left[np.argpartition(-coarse[q, left], k)[: 4 * k]]
            mark = np.sort(whole_products(vectors[first], queries[q]))[-k]
            left = left[coarse[q, left] >= mark]
            for mine, theirs in levels[1:]:
                left = left[theirs[left] @ mine[q] + room[q, left] >= mark]
        score = whole_products(vectors[left], queries[q])
        best = np.lexsort((ids[left], -score))[:k]
        yield query_id, ids[left[best]], score[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query the k candidates with the largest inner product of scaled whole numbers.

    Takes `vec_id` and `embedding`; a component x counts as floor(scale * x). Queries are the
    rows for which `is_query` holds, candidates all rows with another vec_id. Ties go to the
    smaller vec_id. Returns `query_id`, `rank` (from 1), `vec_id` and `score`.

    Vectors that are null or empty or hold a null, infinite or undefined component take no
    part. Only vectors of one length are compared. Rows that repeat a vec_id count once.
    """
    number = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
    rows = rows.withColumn("_query", F.coalesce(is_query, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), number.alias("v"), F.size("embedding").alias("n"), "_query")
    counts = rows.groupBy("_query").count().collect()
    blocks = -(-sum(row["count"] for row in counts if row["_query"]) // QUERIES) or 1
    shards = -(-sum(row["count"] for row in counts) // CANDIDATES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    asked = rows.where("_query").select("n", deal(blocks).alias("block"), every(shards).alias("shard"), "id", "v")
    held = rows.select("n", every(blocks).alias("block"), deal(shards).alias("shard"), "id", "v")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if left.num_rows and right.num_rows:
            ids, once = np.unique(right["id"].to_numpy(), return_index=True)
            query_ids, first = np.unique(left["id"].to_numpy(), return_index=True)
            found = best_of_block(_matrix(left["v"])[first], query_ids, _matrix(right["v"])[once], ids, k)
            for query, best, scores in found:
                out += [(query, i, s) for i, s in zip(best.tolist(), scores.tolist(), strict=True)]
        columns = list(zip(*out, strict=True)) or [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    held = held.toDF(*held.columns)  # columns of their own, as both sides come from one table
    keys = ["n", "block", "shard"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
