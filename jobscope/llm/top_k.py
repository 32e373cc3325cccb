"""Exact nearest vectors by inner product, found by selecting on score histograms.

Scores of a query against all candidates are never stored or sorted. Every task
counts its scores per query in equal score intervals; the summed histogram tells
which interval holds the k-th highest score, and the next pass divides only that
interval, until it is one score wide. A last pass keeps what lies above the k-th
score, and of the ties at it only the smallest ids that still fit.

Queries are handled in blocks, so neither the driver nor a task ever holds more
than ``QUERY_BLOCK`` of them; each block passes over all candidates.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.sources.python_tasks import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

QUERY_BLOCK = 8192
INTERVALS = 1024
CELLS = 1 << 22
EXACT_IN_DOUBLE = 1 << 53
LARGEST_SCORE = 1 << 61


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an integer list column, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products; in floating point only where that is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if largest < EXACT_IN_DOUBLE:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries @ rows.T


def _scored(batches: Iterator[pa.RecordBatch], queries: np.ndarray):
    """Small tiles of the score matrix: first query, candidates' ids, scores."""
    width = queries.shape[1]
    for batch in batches:
        ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
        step = max(1, CELLS // max(1, len(ids)))
        for first in range(0, len(queries), step):
            yield first, ids, _scores(queries[first:first + step], rows)


def _histogram_task(query_ids, queries, low, interval, k):
    """Count the candidates of a partition in ``INTERVALS`` score intervals from ``low`` on."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(queries), INTERVALS + 1), np.int64)
        for first, ids, scores in _scored(batches, queries):
            own = slice(first, first + len(scores))
            at = np.clip((scores - low[own, None]) // interval[own, None], -1, INTERVALS)
            valid = (at >= 0) & (query_ids[own, None] != ids)
            cell = np.arange(len(scores))[:, None] * (INTERVALS + 1) + at
            counts[own] += np.bincount(cell[valid], minlength=counts[own].size).reshape(-1, INTERVALS + 1)
        # An interval below which k scores lie higher cannot hold the k-th score.
        higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, at = np.nonzero((counts > 0) & (higher < k))
        yield pa.record_batch({"query": query, "interval": at, "n": counts[query, at]})

    return count


def _selection_task(query_ids, queries, kth, free, k):
    """Keep a partition's candidates above the k-th score, and the smallest ids of the ties at it."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, ids, scores in _scored(batches, queries):
            own = slice(first, first + len(scores))
            order = np.argsort(ids, kind="stable")
            scores, sorted_ids = scores[:, order], ids[order]
            other = query_ids[own, None] != sorted_ids
            tied = (scores == kth[own, None]) & other
            keep = (scores > kth[own, None]) & other | tied & (tied.cumsum(axis=1) <= free[own, None])
            query, at = np.nonzero(keep)
            yield pa.record_batch({"query_id": query_ids[first + query], "vec_id": sorted_ids[at],
                                   "score": scores[query, at]})

    return select


def _block_top_k(rows: DataFrame, query_ids: np.ndarray, queries: np.ndarray, longest: float, k: int) -> DataFrame:
    """The ``k`` best candidates of one block of queries, as (query_id, rank, vec_id, score)."""
    reach = np.linalg.norm(queries.astype(np.float64), axis=1) * longest * 1.0001 + 1
    low = -np.minimum(reach, LARGEST_SCORE).astype(np.int64)
    width = 1 - 2 * low
    free = np.full(len(queries), k, np.int64)
    while (width > 1).any():
        interval = -(-width // INTERVALS)
        # Scores above the interval in question fall into the last cell and were counted before.
        found = (rows.mapInArrow(_histogram_task(query_ids, queries, low, interval, k),
                                 "query long, interval long, n long")
                 .groupBy("query", "interval").agg(F.sum("n").alias("n"))
                 .withColumn("reached", F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("interval"))))
                 .filter(F.col("reached") - F.col("n") < k)
                 .groupBy("query").agg(F.min("interval").alias("interval"), F.max("reached").alias("reached"),
                                       F.min_by("n", "interval").alias("n")).toPandas())
        at = np.zeros(len(queries), np.int64)
        at[found["query"]] = found["interval"]
        free[found["query"]] = k - (found["reached"] - found["n"])
        low, width = low + at * interval, interval
    best = rows.mapInArrow(_selection_task(query_ids, queries, low, free, k),
                           "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def exact_top_k(vectors: DataFrame, is_query: str, k: int = 5, key: str = "vec_id",
                vector: str = "vector") -> DataFrame:
    """For every row that satisfies the SQL condition ``is_query``, its ``k`` highest inner products with other rows.

    ``vector`` holds long integers whose inner products fit into a long. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; equal scores go to the smaller id. A query with fewer than ``k``
    candidates gets all of them. NULL vectors and NULL ids take no part, a row is no candidate of a query with
    its own id, repeated rows are candidates each, and vectors of unequal length count as if
    filled up with zeros. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector")) \
        .filter("vec_id IS NOT NULL AND vector IS NOT NULL")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    queries = rows.filter(F.expr(is_query))
    size = rows.agg(F.max(F.size("vector")).alias("width"), F.sqrt(F.max(norm)).alias("longest"),
                    F.count_if(F.expr(is_query)).alias("queries")).first()
    n_blocks = -(-size["queries"] // QUERY_BLOCK)
    result = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for block in range(n_blocks):
        own = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block).distinct().toArrow()
        if own.num_rows:
            own = own.combine_chunks()
            ids, matrix = own.column(0).to_numpy(), _matrix(own.column(1).combine_chunks(), size["width"])
            ids, first = np.unique(ids, return_index=True)
            result = result.union(_block_top_k(rows, ids, matrix[first], size["longest"], k))
    return result
