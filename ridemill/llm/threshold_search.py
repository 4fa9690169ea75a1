"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates are hash-partitioned into shards and queries into blocks, and each (block, shard) pair is
processed in one task. The task sorts the shard once per dimension, scans each list from its
highest-scoring end and fully scores every vector it encounters. A query terminates once its k-th
score exceeds the upper bound for unseen vectors. Each task emits at most k rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, forall, lit, pmod, row_number, sequence

SCALE = 256
SHARD_ROWS = 8192
BLOCK_ROWS = 2048

_NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max
# Doubles represent every integer up to this value exactly.
_MAX_EXACT_DOUBLE = 2.0**53
_MAX_READS_PER_STEP = 512


def _integer_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two integer-valued matrices and return the result as int64."""
    products = left @ right
    if products.dtype == object:
        products = np.clip(products, -_MAX_SCORE, _MAX_SCORE)
    return products.astype(np.int64)


def _top_k_per_row(
    scores: np.ndarray, indices: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's k highest scores and their ``indices``, breaking ties by lower index."""
    row, col = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    order = np.lexsort([indices[row, col], ~scores[row, col], row])
    top = order[np.searchsorted(row, np.arange(len(scores)))[:, None] + np.arange(k)]
    return scores[row[top], col[top]], indices[row[top], col[top]]


def threshold_algorithm(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    vec_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top k scores, their rows in ``vectors`` and the count of vectors scored.

    Both matrices must be integer-valued. Active queries share their sorted accesses, so their
    random accesses are batched into a single matrix product.
    """
    ascending = np.argsort(vectors, axis=0)
    # Queries that are positive in dimension j use list j; the others use list d + j.
    sorted_lists = np.hstack([ascending[::-1], ascending])
    dimensions = np.tile(np.arange(vectors.shape[1]), 2)
    uses_list = np.hstack([queries > 0, queries <= 0])
    weights = np.where(uses_list, np.hstack([queries, queries]), 0)

    top_scores = np.full((len(queries), k), _NO_SCORE)
    top_rows = np.zeros((len(queries), k), int)
    active = np.arange(len(queries))
    is_seen = np.zeros(len(vectors), bool)
    step = math.ceil(_MAX_READS_PER_STEP / sorted_lists.shape[1])
    for depth in range(0, len(vectors), step):
        batch = sorted_lists[depth : depth + step]
        accessed = batch[:, uses_list[active].any(axis=0)]
        new_rows = np.unique(accessed[~is_seen[accessed]])
        is_seen[new_rows] = True
        if len(new_rows):
            scores = _integer_matmul(queries[active], vectors[new_rows].T)
            scores[query_ids[active, None] == vec_ids[new_rows]] = _NO_SCORE
            rows = np.hstack(
                [top_rows[active], np.broadcast_to(new_rows, scores.shape)]
            )
            scores = np.hstack([top_scores[active], scores])
            top_scores[active], top_rows[active] = _top_k_per_row(scores, rows, k)
        # On a tie with the threshold, an unseen vector could still win the tie-break on id.
        threshold = _integer_matmul(weights[active], vectors[batch[-1], dimensions])
        active = active[top_scores[active, -1] <= threshold]
        if not len(active) or is_seen.all():
            break
    return top_scores, top_rows, int(is_seen.sum())


def _quantize(columns: list[pa.ChunkedArray], scale: int) -> list[np.ndarray]:
    """Convert each column to a matrix of ``floor(scale * x)``, in a dtype that keeps sums exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(sizes.max() for sizes in lengths))
    matrices = [np.zeros((len(column), width)) for column in columns]
    for matrix, column, sizes in zip(matrices, columns, lengths):
        values = pc.list_flatten(column).to_numpy().astype(float)
        limit = np.finfo(float).max / scale / 2
        matrix[np.arange(width) < sizes[:, None]] = np.floor(
            values.clip(-limit, limit) * scale
        )
    if (
        int(width) * math.prod(int(np.abs(matrix).max()) for matrix in matrices)
        < _MAX_EXACT_DOUBLE
    ):
        return matrices
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


def _search_shard(block: pa.Table, shard: pa.Table, k: int, scale: int) -> pa.Table:
    columns = [np.empty(0, np.int64)] * 3
    if len(block) and len(shard):
        shard = shard.sort_by("id")
        query_ids = block["id"].to_numpy()
        vec_ids = shard["id"].to_numpy()
        queries, vectors = _quantize([block["embedding"], shard["embedding"]], scale)
        scores, rows, _ = threshold_algorithm(queries, query_ids, vectors, vec_ids, k)
        has_score = scores > _NO_SCORE
        columns = [
            query_ids[np.nonzero(has_score)[0]],
            vec_ids[rows[has_score]],
            scores[has_score],
        ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return component.isNotNull() & (F.abs(component.cast("double")) < math.inf)

    vectors = df.select(F.col("vec_id").cast("bigint"), "embedding").toDF(
        "id", "embedding"
    )
    return vectors.filter(F.col("id").isNotNull() & forall("embedding", is_finite))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = SCALE,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an ``embedding`` array; extra columns are ignored. Components
    are quantized to ``floor(scale * x)``, and the score is their exact inner product, clamped to
    the bigint range. Ranks start at 1, ties go to the smaller id, and a query never matches its own
    id. Shorter vectors are zero-padded. Rows with a null id, a null vector or a null or non-finite
    component are dropped. Duplicate candidates are ranked separately, identical queries are
    deduplicated, and different queries with the same id share one ranking.
    """
    if k < 1:
        raise ValueError("At least one result must be asked for")
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    counts = {
        "block": max(math.ceil(queries.count() / block_rows), 1),
        "shard": max(math.ceil(candidates.count() / shard_rows), 1),
    }

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str) -> GroupedData:
        bucketed = df.withColumn(hash_col, pmod(F.hash("id"), lit(counts[hash_col])))
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(counts[replica_col] - 1)))
        )
        return replicated.groupBy("block", "shard")

    tiles = group_by_tile(queries, "block", "shard").cogroup(
        group_by_tile(candidates, "shard", "block")
    )
    matches = tiles.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, scale),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
