"""Exact top-k search by integer inner product, using Fagin's threshold algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001). Candidates are partitioned into
shards and queries into blocks, and each block-shard pair (a tile) is processed in one task. The task sorts candidates
by each dimension and scans each list from the end that contributes most to the score. A query terminates early once
no unseen vector can displace its k-th result.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode, lit, row_number, sequence

from tillhouse.llm.partitions import repartition_by_group, hash_to_group, store
from tillhouse.operators.dedup import keep_first

_INT64_INFO = np.iinfo(np.int64)
# Number of queries a task processes at a time. Limits the size of the score matrix.
_QUERY_BATCH_SIZE = 1024


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray


class Matches(NamedTuple):
    """Parallel arrays of query row indices, candidate ids and scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def _compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products in float64 when that is exact, otherwise in Python integers clipped to int64."""
    left_floats = left.astype(np.float64)
    right_floats = right.astype(np.float64)
    if (
        np.abs(left_floats).sum(axis=1).max(initial=0)
        * np.abs(right_floats).max(initial=0)
        < 2**52
    ):
        return (left_floats @ right_floats.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)


def threshold_search(
    queries: Vectors, candidates: Vectors, k: int
) -> tuple[Matches, int]:
    """Return the top ``k`` candidates per query, excluding self-matches, and the number of scores computed.

    All queries scan the sorted lists together in rounds of increasing depth, so each round is one matrix product.
    """
    n_candidates, n_dims = candidates.matrix.shape
    sorted_lists = np.argsort(candidates.matrix, axis=0)
    weights = np.hstack([np.minimum(queries.matrix, 0), np.maximum(queries.matrix, 0)])
    # Column d scans dimension d in ascending order, and column d + n_dims in descending order.
    sorted_lists = np.hstack([sorted_lists, sorted_lists[::-1]])
    list_dims = np.tile(np.arange(n_dims), 2)
    top_k = Matches(*np.zeros((3, 0), np.int64))
    kth_scores = np.full(len(queries.ids), _INT64_INFO.min)
    active = np.arange(len(queries.ids))
    seen = np.zeros(n_candidates, bool)
    depth = n_scored = 0
    while len(active) and not seen.all():
        next_depth = depth + depth // 2 + 1
        reached = np.full(n_candidates, next_depth >= n_candidates)
        reached[sorted_lists[depth:next_depth, weights[active].any(axis=0)]] = True
        new_candidates = np.flatnonzero(reached & ~seen)
        depth = next_depth
        seen[new_candidates] = True

        scores = _compute_inner_products(
            queries.matrix[active], candidates.matrix[new_candidates]
        )
        n_scored += scores.size
        not_self = queries.ids[active, None] != candidates.ids[new_candidates]
        row, column = np.nonzero(not_self & (scores >= kth_scores[active, None]))
        matches = Matches(
            active[row], candidates.ids[new_candidates[column]], scores[row, column]
        )
        top_k = Matches(*map(np.concatenate, zip(top_k, matches)))
        order = np.lexsort((top_k.ids, ~top_k.scores, top_k.queries))
        rank = np.arange(len(order)) - np.searchsorted(
            top_k.queries[order], top_k.queries[order]
        )
        kth_scores[top_k.queries[order[rank == k - 1]]] = top_k.scores[
            order[rank == k - 1]
        ]
        top_k = Matches(*(values[order[rank < k]] for values in top_k))

        frontier = candidates.matrix[
            sorted_lists[min(depth, n_candidates - 1)], list_dims
        ]
        # An unseen vector could win a tie on id, so stop only when the k-th score strictly exceeds the upper bound.
        active = active[
            _compute_inner_products(weights[active], frontier[None, :])[:, 0]
            >= kth_scores[active]
        ]
    return top_k, n_scored


def _pad_vectors(table: pa.Table, n_dims: int) -> Vectors:
    matrix = np.zeros((len(table), n_dims), np.int64)
    has_value = (
        np.arange(n_dims) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
    return Vectors(table["vec_id"].to_numpy(), matrix)


def _search_tile(query_block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    n_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (query_block, shard)
    )
    candidates = _pad_vectors(shard, n_dims)
    results = []
    for offset in range(0, len(query_block) or 1, _QUERY_BATCH_SIZE):
        queries = _pad_vectors(query_block.slice(offset, _QUERY_BATCH_SIZE), n_dims)
        top_k, _ = threshold_search(queries, candidates, k)
        results.append(
            pa.table(
                {
                    "query_id": queries.ids[top_k.queries],
                    "vec_id": top_k.ids,
                    "score": top_k.scores,
                }
            )
        )
    return pa.concat_tables(results)


def _quantize(vectors: DataFrame, scale: int) -> DataFrame:
    valid = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    ).filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    quantizer = f"x -> coalesce(try_cast(floor({scale} * x) AS bigint), if(x < 0, {_INT64_INFO.min}, {_INT64_INFO.max}))"
    quantized = valid.selectExpr(
        "vec_id", f"transform(embedding, {quantizer}) AS vector"
    )
    return store(keep_first(quantized, ["vec_id"], ["vector"]), "vectors")


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    *,
    block_rows: int = 16_384,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all candidates if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x`` is quantized to
    ``floor(scale * x)``, so scores are exact integers, clipped to the int64 range. Ties are broken by the lower
    ``vec_id``, and candidates with the query's own id are excluded. Rows with a null id, a null vector, or a null or
    non-finite component are dropped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. If either input is empty, the result is empty.

    Args:
        block_rows, shard_rows: approximate number of queries and candidates per task. Neither affects the result.
            Each candidate is shuffled once per block, and each query once per shard.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _quantize(queries, scale)
    candidates = _quantize(candidates, scale)
    n_blocks = math.ceil(queries.count() / block_rows) or 1
    n_shards = math.ceil(candidates.count() / shard_rows) or 1
    n_tiles = n_blocks * n_shards
    first_tile = hash_to_group("vec_id", n_blocks) * n_shards
    shard_id = hash_to_group("vec_id", n_shards)
    tiled_queries = queries.withColumn(
        "tile", explode(sequence(first_tile, first_tile + n_shards - 1))
    )
    tiled_candidates = candidates.withColumn(
        "tile", explode(sequence(shard_id, lit(n_tiles - 1), lit(n_shards)))
    )
    matches = (
        repartition_by_group(tiled_queries, "tile", n_tiles)
        .groupBy("tile")
        .cogroup(
            repartition_by_group(tiled_candidates, "tile", n_tiles).groupBy("tile")
        )
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
