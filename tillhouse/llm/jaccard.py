"""Cluster near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

1. Prefix filtering: shingles are counted across all distinct texts, and each set is sorted by ascending frequency to
   keep boilerplate out of its prefix. A set with no shared prefix shingle cannot match, which prunes most documents.
2. Twin collapsing: texts that differ only in shingles unique to them, such as one page with changing dates, overlap
   equally with every other text. They are twins in the similarity graph, so only one representative is joined.
3. Blocking: each shingle is assigned to the neighborhood of one text that contains it, and each set is replicated to
   the neighborhoods of its prefix. Similar sets are guaranteed to share one. Near-duplicates need few neighborhoods
   because their shingles occur in the same texts.
4. Tiling: large neighborhoods are split into blocks, and each pair of blocks forms a tile. Tiles are joined by
   :mod:`tillhouse.llm.set_join`. A tile emits one row per matched set rather than one per pair.
5. Component pruning: when edge counts are not needed, each block of a large neighborhood is first compared with its
   two adjacent blocks. The largest resulting component is marked ``settled``, and its members are then compared only
   with sets outside it.
"""

import hashlib
import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sha2,
    when,
)

from tillhouse.llm.arrays import Ragged, mix64, lengths_to_offsets, stable_argsort
from tillhouse.llm.columns import restore_input_columns, nest_input_columns
from tillhouse.llm.corpus import (
    CHUNK_BYTES,
    DistinctTexts,
    KeyOccurrences,
    DuplicateKeyFinder,
)
from tillhouse.llm.partitions import hash_to_group, get_shuffle_partitions, store
from tillhouse.llm.set_join import InvertedIndex, prefix_lengths, find_similar_sets
from tillhouse.llm.words import shingle_sets
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import lookup

_SHINGLES_PER_BLOCK = 300_000
# Smaller blocks increase parallelism, but replicate each set to more tiles.
_MIN_BLOCK_FRACTION = 1 / 8
# The blocks to compare a set's block with: the adjacent ones, or all that could still yield a useful edge.
_ADJACENT_BLOCKS = "sequence(greatest(block - 1, 0), least(block + 1, open_blocks - 1))"
_REMAINING_BLOCKS = "sequence(0, open_blocks + if(settled, 0, settled_blocks) - 1)"
# Up to this many blocks, an all-pairs comparison costs no more than comparing adjacent blocks first.
_SMALL_BLOCK_COUNT = 4
_SHINGLE_SET_SCHEMA = "doc_id long, copies long, n_shingles long, n_shared long, shared binary, profile binary, neighborhoods array<long>"


def _extract_shingle_keys(width: int, chunk: pa.Table) -> KeyOccurrences:
    sets = shingle_sets(Ragged.from_arrow(chunk["text"]), width)
    labels = mix64(chunk["doc_id"].to_numpy().astype(np.uint64)).astype(np.uint32)
    return KeyOccurrences(sets.values, np.repeat(labels, sets.lengths))


def _build_ordered_shingle_sets(
    width: int,
    threshold: Fraction,
    chunk: pa.Table,
    find_duplicates: DuplicateKeyFinder,
) -> pa.Table:
    """Return each text's set size and, if it passes the prefix filter, its shared shingles by ascending frequency.

    ``profile`` is a digest of the size and the shared shingles. Texts with the same ``profile`` form a twin group.
    """
    sets = shingle_sets(Ragged.from_arrow(chunk["text"]), width)
    duplicates = find_duplicates(sets.values)
    offsets = np.searchsorted(duplicates.positions, sets.bounds)
    prefix_sizes = prefix_lengths(np.diff(offsets), sets.lengths, threshold)
    shared, profiles, neighborhoods = ([None] * sets.n_rows for _ in range(3))
    for row in np.flatnonzero(prefix_sizes):
        order = offsets[row] + stable_argsort(
            duplicates.counts[offsets[row] : offsets[row + 1]]
        )
        shared[row] = sets.values[duplicates.positions[order]].tobytes()
        profiles[row] = hashlib.sha256(
            shared[row] + len(sets.row(row)).to_bytes(8)
        ).digest()
        neighborhoods[row] = sorted(
            set(duplicates.labels[order[: prefix_sizes[row]]].tolist())
        )
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "copies": chunk["copies"],
            "n_shingles": sets.lengths,
            "n_shared": np.diff(offsets),
            "shared": pa.array(shared, pa.binary()),
            "profile": pa.array(profiles, pa.binary()),
            "neighborhoods": pa.array(neighborhoods, pa.list_(pa.int64())),
        }
    )


def _explode_neighborhoods(twins: DataFrame) -> DataFrame:
    """Return one row per twin group and neighborhood, with ``settled`` initialized to false."""
    return twins.select(
        "doc_id",
        "copies",
        "n_shingles",
        col("neighborhoods")[0].alias("lowest"),
        explode("neighborhoods").alias("neighborhood"),
        lit(False).alias("settled"),
    )


def _count_blocks(among: Column, block_sets: int) -> Column:
    """Return an aggregate expression for the number of blocks needed for the rows where ``among`` is true."""
    n_sets = count_if(among)
    n_shingles = F.sum(when(among, col("n_shingles")))
    return least(
        ceil(greatest(n_sets / block_sets, n_shingles / _SHINGLES_PER_BLOCK)), n_sets
    ).cast("int")


def _has_pairs() -> Column:
    """Return an aggregate that is true if a neighborhood has multiple sets not all compared in a lower-numbered one."""
    is_redundant = (F.min("lowest") == F.max("lowest")) & (
        F.min("lowest") < col("neighborhood")
    )
    return ((count("*") > 1) & ~is_redundant).alias("has_pairs")


def _choose_block_size(twins: DataFrame, max_sets: int) -> int:
    """Choose a block size, up to ``max_sets``, that aims to limit each tile to one task's share of candidate pairs."""
    pair_counts = (
        _explode_neighborhoods(twins)
        .groupBy("neighborhood")
        .agg(_has_pairs(), (count("*") ** 2 / 2).alias("pairs"))
    )
    total_pairs = pair_counts.filter("has_pairs").agg(F.sum("pairs")).first()[0] or 0
    balanced_size = math.sqrt(total_pairs / get_shuffle_partitions(twins.sparkSession))
    return math.ceil(min(max(balanced_size, max_sets * _MIN_BLOCK_FRACTION), max_sets))


def _assign_blocks(memberships: DataFrame, block_sets: int) -> DataFrame:
    """Keep the memberships that could yield an edge and assign each a ``block``. Settled blocks are numbered last."""
    is_settled = col("settled")
    open_blocks = col("open_blocks")
    block_counts = memberships.groupBy("neighborhood").agg(
        _count_blocks(~is_settled, block_sets).alias("open_blocks"),
        _count_blocks(is_settled, block_sets).alias("settled_blocks"),
        _has_pairs(),
    )
    block_counts = store(
        block_counts.filter("has_pairs AND open_blocks > 0").drop("has_pairs"),
        "neighborhoods",
    )
    memberships = lookup(
        memberships.drop("n_shingles", "lowest"),
        block_counts,
        ["neighborhood"],
        spread_by=["doc_id"],
    )
    settled_block = when(
        is_settled, open_blocks + hash_to_group("doc_id", col("settled_blocks"))
    )
    block = settled_block.otherwise(hash_to_group("doc_id", open_blocks))
    return memberships.filter("open_blocks IS NOT NULL").withColumn("block", block)


def _replicate_to_tiles(
    blocks: DataFrame, paired_blocks_expr: str, sets: DataFrame
) -> DataFrame:
    """Replicate each set to one tile per paired block. Sets that share a ``met`` value are also compared elsewhere."""
    lower_neighborhoods = F.filter(
        "neighborhoods", lambda other: other < col("neighborhood")
    )
    block_marker = -1 - col("block").cast("long")
    return (
        blocks.join(sets.filter("shared IS NOT NULL").drop("copies"), "doc_id")
        .withColumn("other", explode(expr(paired_blocks_expr)))
        .select(
            "neighborhood",
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
            "doc_id",
            "copies",
            "n_shingles",
            "shared",
            when(col("block") == col("other"), lower_neighborhoods)
            .otherwise(array_append(lower_neighborhoods, block_marker))
            .alias("met"),
        )
    )


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched set's edge count and lowest connected ``doc_id``, skipping pairs covered by other tiles."""
    doc_ids, copies, sizes = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "n_shingles")
    )
    compared_index = InvertedIndex(
        Ragged(
            pc.list_flatten(tile["met"]).to_numpy(),
            lengths_to_offsets(pc.list_value_length(tile["met"]).to_numpy()),
        )
    )
    # The largest group already compared elsewhere need not probe: its edges to other sets are found when those probe.
    probe_mask = np.ones(len(doc_ids), bool)
    if compared_index.holders.n_rows:
        probe_mask[
            compared_index.holders.row(compared_index.holders.lengths.argmax())
        ] = False
    processed = np.zeros(len(doc_ids), bool)
    n_edges = np.zeros(len(doc_ids), np.int64)
    roots = doc_ids.copy()
    for row, matches in find_similar_sets(
        Ragged.from_arrow(tile["shared"], np.uint64), sizes, threshold, probe_mask
    ):
        processed[row] = True
        matches = matches[
            ~processed[matches]
            & (compared_index.overlaps(compared_index.sets.row(row))[matches] == 0)
        ]
        n_edges[row] += copies[matches].sum()
        n_edges[matches] += copies[row]
        if (roots[matches] != roots[row]).any():
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"doc_id": doc_ids, "root": roots, "n_links": n_edges}).filter(
        pa.array(n_edges > 0)
    )


def _join_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    # A tile's compute cost is not proportional to its bytes, so AQE must not coalesce these partitions by size.
    tile_keys = ["neighborhood", "low", "high"]
    by_tile = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    edges = by_tile.applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold),
        "doc_id long, root long, n_links long",
    )
    return store(edges, "links")


def _mark_largest_components(
    memberships: DataFrame, roots: DataFrame, block_sets: int
) -> DataFrame:
    """Mark each neighborhood's largest known component as ``settled`` if it needs more than one block there."""
    with_roots = store(
        memberships.join(roots, "doc_id", "left").withColumn(
            "root", coalesce("root", "doc_id")
        ),
        "visits",
    )
    components = with_roots.groupBy("neighborhood", "root").agg(
        _count_blocks(lit(True), block_sets).alias("blocks")
    )
    largest = keep_first(
        components.filter("blocks > 1"), ["neighborhood"], [desc("blocks"), "root"]
    )
    marked = lookup(
        with_roots,
        store(largest, "largest-components"),
        ["neighborhood", "root"],
        spread_by=["doc_id"],
    )
    return marked.withColumn("settled", col("blocks").isNotNull()).drop(
        "root", "blocks"
    )


def _find_all_edges(
    twins: DataFrame, sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Compare all pairs of sets within each neighborhood, counting each edge exactly once."""
    return _join_tiles(
        _replicate_to_tiles(
            _assign_blocks(_explode_neighborhoods(twins), block_sets),
            _REMAINING_BLOCKS,
            sets,
        ),
        threshold,
    )


def _find_connecting_edges(
    twins: DataFrame, sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Find edges that give the same components as :func:`_find_all_edges`, skipping only already connected pairs."""
    memberships = _explode_neighborhoods(twins)
    blocks = _assign_blocks(memberships, block_sets)
    large_neighborhoods = blocks.filter(col("open_blocks") > _SMALL_BLOCK_COUNT)
    if large_neighborhoods.isEmpty():
        return _join_tiles(
            _replicate_to_tiles(blocks, _REMAINING_BLOCKS, sets), threshold
        )
    adjacent_block_edges = _join_tiles(
        _replicate_to_tiles(large_neighborhoods, _ADJACENT_BLOCKS, sets), threshold
    )
    roots = connected_components(
        adjacent_block_edges, "doc_id", "root"
    ).withColumnRenamed("node", "doc_id")
    remaining_tiles = _replicate_to_tiles(
        _assign_blocks(
            _mark_largest_components(memberships, roots, block_sets), block_sets
        ),
        _REMAINING_BLOCKS,
        sets,
    )
    return _join_tiles(remaining_tiles, threshold).unionByName(
        roots, allowMissingColumns=True
    )


def _assign_group_components(twins: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the external edge count (``outer_links``) and component ``root`` to each twin group that has such edges."""
    roots = connected_components(edges, "doc_id", "root").selectExpr(
        "node", "root", "0L"
    )
    edge_summary = (
        edges.union(roots)
        .groupBy("doc_id")
        .agg(F.min("root").alias("root"), F.sum("n_links").alias("outer_links"))
    )
    return twins.join(edge_summary, "doc_id", "left")


def _summarize_per_text(
    sets: DataFrame, twin_components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each text's ``n_shingles``, its edge count to documents with other texts, and its ``root``, if any."""
    meets_threshold = f"n_shared * {threshold.denominator} >= (2 * n_shingles - n_shared) * {threshold.numerator}"
    group_results = twin_components.selectExpr(
        "profile",
        f"coalesce(root, if({meets_threshold}, doc_id, NULL)) AS root",
        f"if({meets_threshold}, copies, NULL) AS linked_twins",
        "outer_links",
    )
    texts = sets.select("doc_id", "copies", "n_shingles", "profile")
    candidates = lookup(
        texts.dropna(),
        store(group_results, "twin-links"),
        ["profile"],
        spread_by=["doc_id"],
    )
    return candidates.unionByName(
        texts.filter("profile IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "root",
        "coalesce(linked_twins - copies, 0) + coalesce(outer_links, 0) AS n_links",
    )


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    *,
    count_links: bool = True,
    block_sets: int = 1024,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``, and cluster them.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words forms one
    shingle. Null, empty and whitespace-only texts have no shingles and match nothing, not even their exact duplicates.
    The threshold is inclusive. Shingles are compared by 64-bit hash. See :class:`DistinctTexts` for how null and
    duplicate IDs are handled. Columns other than ``doc_id`` and ``text`` are ignored. Empty input gives empty output.

    Args:
        count_links: whether to return ``n_links``. Counting takes time quadratic in the cluster size. Without it, the
            components are the same and a cluster costs its size times its number of near misses.
        block_sets: the maximum number of sets per block within a neighborhood.
        chunk_bytes: the bytes of text a task holds in memory at once. Neither size setting affects the result.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ``doc_id`` in its connected
        component) and ``n_links`` (the number of other documents it matches directly).
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and a shingle needs at least one word"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = DistinctTexts(docs, chunk_bytes)
    sets = texts.map_with_repeats(
        partial(_extract_shingle_keys, shingle_words),
        partial(_build_ordered_shingle_sets, shingle_words, threshold_ratio),
        _SHINGLE_SET_SCHEMA,
    )
    sets = store(sets, "shingle-sets")
    twins = sets.filter("profile IS NOT NULL").groupBy(
        "profile", "n_shingles", "n_shared", "neighborhoods"
    )
    twins = store(
        twins.agg(F.min("doc_id").alias("doc_id"), F.sum("copies").alias("copies")),
        "twins",
    )
    find_edges = _find_all_edges if count_links else _find_connecting_edges
    edges = find_edges(
        twins, sets, threshold_ratio, _choose_block_size(twins, block_sets)
    )
    result = texts.members(
        _summarize_per_text(
            sets, _assign_group_components(twins, edges), threshold_ratio
        )
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, coalesce(root, original_id)) AS component_id",
        "if(n_shingles = 0, 0, copies - 1 + n_links) AS n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate ``docs`` to one row per :func:`near_duplicates` component, keeping the lowest ``doc_id``."""
    components = near_duplicates(docs, threshold, shingle_words, count_links=False)
    representative_ids = components.filter("doc_id = component_id").select("doc_id")
    nested_docs = nest_input_columns(
        docs, doc_id=col("doc_id"), digest=sha2(coalesce("text", lit("")), 256)
    )
    return restore_input_columns(
        keep_first(nested_docs, ["doc_id"], ["digest"]).join(
            representative_ids, "doc_id", "left_semi"
        )
    )
