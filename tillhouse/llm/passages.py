"""Exact substring deduplication across documents, using sharded suffix arrays.

A window is ``min_bytes`` consecutive bytes of a document. Identical windows must land in the same shard, so they are
routed by content. A window's anchor is its minimizer: the minimum hash of its shorter substrings, which adjacent
windows usually share.

1. Count anchors across all distinct texts. A window whose anchor occurs only once is unique and is kept.
2. Send the remaining windows to their anchor's shard, merging adjacent windows into a single passage.
3. In each shard, build a suffix array, in which identical windows are adjacent, and emit the windows that do not occur
   under a lower ``doc_id``. All other windows sent to the shards are removed.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    xxhash64,
)

from tillhouse.llm.arrays import (
    ODD_MULTIPLIER,
    Ragged,
    sliding_uint64_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from tillhouse.llm.corpus import (
    CHUNK_BYTES,
    DistinctTexts,
    KeyOccurrences,
    DuplicateKeyFinder,
)
from tillhouse.llm.partitions import (
    compute_num_groups,
    repartition_by_group,
    hash_to_group,
    store,
)
from tillhouse.llm.suffix_array import compute_permuted_lcp, build_suffix_array

# Rare anchors are routed by one text segment that contains them, so long duplicate passages are not fragmented.
_SEGMENT_BYTES = 1 << 14
_MAX_RARE_COUNT = 6
_PASSAGE_SCHEMA = (
    "route long, crowded boolean, doc_id long, start long, windows long, passage binary"
)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, with each run's text row, start offset and window count."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return, for each window of ``data``, the minimum hash over its substrings of about ``width / 2`` bytes."""
    block_hashes = sliding_uint64_windows(data)[: len(data) - 7] * ODD_MULTIPLIER
    block_hashes ^= block_hashes >> 29
    hashes, covered_bytes = block_hashes, 8
    while covered_bytes + 8 <= width // 2:
        hashes = hashes[:-8] * ODD_MULTIPLIER
        hashes += block_hashes[covered_bytes:]
        covered_bytes += 8
    n_compared = 1
    while covered_bytes < width:
        step = min(n_compared, width - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_compared = n_compared + step
        covered_bytes = covered_bytes + step
    return hashes


def _find_slice_anchor_runs(texts: Ragged, first_row: int, width: int) -> _AnchorRuns:
    eligible_rows = np.flatnonzero(texts.lengths >= width)
    if not len(eligible_rows):
        return _AnchorRuns(
            np.zeros(0, np.uint64), eligible_rows, eligible_rows, eligible_rows
        )
    anchors = _compute_anchors(texts.values, width)
    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    segment_counts = (texts.lengths[eligible_rows] - width) // _SEGMENT_BYTES + 1
    is_boundary[
        np.repeat(texts.bounds[eligible_rows], segment_counts)
        + _SEGMENT_BYTES * concat_ranges(0, segment_counts)
    ] = True
    is_boundary[texts.bounds[eligible_rows + 1] - width + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(texts.bounds, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + width <= texts.bounds[rows + 1]
    starts = boundaries[:-1][in_bounds]
    rows = rows[in_bounds]
    return _AnchorRuns(
        mix64(anchors[starts]),
        first_row + rows,
        starts - texts.bounds[rows],
        np.diff(boundaries)[in_bounds],
    )


def _find_anchor_runs(texts: Ragged, width: int) -> _AnchorRuns:
    slice_runs = (
        _find_slice_anchor_runs(text_slice, rows.start, width)
        for rows, text_slice in texts.slices(1 << 16)
    )
    return _AnchorRuns(*map(np.concatenate, zip(*slice_runs)))


def _extract_anchor_keys(width: int, chunk: pa.Table) -> KeyOccurrences:
    runs = _find_anchor_runs(Ragged.from_arrow(chunk["text"]), width)
    doc_hashes = mix64(chunk["doc_id"].to_numpy().astype(np.uint64)).astype(np.uint32)
    return KeyOccurrences(
        runs.anchors,
        doc_hashes[runs.rows] + (runs.starts // _SEGMENT_BYTES).astype(np.uint32),
    )


def _route_passages(
    width: int, crowd: int, chunk: pa.Table, find_duplicates: DuplicateKeyFinder
) -> pa.Table:
    """Extract runs with a duplicate anchor, merging adjacent runs with the same routing key into passages."""
    texts = Ragged.from_arrow(chunk["text"])
    runs = _find_anchor_runs(texts, width)
    duplicates = find_duplicates(runs.anchors)
    runs = _AnchorRuns(*(column[duplicates.positions] for column in runs))
    routing_keys = np.where(
        duplicates.counts <= _MAX_RARE_COUNT, duplicates.labels, runs.anchors
    ).view(np.int64)
    is_hot_key = duplicates.counts > crowd
    gaps = runs.starts - lengths_to_offsets(runs.windows)[:-1]
    first_runs = find_run_starts(
        routing_keys, is_hot_key, runs.rows, gaps, runs.starts // _SEGMENT_BYTES
    )
    rows = runs.rows[first_runs]
    starts = runs.starts[first_runs]
    window_counts = np.add.reduceat(runs.windows, first_runs)
    data = texts.values.tobytes()
    offsets = texts.bounds[rows] + starts
    passages = [
        data[start:stop]
        for start, stop in zip(
            offsets.tolist(), (offsets + window_counts + width - 1).tolist()
        )
    ]
    return pa.table(
        {
            "route": routing_keys[first_runs],
            "crowded": is_hot_key[first_runs],
            "doc_id": chunk["doc_id"].to_numpy()[rows],
            "start": starts,
            "windows": window_counts,
            "passage": pa.array(passages, pa.binary()),
        }
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Among identical passages, keep those with the lowest ``doc_id``, as only they can contain a first occurrence.

    Spark drops the others before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy("route", "passage").orderBy("doc_id"))
    return (
        passages.select("route", "doc_id", "start", "passage", rank.alias("rank"))
        .filter("rank = 1")
        .drop("rank")
    )


def _prepare_shard_input(passages: DataFrame, width: int) -> DataFrame:
    """Return the deduplicated passages to sort. Windows with a hot anchor are routed individually to avoid skew."""
    hot_key_windows = (
        _deduplicate_passages(passages.filter("crowded"))
        .withColumn("shift", explode(sequence(lit(0), length("passage") - width)))
        .selectExpr(
            "doc_id",
            "start + shift AS start",
            f"substring(passage, shift + 1, {width}) AS passage",
        )
        .withColumn("route", xxhash64("passage"))
    )
    return _deduplicate_passages(passages.filter("NOT crowded")).unionByName(
        _deduplicate_passages(hot_key_windows)
    )


def _find_first_occurrences(shard: pa.Table, width: int) -> pa.Table:
    """Return the runs of windows in a shard's passages that do not occur in any document with a lower id."""
    passages = Ragged.from_arrow(shard["passage"])
    doc_ids = shard["doc_id"].to_numpy()
    suffix_array = build_suffix_array(passages.values)
    group_starts = np.flatnonzero(
        compute_permuted_lcp(passages.values, suffix_array)[suffix_array] < width
    )
    # No window starts in the last width - 1 bytes of a passage, so those positions get a sentinel rank.
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
    sentinel = len(doc_ids)
    suffix_docs = (
        np.column_stack([doc_ranks, np.full(len(doc_ids), sentinel)])
        .astype(np.int32)
        .ravel()
    )
    suffix_docs = np.repeat(
        suffix_docs,
        np.column_stack(
            [passages.lengths - width + 1, np.full(len(doc_ids), width - 1)]
        ).ravel(),
    )
    suffix_docs = suffix_docs[suffix_array]
    first_docs = np.repeat(
        np.minimum.reduceat(suffix_docs, group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )
    is_first = np.zeros(len(suffix_array), bool)
    is_first[suffix_array[(suffix_docs == first_docs) & (suffix_docs != sentinel)]] = (
        True
    )
    starts, stops = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(passages.bounds, starts, "right") - 1
    doc_offsets = shard["start"].to_numpy()[rows] + starts - passages.bounds[rows]
    return pa.table(
        {"doc_id": doc_ids[rows], "start": doc_offsets, "windows": stops - starts}
    )


def _compute_removed_spans(runs: DataFrame, width: int) -> DataFrame:
    """Return, per document, the merged byte spans of windows covered by an odd number of ``runs``."""
    boundaries = sort_array(
        flatten(collect_list(array("start", col("start") + col("windows"))))
    )
    return (
        runs.groupBy("doc_id")
        .agg(boundaries.alias("edges"))
        .selectExpr(
            "doc_id",
            f"""transform(
                    filter(sequence(0, size(edges) - 2, 2), i -> edges[i] < edges[i + 1]),
                    i -> struct(edges[i] AS start, edges[i + 1] + {width - 1} AS end)) AS parts""",
        )
        .selectExpr(
            "doc_id",
            """zip_with(
                   filter(parts, (part, i) -> i = 0 OR part.start > parts[i - 1].end),
                   filter(parts, (part, i) -> i = size(parts) - 1 OR part.end < parts[i + 1].start),
                   (opening, closing) -> struct(opening.start AS start, closing.end AS end)) AS removed""",
        )
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    shard_bytes: int = 2 << 20,
    crowd: int = 20_000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a lower ``doc_id``.

    Texts are compared as UTF-8 bytes, and matches are found in the original input rather than in what remains after
    removal. Repeats within a single document are kept, as are texts shorter than ``min_bytes``. Null text is treated
    as empty. See :class:`DistinctTexts` for how null and duplicate ids are handled. Columns other than ``doc_id`` and
    ``text`` are ignored, and empty input produces empty output.

    Args:
        shard_bytes: bytes of text covered by each suffix array.
        crowd: hot key threshold. If an anchor occurs more often than this, its windows are spread across all shards.
        chunk_bytes: bytes of text a task scans at once. None of these three tuning parameters affects the result.

    Returns:
        One row per document with ``doc_id``, ``n_bytes``, the ``removed`` spans as end-exclusive byte offsets, the
        ``kept`` bytes, and those bytes decoded as ``text``, with partially removed characters replaced by U+FFFD.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = DistinctTexts(docs, chunk_bytes)
    passages = texts.map_with_repeats(
        partial(_extract_anchor_keys, min_bytes),
        partial(_route_passages, min_bytes, crowd),
        _PASSAGE_SCHEMA,
    )
    passages = store(passages, "passages")
    shard_input = store(_prepare_shard_input(passages, min_bytes), "shard-input")
    n_shards = compute_num_groups(shard_input, length("passage"), shard_bytes)
    shards = repartition_by_group(
        shard_input.withColumn("shard", hash_to_group("route", n_shards)).drop("route"),
        "shard",
        n_shards,
    )
    first_occurrences = shards.groupBy("shard").applyInArrow(
        lambda shard: _find_first_occurrences(shard, min_bytes),
        "doc_id long, start long, windows long",
    )
    duplicate_docs = texts.members().filter(
        f"doc_id <> original_id AND n_bytes >= {min_bytes}"
    )
    duplicate_docs = duplicate_docs.selectExpr(
        "doc_id", "0L AS start", f"n_bytes - {min_bytes - 1} AS windows"
    )
    runs = (
        passages.select(*first_occurrences.columns)
        .union(first_occurrences)
        .union(duplicate_docs)
    )
    removed_spans = store(_compute_removed_spans(runs, min_bytes), "removed-spans")
    # Concatenate the pieces as strings, which copies each only once and preserves its bytes.
    kept_bytes_sql = """binary(array_join(zip_with(
                  array_prepend(removed.end, 0L), array_append(removed.start, n_bytes),
                  (start, stop) -> string(substring(data, int(start) + 1, int(stop - start)))), ''))"""
    return (
        texts.documents.join(removed_spans, "doc_id", "left")
        .selectExpr(
            "doc_id", "binary(text) AS data", "coalesce(removed, array()) AS removed"
        )
        .withColumn("n_bytes", length("data").cast("long"))
        .selectExpr(
            "doc_id",
            "n_bytes",
            "removed",
            f"if(size(removed) = 0, data, {kept_bytes_sql}) AS kept",
        )
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
    )
