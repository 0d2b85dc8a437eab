"""Reduce a corpus to its distinct texts and find duplicate hashed keys across them.

This is the first stage of both deduplication operators. Exact duplicates are collapsed first, so the cost of a text
does not depend on how often it occurs. The distinct texts are hash-partitioned into chunks that fit in task memory.
Each chunk pre-aggregates its key counts before shuffling them to hash buckets, which limits skew: even a key present
in every text has at most one entry per chunk. Buckets return only the keys that occur more than once. Keys are
shuffled as packed arrays, at about five bytes each.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lag,
    lit,
    octet_length,
    sha2,
    unhex,
)

from tillhouse.llm.arrays import Ragged, find_run_starts, stable_argsort
from tillhouse.llm.partitions import (
    compute_num_groups,
    repartition_by_group,
    hash_to_group,
    store,
)
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import lookup

CHUNK_BYTES = 8 << 20

_PACKED_COLUMNS = ("checks", "counts", "labels")
_PACKET_SCHEMA = "chunk int, bucket int, checks binary, counts binary, labels binary"


class KeyOccurrences(NamedTuple):
    """A well-mixed 64-bit hash and a 32-bit source label for each occurrence of a key."""

    hashes: np.ndarray
    labels: np.ndarray


class DuplicateKeys(NamedTuple):
    """The positions of hashes that occur more than once in the corpus, with the count and minimum label of each."""

    positions: np.ndarray
    counts: np.ndarray
    labels: np.ndarray


DuplicateKeyFinder = Callable[[np.ndarray], DuplicateKeys]


def _compact_hashes(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Encode each hash as its bucket ID (high 32 bits) and the check bits identifying it in that bucket (low 32)."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _build_packets(
    chunk_ids: np.ndarray,
    bucket_ids: np.ndarray,
    offsets: np.ndarray,
    *arrays: np.ndarray
) -> pa.Table:
    columns = {
        name: Ragged(values.astype(np.uint32), offsets).to_arrow()
        for name, values in zip(_PACKED_COLUMNS, arrays)
    }
    table = pa.table(
        {
            "chunk": chunk_ids.astype(np.int32),
            "bucket": bucket_ids.astype(np.int32),
            **columns,
        }
    )
    return table.filter(pa.array(np.diff(offsets) > 0))


def _partition_keys_by_bucket(
    chunk_id: int, keys: KeyOccurrences, n_buckets: int
) -> pa.Table:
    """Pre-aggregate a chunk's keys into one packet per bucket. Text order is kept so that labels compress well."""
    hashes = _compact_hashes(keys.hashes, n_buckets)
    order = stable_argsort(hashes)
    key_starts = find_run_starts(hashes[order])
    counts, labels = np.zeros((2, len(hashes)), np.uint32)
    counts[order[key_starts]] = np.diff(key_starts, append=len(hashes))
    labels[order[key_starts]] = np.minimum.reduceat(keys.labels[order], key_starts)
    positions = np.flatnonzero(counts)
    positions = positions[stable_argsort(hashes[positions] >> 32)]
    hashes = hashes[positions]
    bucket_starts = find_run_starts(hashes >> 32)
    offsets = np.append(bucket_starts, len(positions))
    return _build_packets(
        np.full(len(bucket_starts), chunk_id),
        hashes[bucket_starts] >> 32,
        offsets,
        hashes,
        counts[positions],
        labels[positions],
    )


def _find_bucket_duplicates(packets: pa.Table) -> pa.Table:
    """Aggregate one bucket and return each chunk's duplicate keys, with their total counts and minimum labels."""
    checks, counts, labels = (
        Ragged.from_arrow(packets[name], np.uint32) for name in _PACKED_COLUMNS
    )
    order = stable_argsort(checks.values)
    equals_next = np.diff(checks.values[order]) == 0
    is_duplicate = counts.values > 1
    is_duplicate[order[1:][equals_next]] = is_duplicate[order[:-1][equals_next]] = True
    order = order[is_duplicate[order]]
    key_starts = find_run_starts(checks.values[order])
    totals = np.minimum(
        np.add.reduceat(counts.values[order], key_starts, dtype=np.int64), 0xFFFFFFFF
    )
    min_labels = np.minimum.reduceat(labels.values[order], key_starts)
    inverse_order = stable_argsort(order)
    key_ids = np.repeat(
        np.arange(len(key_starts)), np.diff(key_starts, append=len(order))
    )[inverse_order]
    positions = order[inverse_order]
    chunk_ids = packets["chunk"].to_numpy()
    bucket_ids = packets["bucket"].to_numpy()
    offsets = np.searchsorted(positions, checks.bounds)
    return _build_packets(
        chunk_ids,
        bucket_ids,
        offsets,
        checks.values[positions],
        totals[key_ids],
        min_labels[key_ids],
    )


def _lookup_duplicate_keys(
    packets: pa.Table, n_buckets: int, hashes: np.ndarray
) -> DuplicateKeys:
    checks, counts, labels = (
        Ragged.from_arrow(packets[name], np.uint32) for name in _PACKED_COLUMNS
    )
    duplicate_hashes = (
        np.repeat(packets["bucket"].to_numpy().astype(np.uint64) << 32, checks.lengths)
        | checks.values
    )
    match_indices = (
        pc.index_in(
            pa.array(_compact_hashes(hashes, n_buckets)), pa.array(duplicate_hashes)
        )
        .fill_null(-1)
        .to_numpy()
    )
    positions = np.flatnonzero(match_indices >= 0)
    return DuplicateKeys(
        positions,
        counts.values[match_indices[positions]],
        labels.values[match_indices[positions]],
    )


class DistinctTexts:
    """The distinct texts of ``docs``. The document with the lowest ``doc_id`` for a text is its original.

    Null text is treated as empty, and rows with a null ``doc_id`` are dropped. Rows are deduplicated by ``doc_id``,
    keeping the text with the lowest SHA-256 if they differ. Other columns are ignored.

    Attributes:
        documents: ``doc_id`` and ``text`` of every document, including exact duplicates.
    """

    def __init__(self, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES):
        rows = docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            coalesce("text", lit("")).alias("text"),
        )
        rows = rows.filter("doc_id IS NOT NULL").withColumn(
            "digest", unhex(sha2("text", 256))
        )
        unique_docs = keep_first(
            rows.withColumn("n_bytes", octet_length("text").cast("long")),
            ["doc_id"],
            ["digest"],
        )
        self.documents = unique_docs.select("doc_id", "text")
        self._rows = rows
        self._digests = store(unique_docs.drop("text"), "digests")
        by_text = self._digests.groupBy("digest", "n_bytes")
        self._originals = store(
            by_text.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")),
            "originals",
        )
        self._n_chunks = compute_num_groups(
            self._originals, col("n_bytes"), chunk_bytes
        )

    def _chunks(self) -> DataFrame:
        # Union in a marker row per original so it shares the texts' shuffle. A join would shuffle the texts again.
        rows = self._rows.unionByName(
            self._originals.drop("n_bytes"), allowMissingColumns=True
        )
        partitioned = repartition_by_group(
            rows.withColumn("chunk", hash_to_group("doc_id", self._n_chunks)),
            "chunk",
            self._n_chunks,
        )
        marker_first_window = Window.partitionBy("chunk", "doc_id", "digest").orderBy(
            desc_nulls_last("copies")
        )
        return (
            partitioned.withColumn("copies", lag("copies").over(marker_first_window))
            .filter("copies IS NOT NULL")
            .drop("digest")
        )

    def map_with_repeats(
        self,
        extract_keys: Callable[[pa.Table], KeyOccurrences],
        process_chunk: Callable[[pa.Table, DuplicateKeyFinder], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count keys across all texts, then call ``process_chunk`` with each chunk and a lookup for those counts.

        A chunk contains ``doc_id``, ``text`` and ``copies`` for a subset of the originals. Hashes are truncated for
        the shuffle, so about one key in a few thousand collides with another. Counts can therefore be too high but
        never too low, and every text containing a key sees the same count and label.
        """
        n_buckets = self._n_chunks
        chunks = self._chunks().groupBy("chunk")
        partial_counts = chunks.applyInArrow(
            lambda key, chunk: _partition_keys_by_bucket(
                key[0].as_py(), extract_keys(chunk), n_buckets
            ),
            _PACKET_SCHEMA,
        )
        duplicates = (
            repartition_by_group(partial_counts, "bucket", n_buckets)
            .groupBy("bucket")
            .applyInArrow(_find_bucket_duplicates, _PACKET_SCHEMA)
        )
        return chunks.cogroup(
            repartition_by_group(duplicates, "chunk", self._n_chunks).groupBy("chunk")
        ).applyInArrow(
            lambda chunk, packets: process_chunk(
                chunk, partial(_lookup_duplicate_keys, packets, n_buckets)
            ),
            schema,
        )

    def members(self, results: DataFrame | None = None) -> DataFrame:
        """Return each ``doc_id`` with ``n_bytes``, ``original_id``, ``copies`` and its original's ``results`` row."""
        originals = self._originals
        if results is not None:
            originals = store(originals.join(results, "doc_id", "left"), "originals")
        originals = originals.drop("n_bytes").withColumnRenamed("doc_id", "original_id")
        return lookup(self._digests, originals, ["digest"], spread_by=["doc_id"]).drop(
            "digest"
        )
