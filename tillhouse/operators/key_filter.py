"""Use a Bloom filter to find rows whose key is definitely not in a given set, without shuffling them."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, broadcast, col, expr, isnotnull

from tillhouse.storage import COMPACT_CODEC, materialize

MOST_UNSIFTED_ROWS = 100_000
# Broadcasting this many blocks takes about 25 MB.
BLOCKS = 250_000
_WORDS_PER_BLOCK = 8
# At this many keys per block, the false positive rate is below 0.1%.
_KEYS_PER_BLOCK = 24


def should_prefilter(row_count: int) -> bool:
    """Return whether shuffling ``row_count`` rows costs more than prefiltering them."""
    return row_count > MOST_UNSIFTED_ROWS


class KeyBloomFilter:
    """A split-block Bloom filter over ``keys``, stored as a broadcast table sized to fit, up to ``BLOCKS`` rows.

    Each key sets one bit in every 64-bit word of its block. There are no false negatives. False positives are rare
    but increase beyond about 12 million keys, so matching rows still need an exact comparison. Rows with
    the same key always get the same result.
    """

    def __init__(self, keys: DataFrame) -> None:
        keys = materialize(keys, "filter-keys", COMPACT_CODEC)
        n_blocks = min(BLOCKS, keys.count() // _KEYS_PER_BLOCK + 1)
        # Cast to the key types, since a hash depends on the data type as well as the value.
        key_sql = ", ".join(
            f"try_cast({name} AS {dtype})" for name, dtype in keys.dtypes
        )
        block_index = expr(f"pmod(hash({key_sql}), {n_blocks})")
        bit_masks = [
            expr(
                f"shiftleft(1L, int(shiftright(xxhash64({key_sql}), {6 * word_index}) & 63))"
            )
            for word_index in range(_WORDS_PER_BLOCK)
        ]
        # Repartition first: raw keys are smaller to shuffle than the sparse blocks from map-side aggregation.
        partitioned_keys = keys.withColumn("_block", block_index).repartition("_block")
        blocks = partitioned_keys.groupBy("_block").agg(
            array(*map(bit_or, bit_masks)).alias("_words")
        )
        bit_checks = (
            col("_words")[word_index].bitwiseAND(mask) != 0
            for word_index, mask in enumerate(bit_masks)
        )
        self._blocks = broadcast(materialize(blocks, "key-filter"))
        self._matches = reduce(operator.and_, bit_checks, block_index == col("_block"))

    def matching(self, rows: DataFrame, among: Column | None = None) -> DataFrame:
        """Return rows whose key may be in the filter. If ``among`` is given, rows not satisfying it are also kept."""
        if among is None:
            return rows.join(self._blocks, self._matches, "left_semi")
        joined = rows.join(self._blocks, self._matches, "left")
        return joined.filter(isnotnull("_block") | ~among.eqNullSafe(True)).drop(
            "_block", "_words"
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter, the complement of :meth:`matching`."""
        return rows.join(self._blocks, self._matches, "left_anti")
