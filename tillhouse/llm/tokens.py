"""Tokenize documents into chunks of token ids that fit within a training sequence."""

import json
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillhouse.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

_CHUNK_SCHEMA = "piece int, start long, length long, ids binary"

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in the vocabulary. All other
# bytes map to consecutive code points starting at U+0100.
_BYTE_LEVEL_SPLIT = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)

# Very long whitespace runs overflow tiktoken's regex stack when it matches the pre-tokenization pattern.
_MAX_WHITESPACE_RUN = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN}}}")


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to a tiktoken encoding. Return ``None`` otherwise."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or "merges" not in model
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not token["special"]
            for token in added
        )
    ):
        return None
    special = {token["content"]: token["id"] for token in added}
    vocab = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special
    }
    merge_ids = [vocab["".join(pair).replace(" ", "")] for pair in model["merges"]]
    if merge_ids != sorted(set(merge_ids)) or len(vocab) != 256 + len(merge_ids):
        return None
    byte_decoder = dict(enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), 0x100))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special,
    )


class Encoder:
    """Encodes text using a ``tokenizers`` JSON definition, without adding special tokens, padding or truncating.

    Uses ``tiktoken`` for compatible definitions. It produces the same ids several times faster with far less memory.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._ranks = _to_tiktoken_encoding(json.loads(definition))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> np.ndarray:
        if (
            self._ranks is None
            or len(text) >= _MAX_WHITESPACE_RUN
            and _LONG_WHITESPACE_PATTERN.search(text)
        ):
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._ranks.encode_to_numpy(text, allowed_special="all")

    def encode(self, texts: Ragged) -> Ragged:
        encoded = [
            self._ids(texts.row(row).tobytes().decode()) for row in range(texts.n_rows)
        ]
        return Ragged(
            np.concatenate([np.zeros(0, np.uint32), *encoded]),
            lengths_to_offsets([len(ids) for ids in encoded]),
        )


def _split_into_chunks(
    passthrough: pa.RecordBatch, ids: Ragged, end_id: int, max_tokens: int
) -> pa.RecordBatch:
    doc_lengths = ids.lengths + 1
    chunk_counts = -(-doc_lengths // max_tokens)
    rows = np.repeat(np.arange(ids.n_rows), chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    stops = doc_lengths[rows] - (chunk_counts[rows] - 1 - chunk_indices) * max_tokens
    lengths = np.minimum(stops, max_tokens)
    ids_with_eos = np.insert(ids.values, ids.bounds[1:], end_id).astype(
        "<u4", copy=False
    )
    return pa.record_batch(
        {
            **{name: passthrough[name].take(rows) for name in passthrough.column_names},
            "piece": chunk_indices.astype(np.int32),
            "start": stops - lengths,
            "length": lengths,
            "ids": Ragged(ids_with_eos, lengths_to_offsets(lengths)).to_arrow(),
        }
    )


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    most_tokens: int,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each document in full, append the EOS token ``end_id``, and split only if it exceeds ``most_tokens``.

    When a document is split, the first chunk holds the remainder so all later chunks are full. Null or empty text
    produces only ``end_id``. Every row is processed, even if its ``doc_id`` is null or duplicated. Columns other than
    ``text`` and those in ``carry`` are ignored. ``tokenizer_path`` is read on the driver and its contents broadcast.

    Returns:
        One row per chunk: the ``carry`` columns, ``piece`` (0-based chunk index), ``start`` (token offset within the
        document), ``length``, and ``ids`` as little-endian unsigned 32-bit integers.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(definition.value)
            for rows, texts in Ragged.from_arrow(batch["text"]).slices():
                yield _split_into_chunks(
                    batch.select(carry)[rows],
                    encoder.encode(texts),
                    end_id,
                    most_tokens,
                )

    texts = docs.select(*carry, make_valid_utf8("text").alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        StructType([*docs.select(*carry).schema, *StructType.fromDDL(_CHUNK_SCHEMA)]),
    )
