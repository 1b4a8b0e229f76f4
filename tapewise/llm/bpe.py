"""Byte-level BPE encoding and decoding using a ranks file in tiktoken format.

Neither operation shuffles. Each task processes a few megabytes of text at a time, or a single text if it is larger.
"""

import base64
import hashlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrow_udf, col, when

from tapewise.llm.batches import (
    slice_by_size,
    batch_by_bytes,
    to_flat_bytes,
    from_flat_bytes,
    sizes_to_offsets,
)
from tapewise.llm.expressions import sanitize_text
from tapewise.llm.merging import PairMerger, Ranks
from tapewise.llm.pretokenizer import PreTokenizer

_BATCH_BYTES = 2 * 2**20
_BATCH_TOKENS = 2**19


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local ``.tiktoken`` file. Each line has a Base64-encoded token and its rank, which is also its id."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def encode(docs: DataFrame, ranks: Ranks, text_col: str = "text") -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``token_ends``, the UTF-8 byte offset at which each token ends.

    There are no special tokens. Null or empty text produces empty arrays. When pairs tie on rank, the leftmost is
    merged first. Runs in O(n log n) time even if a text is one long word. Every row is encoded independently,
    including duplicates, and existing columns with the output names are overwritten.
    """
    encoder = _Encoder(ranks)

    @arrow_udf("token_ids array<int>, token_ends array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids_and_ends in encoder.encode(batches):
            yield pa.StructArray.from_arrays(ids_and_ends, ["token_ids", "token_ends"])

    tokens = encode_udf(sanitize_text(text_col))
    return docs.withColumns(
        {"token_ids": tokens["token_ids"], "token_ends": tokens["token_ends"]}
    )


def decode(
    df: DataFrame, ranks: Ranks, ids_col: str = "token_ids", ends: str | None = None
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. A partial token sequence may not decode to valid UTF-8.

    An empty array decodes to empty bytes. The result is null if the array is null or contains a null or unknown id.
    If ``ends`` names the offsets column from ``encode``, the result is also null unless every token's end offset
    matches, which detects modified ids or a vocabulary mismatch.
    """
    vocabulary = _build_vocabulary(ranks)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array, *end_lists: pa.Array) -> pa.Array:
        chunks = (
            _decode_batch(
                vocabulary,
                id_lists[row_slice],
                *(lists[row_slice] for lists in end_lists)
            )
            for row_slice in slice_by_size(_list_sizes(id_lists), _BATCH_TOKENS)
        )
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    if ends is None:
        return df.withColumn("decoded", decode_udf(ids_col))
    sizes_match = array_size(ids_col) == array_size(ends)
    return df.withColumn(
        "decoded",
        decode_udf(*(when(sizes_match, col(name)) for name in (ids_col, ends))),
    )


def encode_and_decode(
    docs: DataFrame, ranks: Ranks, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, equivalent to ``encode`` followed by ``decode`` with offset validation.

    Both steps run in one Python worker, which avoids a second worker and passing the offsets through Spark.
    """
    encoder = _Encoder(ranks)

    @arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, ends in encoder.encode(batches):
            decoded = _decode_batch(encoder.vocabulary, ids, ends)
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    result = round_trip_udf(sanitize_text(text_col))
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def ids_sha256(ids_col: Column | str) -> Column:
    """Return the SHA-256 hex digest of token ids serialized as little-endian uint32, as in a training shard."""

    @arrow_udf("string")
    def sha256_udf(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().to_numpy()
        offsets = sizes_to_offsets(_list_sizes(id_lists))
        hashes = (
            hashlib.sha256(flat_ids[start:stop].astype("<u4"))
            for start, stop in pairwise(offsets)
        )
        return pa.array([digest.hexdigest() for digest in hashes], pa.string())

    return sha256_udf(ids_col)


class _Encoder:
    def __init__(self, ranks: Ranks) -> None:
        self._pretokenizer = PreTokenizer()
        self._merger = PairMerger(ranks)
        self.vocabulary = _build_vocabulary(ranks)

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[list[pa.ListArray]]:
        """Yield list arrays of token ids and end offsets, processing a few megabytes of text at a time."""
        token_sizes = pc.binary_length(self.vocabulary).fill_null(0).to_numpy()
        for batch in batches:
            for texts in batch_by_bytes(batch, _BATCH_BYTES):
                pieces, text_offsets = self._pretokenizer.split(texts)
                data, piece_offsets = to_flat_bytes(self._merger.merge(pieces))
                ids, offsets = data.view("<i4"), (
                    piece_offsets[text_offsets] // 4
                ).astype(np.int32)
                yield [
                    pa.ListArray.from_arrays(offsets, values)
                    for values in (ids, _token_end_offsets(token_sizes[ids], offsets))
                ]


def _decode_batch(
    vocabulary: pa.Array, id_lists: pa.Array, end_lists: pa.Array | None = None
) -> pa.Array:
    offsets = sizes_to_offsets(_list_sizes(id_lists))
    unknown_id = len(vocabulary) - 1
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    data, token_offsets = to_flat_bytes(tokens.fill_null(b""))
    is_invalid_token = tokens.is_null().to_numpy(zero_copy_only=False)
    if end_lists is not None:
        is_invalid_token |= (
            _token_end_offsets(np.diff(token_offsets), offsets)
            != end_lists.flatten().fill_null(-1).to_numpy()
        )
    is_valid_row = pc.and_(
        id_lists.is_valid(), np.diff(sizes_to_offsets(is_invalid_token)[offsets]) == 0
    )
    return pc.if_else(
        is_valid_row, from_flat_bytes(data, token_offsets[offsets]), None
    ).cast(pa.binary())


def _token_end_offsets(token_sizes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return each token's end offset in bytes, relative to the start of its text."""
    batch_offsets = sizes_to_offsets(token_sizes)
    return (
        batch_offsets[1:]
        - np.repeat(batch_offsets[text_offsets[:-1]], np.diff(text_offsets))
    ).astype(np.int32)


def _build_vocabulary(ranks: Ranks) -> pa.Array:
    """Build an array of token bytes indexed by id, with nulls for unused ids and a trailing null sentinel."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.large_binary()
    )


def _list_sizes(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
