"""Byte pair encoding (BPE): convert text pieces to token ids by repeatedly merging the lowest-ranked adjacent pair.

Token ids are *packed*: each piece's ids are stored as a single binary value of little-endian 32-bit integers.
"""

from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa

from tapewise.llm.batches import to_flat_bytes, from_flat_bytes

Ranks = Mapping[bytes, int]

CACHE_BYTES = 8 * 2**20
# Maximum piece length for vectorized merging, which takes one iteration per byte of the longest piece.
_MAX_MATRIX_WIDTH = 64
_NO_RANK = np.iinfo(np.int32).max


class PairMerger:
    """Applies BPE merges, with a result cache of roughly ``cache_bytes``. Each task gets its own copy."""

    def __init__(self, ranks: Ranks, cache_bytes: int = CACHE_BYTES) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        self._ranks = ranks
        self._cache_bytes = cache_bytes
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], "<i4")
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pair_keys, self._pair_ranks = np.array(
            [*pairs, (np.iinfo(np.int64).max, _NO_RANK)]
        ).T.copy()
        # A piece that is already a token is never split, so seed the cache with the vocabulary and never evict it.
        self._pieces = pa.array(ranks.keys(), pa.large_binary())
        self._packed = _packed(np.fromiter(ranks.values(), "<i4")[:, None])

    def merge(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the packed token ids for each piece."""
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        self._pieces, cache_indices = encoded.dictionary, encoded.indices[n_cached:]
        self._packed = pa.concat_arrays(
            [self._packed, self._merge_new(self._pieces[n_cached:])]
        )
        merged = self._packed.take(cache_indices)
        if self._pieces.nbytes > self._cache_bytes:
            keep_mask = (
                np.bincount(cache_indices.to_numpy(), minlength=len(self._pieces)) > 1
            )
            keep_mask[: len(self._ranks)] = True
            self._pieces, self._packed = self._pieces.filter(
                keep_mask
            ), self._packed.filter(keep_mask)
        return merged

    def _merge_new(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Merge uncached pieces.

        Pieces with the same token count form the rows of a matrix. Each iteration applies one merge per row, reducing
        the width by one.
        """
        data, offsets = to_flat_bytes(pieces)
        sizes = np.diff(offsets)
        finished_indices = [np.flatnonzero(sizes > _MAX_MATRIX_WIDTH)]
        long_pieces = pieces.take(finished_indices[0]).to_pylist()
        results = [
            pa.array(
                [_merge_with_heap(self._ranks, piece) for piece in long_pieces],
                pa.large_binary(),
            )
        ]

        max_width = sizes[sizes <= _MAX_MATRIX_WIDTH].max(initial=1)
        active_indices = np.zeros(0, np.int64)
        ids = np.zeros((0, max_width), "<i4")
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(sizes == width)
            active_indices = np.append(active_indices, new_indices)
            ids = np.vstack(
                [
                    ids,
                    self._byte_ids[data[offsets[new_indices, None] + np.arange(width)]],
                ]
            )
            ranks = self._ranks_of_pairs(ids[:, :-1], ids[:, 1:])
            can_merge = ranks.min(axis=1) < _NO_RANK
            finished_indices.append(active_indices[~can_merge])
            results.append(_packed(ids[~can_merge]))

            active_indices = active_indices[can_merge]
            ids = ids[can_merge]
            ranks = ranks[can_merge]
            offset_from_merge = np.arange(width - 1) - ranks.argmin(
                axis=1, keepdims=True
            )
            ids = np.where(
                offset_from_merge < 0,
                ids[:, :-1],
                np.where(offset_from_merge == 0, ranks, ids[:, 1:]),
            )
        return pa.concat_arrays([*results, _packed(ids)]).take(
            np.concatenate([*finished_indices, active_indices]).argsort()
        )

    def _ranks_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each token pair, deduplicating first because few pairs are distinct."""
        encoded = pa.array(
            (left.astype(np.int64) << 32 | right).ravel()
        ).dictionary_encode()
        keys = encoded.dictionary.to_numpy()
        positions = np.searchsorted(self._pair_keys, keys)
        ranks = np.where(
            self._pair_keys[positions] == keys, self._pair_ranks[positions], _NO_RANK
        ).astype("<i4")
        return ranks[encoded.indices.to_numpy()].reshape(left.shape)


def _packed(ids: np.ndarray) -> pa.LargeBinaryArray:
    """Pack each row of a token id matrix into a single binary value."""
    return from_flat_bytes(
        ids.ravel(), np.arange(len(ids) + 1) * ids.itemsize * ids.shape[1]
    )


def _merge_with_heap(ranks: Ranks, piece: bytes) -> bytes:
    """Compute the packed token ids for a single piece in O(n log n) time."""
    size = len(piece)
    # Tokens form a linked list indexed by byte offset. Zero marks an offset that no longer starts a token.
    end_of = array("i", range(1, size + 1))
    start_of = array("i", range(-1, size))

    def get_priority(start: int) -> int | None:
        """Encode the rank and offset of the pair at ``start`` as one heap key, or return None if it can't be merged."""
        is_pair = start >= 0 and 0 < end_of[start] < size
        rank = ranks.get(piece[start : end_of[end_of[start]]]) if is_pair else None
        return None if rank is None else rank * size + start

    heap = [entry for entry in map(get_priority, range(size)) if entry is not None]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        if get_priority(start := entry % size) == entry:
            middle = end_of[start]
            end_of[start], end_of[middle] = end_of[middle], 0
            start_of[end_of[start]] = start
            for entry in get_priority(start_of[start]), get_priority(start):
                if entry is not None:
                    heappush(heap, entry)
    return np.array(
        [ranks[piece[start:end]] for start, end in enumerate(end_of) if end], "<i4"
    ).tobytes()
