"""Arrow batches of texts as NumPy arrays, for use inside tasks."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SURROGATES = slice(0xD800, 0xE000)


def batch_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Cut strings into consecutive batches of at most ``max_bytes``. A longer string is a batch by itself."""
    for rows in slice_by_size(pc.binary_length(values).to_numpy(), max_bytes):
        yield values[rows]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``max_size``, or that hold one item. No item is free."""
    offsets = sizes_to_offsets(np.maximum(sizes, 1))
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item starts when items of these sizes are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings, none of them null, laid end to end, and the offsets of the strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The stretches of bytes between consecutive offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Characters:
    """The texts of a batch, laid end to end.

    Attributes:
        data: Their UTF-8 bytes.
        points: Their code points.
        byte_offsets: Where each code point starts in ``data``, and where the last one ends.
        text_offsets: Where each text starts in ``points``, and where the last one ends.
    """

    data: np.ndarray
    points: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        """Lay out valid texts, none of which is null."""
        data, offsets = to_flat_bytes(texts)
        points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return cls(data, points, byte_offsets, np.searchsorted(byte_offsets, offsets))

    def following(self, values: np.ndarray, at_end: int | bool) -> np.ndarray:
        """For each character, the value of the next one in its text, or ``at_end`` if there is none."""
        padded = np.append(values, np.array(at_end, values.dtype))
        padded[self.text_offsets] = at_end
        return padded[1:]

    def cut(self, is_start: np.ndarray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Cut each text before the marked characters. Returns all pieces, and the offsets of the texts among them."""
        is_edge = np.append(is_start, True)
        is_edge[self.text_offsets] = True
        edges = np.flatnonzero(is_edge)
        return from_flat_bytes(self.data, self.byte_offsets[edges]), np.searchsorted(
            edges, self.text_offsets
        )


def all_code_points() -> pa.Array:
    """Each code point as a string of its own, for building tables of character classes. Surrogates become NUL."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    points[_SURROGATES] = 0
    characters = Characters.of(pa.array([str(points, "utf-32-le")]))
    return from_flat_bytes(characters.data, characters.byte_offsets).cast(
        pa.large_string()
    )
