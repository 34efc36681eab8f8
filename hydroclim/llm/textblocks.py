"""Texts of an Arrow batch as one byte array, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that numpy works on at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

#: ASCII white space, which separates words.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts (null: empty) end to end as UTF-8 bytes, and the offset of each text plus the end."""
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of whole texts of at most ``limit`` bytes: (their rows, their bytes, their offsets)."""
    data, bounds = joined_bytes(texts)
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield slice(first, last), data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def sliced(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between byte offsets as an array of binaries."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gathered(flat: np.ndarray, ends: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches numbered ``index`` of ``flat`` end to end, and their offsets; stretch i lies between ends[i] and ends[i + 1]."""
    size = (ends[1:] - ends[:-1])[index]
    offsets = np.concatenate([[0], np.cumsum(size)])
    return flat[np.repeat(ends[:-1][index] - offsets[:-1], size) + np.arange(offsets[-1])], offsets


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word of a block, and the text that it belongs to."""
    solid = ~SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edge = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    first[edge] = solid[edge]
    last[edge - 1] = solid[edge - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(bounds, starts, "right") - 1


def lowered(data: np.ndarray) -> np.ndarray:
    """``data`` with A to Z in lower case."""
    return data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)


def lowered_words(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of a block in lower case, each distinct word held once, and the text of each."""
    starts, ends, owner = word_spans(data, bounds)
    words = sliced(lowered(data)[~SPACE[data]], np.concatenate([[0], np.cumsum(ends - starts)]))
    return words.cast(pa.binary()).dictionary_encode(), owner
