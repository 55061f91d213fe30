"""Words of many texts at once, as numpy arrays.

Texts reach Python in Arrow batches. Instead of looping over words, a block of
texts is read as one byte array: words are runs of bytes other than blank
(0x20) and 0x09-0x0D, which never occur inside a multi-byte UTF-8 character.
Blocks are cut by bytes, so memory is bounded by BLOCK_BYTES or, if that is
larger, by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_RADIX_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def _radix_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash radix and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        size = max(size, BLOCK_BYTES)
        up, down = np.full(size, _RADIX), np.full(size, _RADIX_INVERSE)
        up[0] = down[0] = 1
        _powers = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers


@dataclass
class TextBlock:
    """Rows first_row to first_row + len(bounds) - 1 of a batch, as bytes.

    Text i is data[bounds[i]:bounds[i + 1]]; null texts are empty.
    """

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte of every word, and the byte after its last."""
        inside = np.zeros(len(self.data) + 2, bool)
        np.logical_not(_SPACE[self.data], out=inside[1:-1])
        change = inside[1:] != inside[:-1]
        edges = np.flatnonzero(change)
        starts, ends = edges[::2], edges[1::2]
        # A text may end in a word and the next begin with one: cut there.
        cuts = np.unique(self.bounds[1:-1])
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        if len(cuts):
            starts = np.sort(np.concatenate([starts, cuts]))
            ends = np.sort(np.concatenate([ends, cuts]))
        return starts, ends

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Words of text i are numbers word_bounds[i] to word_bounds[i + 1] - 1."""
        return np.searchsorted(self.word_spans[0], self.bounds)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes have equal hashes wherever they stand."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        sums = self._folded_sums if fold_case else self._exact_sums
        down = _radix_powers(len(self.data) + 1)[1]
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def _sums(self, codes: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        values = codes[self.data]
        values *= _radix_powers(len(self.data) + 1)[0][: len(self.data)]
        np.cumsum(values, out=sums[1:])
        return sums

    @cached_property
    def _folded_sums(self) -> np.ndarray:
        return self._sums(_BYTE_CODES[_FOLD])

    @cached_property
    def _exact_sums(self) -> np.ndarray:
        return self._sums(_BYTE_CODES)

    def word_hashes(self, fold_case: bool = True) -> np.ndarray:
        """One hash per word, A-Z lower-cased first if fold_case."""
        return self.span_hashes(*self.word_spans, fold_case)


def text_blocks(column: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts, about max_bytes each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextBlock(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of size consecutive values (none if there are fewer)."""
    count = len(values) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total *= _RADIX
        total += values[i : i + count]
    return mix(total)
