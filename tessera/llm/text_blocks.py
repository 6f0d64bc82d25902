"""Vectorised word, line and hash tables over blocks of texts.

The operators that look at every word run inside Arrow functions. They view the texts of a batch as
one byte buffer and find words, lines and their 64-bit hashes with whole-array operations, so the
cost per word is a few nanoseconds and memory is bounded by the block size (a single longer text
makes a block of its own).

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. Case folding maps A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
IN_WORD = ~IS_SPACE
#: ASCII letters and digits and every byte of a longer UTF-8 sequence: words without punctuation.
IN_TERM = np.zeros(256, bool)
for _span in ((48, 58), (65, 91), (97, 123), (128, 256)):
    IN_TERM[slice(*_span)] = True
NEWLINE = 0x0A

_BYTE_VALUES = np.random.RandomState(20240607).randint(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(length + 1, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def _powers_for(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for at least ``length`` values; all blocks of usual size share one table."""
    return _powers(max(BLOCK_BYTES, 1 << (int(length) - 1).bit_length() if length else 0))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running sums of the values times powers of the hash base; they give the hash of any span in one step."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_for(len(values))[0][: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of spans; equal spans hash alike wherever they stand."""
    return (sums[ends] - sums[starts]) * _powers_for(len(sums) - 1)[1][starts]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ (values >> np.uint64(32))


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(first * np.uint64(0x9FB21C651E98DF25) + second)


class TextBlock:
    """Consecutive texts of one batch: ``data`` holds their bytes, text i is ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds
        self.size = len(bounds) - 1
        self._sums: dict[bool, np.ndarray] = {}

    def count(self, chosen: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are chosen (a boolean per byte)."""
        sums = np.zeros(len(chosen) + 1, np.int64)
        np.cumsum(chosen, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def words(self, members: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every run of member bytes (a boolean per byte value)."""
        inside = members[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1] | edge[1:-1]
        closes[:-1] &= ~inside[1:] | edge[1:-1]
        starts = np.flatnonzero(opens)
        return starts, np.flatnonzero(closes) + 1, self.owner(starts)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every line; a text has one more line than newlines."""
        breaks = np.flatnonzero(self.data == NEWLINE)
        starts = np.concatenate([self.bounds[:-1], breaks + 1])
        owner = np.concatenate([np.arange(self.size), self.owner(breaks)])
        order = np.lexsort((starts, owner))
        starts, owner = starts[order], owner[order]
        last = np.append(owner[1:] != owner[:-1], True) if len(owner) else np.zeros(0, bool)
        ends = np.where(last, self.bounds[owner + 1], np.append(starts[1:], 0) - 1)
        return starts, ends, owner

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
        """64-bit hashes of byte spans; equal spans hash alike wherever they stand."""
        if fold_case not in self._sums:
            self._sums[fold_case] = prefix_sums((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[self.data])
        return mix(span_hashes(self._sums[fold_case], starts, ends))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Splits an Arrow array of strings into blocks in row order; NULL counts as an empty text."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield TextBlock(every[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def windows(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` consecutive items of one text, and the index of its first item."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(owner[:count] == owner[width - 1 :])
    out = hashes[first]
    for step in range(1, width):
        out = chain(out, hashes[first + step])
    return out, first


def text_hash(text: bytes, fold_case: bool = False) -> int:
    """The hash that ``TextBlock.hashes`` gives to this span, for building lookup tables."""
    block = TextBlock(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    return int(block.hashes(np.array([0]), np.array([len(text)]), fold_case)[0])
