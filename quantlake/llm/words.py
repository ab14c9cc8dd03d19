"""Words of a text column as numpy arrays.

Arrow hands a batch of texts over as one byte buffer with offsets.  The functions here find
and hash the words of many texts at once on that buffer, so that no Python object is made
for a word.  Batches are cut into slices of about a megabyte, which bounds a task's memory
by its longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"

# Any bytes but white space belong to a word.
NOT_SPACE = np.ones(256, np.uint8)
NOT_SPACE[list(SPACES)] = 0
# ASCII letters and digits and every byte of a character beyond ASCII belong to a word.
ALPHANUMERIC = np.zeros(256, np.uint8)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
# ASCII upper case to lower case, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD1342543DE82EF95)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(step: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of an odd step and of its inverse modulo 2**64, grown when needed."""

    def __init__(self, step: np.uint64):
        self.step, self.inverse = step, np.uint64(pow(int(step), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up, self.down = _powers(self.step, size), _powers(self.inverse, size)
        return self.up[:n], self.down[:n]


_byte_powers, _word_powers = _Powers(_BYTE_STEP), _Powers(_WORD_STEP)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of a hash."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Slice:
    """Some texts of a batch: ``data`` holds their bytes, text i those from offsets[i]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of a string column in slices of about ``size`` bytes; a null text is empty."""
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield Slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a slice: byte ranges, and for text i the words from ``of_text[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    of_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self.starts), np.uint64)
        a = 0
        while a < len(self.starts):
            b = max(a + 1, int(np.searchsorted(self.ends, self.starts[a] + SLICE_BYTES, "right")))
            lo, hi = self.starts[a], self.ends[b - 1]
            up, down = _byte_powers(int(hi - lo) + 1)
            total = np.zeros(hi - lo + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data[lo:hi]] * up[:-1], out=total[1:])
            s = self.starts[a:b] - lo
            out[a:b] = (total[self.ends[a:b] - lo] - total[s]) * down[s]
            a = b
        return mix(out)

    def text_numbers(self) -> np.ndarray:
        """For each word the number of its text within the slice."""
        return np.repeat(np.arange(len(self.of_text) - 1), np.diff(self.of_text))


def find_words(part: Slice, table: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Words are the longest runs of bytes for which ``table`` is 1; they never span texts."""
    data = LOWER[part.data] if lower else part.data
    n = len(data)
    inside = np.zeros(n + 2, np.uint8)
    inside[1:-1] = table[data]
    begins, ends = inside[1:] > inside[:-1], inside[:-1] > inside[1:]
    cuts = part.offsets[1:-1]
    touching = cuts[(inside[cuts] & inside[cuts + 1]) == 1]  # a text ends and the next begins inside a run
    begins[touching], ends[touching] = True, True
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends), np.searchsorted(starts, part.offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring words, by its first word."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64)
    out = np.empty(n - width + 1, np.uint64)
    for a in range(0, len(out), SLICE_BYTES):
        part = hashes[a:a + SLICE_BYTES + width - 1]
        up, down = _word_powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:-1], out=total[1:])
        m = len(part) - width + 1
        out[a:a + m] = (total[width:] - total[:m]) * down[:m]
    return mix(out)
