"""Words of UTF-8 text as 64-bit hashes, for a whole Arrow column at once.

The operators that read every word of a corpus work on arrays of word hashes
instead of Python strings.  A word is a run of bytes that are not separators;
ASCII capitals hash like small letters.  Null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _running_powers(base: int) -> np.ndarray:
    powers = np.full(BLOCK, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_POWERS = _running_powers(_BASE)
_INVERSES = _running_powers(pow(_BASE, -1, 1 << 64))


def _letters(separators: list[tuple[int, int]]) -> bytes:
    """A translation table: separators become 0, A-Z become a-z."""
    table = bytearray(bytes(range(256)).lower())
    for low, high in separators:
        table[low:high + 1] = bytes(high + 1 - low)
    return bytes(table)


# Words end at ASCII white space; NUL is a letter like any other and borrows an unused UTF-8 byte.
SPACED = bytes([0xFF]) + _letters([(0x20, 0x20), (0x09, 0x0D)])[1:]
# Words end at every ASCII character that is no letter or digit.
ALPHANUMERIC = _letters([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])

# Letters in lower case; digits and ASCII punctuation become spaces.
LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in bytes(range(256)).lower())


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(letters: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words given as ordered byte spans; letters is 0 between them."""
    out = np.empty(len(begins), np.uint64)
    at = 0
    while at < len(begins):
        low = int(begins[at])
        to = int(np.searchsorted(ends, low + BLOCK, "right"))
        if to <= at:  # one word longer than a block
            total = 0
            for k, cut in enumerate(range(low, int(ends[at]), BLOCK)):
                part = letters[cut:min(cut + BLOCK, int(ends[at]))]
                total += int((part * _POWERS[:len(part)]).sum(dtype=np.uint64)) * pow(_BASE, k * BLOCK, 1 << 64)
            out[at] = total & _MASK
            at += 1
            continue
        part = letters[low:int(ends[to - 1])]
        first = begins[at:to] - low
        out[at:to] = np.add.reduceat(part * _POWERS[:len(part)], first) * _INVERSES[first]
        at = to
    return mix(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds at most `limit` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = text_bytes(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


@dataclass
class Words:
    """The words of some rows: hash and byte span of each, and where each row's words begin."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # rows + 1 offsets into the other arrays

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts())


def split_words(data: np.ndarray, offsets: np.ndarray, table: bytes = SPACED) -> Words:
    """Find and hash the words of every row."""
    letters = np.frombuffer(data.tobytes().translate(table), np.uint8)
    inside = letters != 0
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begin[first], end[last] = inside[first], inside[last]
    begins, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return Words(hash_words(letters, begins, ends), begins, ends, np.searchsorted(begins, offsets))


def column_words(column: pa.Array, table: bytes = SPACED) -> Words:
    return split_words(*text_bytes(column), table)


def order_of(keys: np.ndarray) -> np.ndarray:
    """The order that sorts 64-bit hashes.

    Sorts numbers made of each hash's upper bits and its position, several times faster than
    argsort, and then puts right the few hashes that differ only in their lower bits.
    """
    low = np.uint64((1 << max(1, len(keys).bit_length())) - 1)
    order = (np.sort((keys & ~low) | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    found = keys[order]
    wrong = np.flatnonzero(found[1:] < found[:-1])
    if len(wrong):
        upper = found & ~low
        alike = np.flatnonzero(np.isin(upper, upper[wrong]))
        order[alike] = order[alike][np.argsort(found[alike], kind="stable")]
    return order


def distinct(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs (or the sum of its counts)."""
    if counts is None:
        keys = np.sort(keys)
        first = run_starts(keys)
        return keys[first], np.diff(np.append(first, len(keys)))
    order = order_of(keys)
    keys = keys[order]
    first = run_starts(keys)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of each row's values, where `rows` holds rows + 1 offsets; empty rows give 0."""
    out = np.zeros(len(rows) - 1, values.dtype)
    filled = rows[:-1] < rows[1:]
    if filled.any():
        out[filled] = np.add.reduceat(values, rows[:-1][filled])
    return out


def row_sequence(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each row of the given lengths."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
