"""Words of a text column, hashed in bulk inside Spark tasks.

A word is a maximal run of characters other than the six ASCII white-space
characters. A-Z may be folded to lower case; nothing else is changed. All
functions work on whole Arrow columns with numpy, in pieces of bounded size,
so that a very long text needs no more than a small multiple of its own size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: White space as a Java or Python pattern for one word.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes hashed at a time; temporary arrays are about fifty times this size.
PIECE_BYTES = 1 << 20

#: Byte values that end a word, and those that end a line.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NEWLINE = np.arange(256) == 0x0A

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers = np.ones(1, np.uint64)


def _power_table(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        steps = np.full(max(length, 64), _MULTIPLIER, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every run without gap bytes; runs never cross rows."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~gaps[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[(offsets > 0) & (offsets < len(raw))]
    first[rows] = inside[rows]
    last = np.empty(len(raw), bool)
    last[-1] = inside[-1]
    last[:-1] = inside[:-1] & (~inside[1:] | first[1:])
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(column: pa.Array, fold_case: bool = True,
               gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (or other run without gap bytes), and the offsets of each row's words."""
    raw, offsets = text_bytes(column)
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    starts, ends = word_spans(raw, offsets, gaps)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE_BYTES, "right")))
        begin, end = starts[at], ends[upto - 1]
        lengths = ends[at:upto] - starts[at:upto]
        # Position of each byte within its word, for words and the gaps between them alike.
        place = np.arange(end - begin) - np.repeat(
            starts[at:upto] - begin, np.diff(np.append(starts[at:upto], end)))
        powers = _power_table(int(place.max()) + 1)
        terms = values[raw[begin:end]] * powers[place]
        terms[gaps[raw[begin:end]]] = 0
        sums = np.add.reduceat(terms, starts[at:upto] - begin)
        hashes[at:upto] = mix(sums + lengths.astype(np.uint64))
        at = upto
    return hashes, np.searchsorted(starts, offsets).astype(np.int64)


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """The row that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def hash_windows(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of `size` words; a row with fewer words, but at least one, is one window."""
    counts = np.diff(offsets)
    windows = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(windows)])
    rows = row_numbers(ends)
    at = offsets[:-1][rows] + np.arange(ends[-1]) - ends[:-1][rows]
    stop = offsets[1:][rows]
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        present = at + k < stop
        word = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else out
        out = np.where(present, mix(out * _MULTIPLIER + word + np.uint64(k + 1)), out)
    return out, ends


def distinct_per_row(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each row in ascending order, and their offsets."""
    rows = row_numbers(offsets)
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    values, rows = values[keep], rows[keep]
    return values, np.searchsorted(rows, np.arange(len(offsets))).astype(np.int64)


def running(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each position, and in all."""
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def repeated(values: np.ndarray, offsets: np.ndarray, but_first: bool = False) -> np.ndarray:
    """Which values occur twice or more within their row, with or without the first occurrence."""
    keys = mix(values + row_numbers(offsets).astype(np.uint64) * _MULTIPLIER)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = True
    if not but_first:
        found[order[:-1][same]] = True
    return found


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most `most_bytes` of text, or one row."""
    ends = text_bytes(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto
