"""Benchmark passages inside training documents, found by SimHash windows.

Every benchmark item is fingerprinted from windows over its adjacent word
pairs, and so is every window of the same sizes in every document. The 64 bits
are cut into four blocks. Two fingerprints within RADIUS bits of each other
differ by at most one bit in some block, so looking up each block, and its
values one bit away, finds all of them.

Edits can damage every such window of an item that is still similar enough, so
items are also looked up by some of their five-word shingles. A stretch at
similarity s holds at least the share s of the item's shingles, so it holds one
of any selection larger than the rest. The candidates are then compared exactly:
the shingles of the item against those of each stretch of its length around the
place found, weighted by how often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import words as W
from pedalflow.storage import read_input

#: Bits by which two fingerprints may differ; four blocks with one bit each leave out none up to 4 * 2 - 1.
RADIUS = 7
BLOCKS = 4

SHINGLE = 5

#: Window sizes in word pairs. An item uses the largest that fits, so two windows cover it.
WINDOWS = (4, 8, 16, 32, 64, 128)

#: Bytes of benchmark text matched in one pass over the documents.
PASS_BYTES = 32 << 20

_LANES = np.uint64(0x0101010101010101)


class Fingerprints:
    """SimHashes of all windows over a sequence of hashed features.

    The 64 counters of a window are kept as bytes, eight to an integer, and
    come from the difference of two running sums.
    """

    def __init__(self, features: np.ndarray):
        self.sums = np.zeros((8, len(features) + 1), np.uint64)
        for k in range(8):
            np.cumsum((features >> np.uint64(k)) & _LANES, out=self.sums[k, 1:])

    def windows(self, size: int) -> np.ndarray:
        """One fingerprint for each start at which `size` features (at most 255) follow."""
        count = self.sums.shape[1] - size
        out = np.zeros(max(count, 0), np.uint64)
        lift = np.uint64(127 - size // 2) * _LANES
        for k in range(8 if count > 0 else 0):
            counters = self.sums[k, size:] - self.sums[k, :count]
            out |= (((counters + lift) >> np.uint64(7)) & _LANES) << np.uint64(k)
        return out


class _WindowIndex:
    """The fingerprints of one window size, looked up by blocks of 16 bits."""

    def __init__(self, prints: list[int], items: list[int], places: list[int]):
        self.prints, self.items, self.places = np.array(prints, np.uint64), np.array(items), np.array(places)
        near = np.array([0, *(1 << b for b in range(16))])
        self.blocks = []
        for k in range(BLOCKS):
            values = (self._block(self.prints, k)[:, None] ^ near).ravel()
            order = np.argsort(values, kind="stable")
            starts = np.searchsorted(values[order], np.arange(65537))
            self.blocks.append((np.diff(starts) > 0, starts, order // len(near)))

    @staticmethod
    def _block(prints: np.ndarray, k: int) -> np.ndarray:
        return ((prints >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.int64)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in `prints` and entries of the index within RADIUS bits of each other."""
        found = []
        for k, (filled, starts, entries) in enumerate(self.blocks):
            values = self._block(prints, k)
            at = np.flatnonzero(filled[values])
            values = values[at]
            counts = starts[values + 1] - starts[values]
            ends = np.concatenate([[0], np.cumsum(counts)])
            entry = entries[np.repeat(starts[values] - ends[:-1], counts) + np.arange(ends[-1])]
            at = np.repeat(at, counts)
            close = np.bitwise_count(prints[at] ^ self.prints[entry]) <= RADIUS
            found.append(np.stack([at[close], entry[close]]))
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


class _ShingleIndex:
    """The rarest shingles of each item, so many that no stretch of the least similarity lacks them all."""

    #: Low bits of a shingle by which most others are ruled out.
    BITS = np.uint64((1 << 22) - 1)

    def __init__(self, shingles: np.ndarray, ends: np.ndarray, least_similarity: float):
        _, kinds, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        items = W.row_numbers(ends)
        order = np.lexsort((shingles, counts[kinds], items))
        sizes = np.diff(ends)
        lacking = sizes - np.ceil(least_similarity * sizes - 1e-9).astype(np.int64)
        chosen = order[np.arange(len(order)) - ends[items] <= lacking[items]]
        chosen = chosen[np.argsort(shingles[chosen], kind="stable")]
        self.values, self.items = shingles[chosen], items[chosen]
        self.filled = np.zeros(int(self.BITS) + 1, bool)
        self.filled[self.values & self.BITS] = True

    def find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in `shingles` and the items that have the shingle there."""
        at = np.flatnonzero(self.filled[shingles & self.BITS])
        first = np.searchsorted(self.values, shingles[at])
        counts = np.searchsorted(self.values, shingles[at], "right") - first
        ends = np.concatenate([[0], np.cumsum(counts)])
        return np.repeat(at, counts), self.items[np.repeat(first - ends[:-1], counts) + np.arange(ends[-1])]


class BenchmarkIndex:
    """Searches texts for the items of a benchmark."""

    def __init__(self, items: pa.Table, least_similarity: float):
        self.least = least_similarity
        self.ids = items["item_id"].to_pylist()
        column = items["text"].combine_chunks()
        words, ends = W.hash_words(column)
        self.lengths = np.diff(ends)
        long_enough = np.repeat(self.lengths >= SHINGLE, self.lengths)
        shingles, shingle_ends = W.hash_windows(
            words[long_enough], np.concatenate([[0], np.cumsum(np.where(self.lengths >= SHINGLE, self.lengths, 0))]), SHINGLE)
        self.shingles = [shingles[a:b] for a, b in zip(shingle_ends[:-1], shingle_ends[1:], strict=True)]
        self.kinds = [np.unique(s, return_counts=True) for s in self.shingles]
        self.selected = _ShingleIndex(shingles, shingle_ends, least_similarity)
        entries: dict[int, tuple[list, list, list]] = {}
        for item, (begin, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            pairs = end - begin - 1
            if end - begin < SHINGLE:
                continue
            size = max(s for s in WINDOWS if s <= pairs)
            prints = Fingerprints(W.hash_windows(words[begin:end], np.array([0, end - begin]), 2)[0]).windows(size)
            for place in {*range(0, pairs - size + 1, size), int(pairs - size)}:
                for values, value in zip(entries.setdefault(size, ([], [], [])), (prints[place], item, place), strict=True):
                    values.append(value)
        self.indexes = {size: _WindowIndex(*values) for size, values in entries.items()}

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """Best match of each item in each text: (row, item, similarity, first word)."""
        words, ends = W.hash_words(column)
        if len(words) < SHINGLE:
            return
        # Adjacent pairs over all texts at once; windows that cross into the next text are left out below.
        prints = Fingerprints(W.hash_windows(words, np.array([0, len(words)]), 2)[0])
        shingles = W.hash_windows(words, np.array([0, len(words)]), SHINGLE)[0]
        places, items = self.selected.find(shingles)
        inside = places + SHINGLE <= ends[np.searchsorted(ends, places, "right")]
        found = [(places[inside], items[inside])]
        for size, index in self.indexes.items():
            at, entry = index.near(prints.windows(size))
            inside = at + size < ends[np.searchsorted(ends, at, "right")]
            found.append((at[inside], index.items[entry[inside]]))
        places, items = (np.concatenate(x) for x in zip(*found, strict=True))
        if not len(places):
            return
        rows = np.searchsorted(ends, places, "right") - 1
        order = np.lexsort((places, items, rows))
        places, items, rows = places[order], items[order], rows[order]
        # Places of an item that no stretch of its length holds together are compared apart.
        apart = (np.diff(rows) != 0) | (np.diff(items) != 0) | (np.diff(places) >= self.lengths[items[1:]])
        firsts = np.flatnonzero(np.concatenate([[len(places) > 0], apart]))
        lasts = np.append(firsts[1:], len(places)) - 1
        best = {}
        for row, item, first, last in zip(*(x.tolist() for x in (rows[firsts], items[firsts], places[firsts], places[lasts])), strict=True):
            begin = int(ends[row])
            alike, start = self._best_stretch(item, shingles[begin:int(ends[row + 1]) - SHINGLE + 1], first - begin, last - begin)
            if alike > best.get((row, item), (0,))[0]:
                best[row, item] = (alike, start)
        for (row, item), (alike, start) in best.items():
            yield row, item, alike, start

    def _best_stretch(self, item: int, text: np.ndarray, first: int, last: int) -> tuple[float, int]:
        """Similarity and first word of the likest stretch of the item's length that holds a place from `first` to `last`.

        The ends of the text may cut a stretch short where it is aligned with
        the item. The similarity is 0 if no stretch is similar enough.
        """
        own, (values, counts) = self.shingles[item], self.kinds[item]
        size = len(own)
        low = max(first - size + 1, 0)
        part = text[low:last + size]
        kinds = np.minimum(np.searchsorted(values, part), len(values) - 1)
        at = np.flatnonzero(values[kinds] == part)
        if len(at) < self.least * size - 1e-9:
            return 0.0, 0
        kinds = kinds[at]
        order = np.argsort(kinds, kind="stable")
        at, kinds = at[order], kinds[order]
        # A shingle counts in the stretches that hold it, but not as many earlier ones of its kind as the item has.
        earlier = np.arange(len(at)) - counts[kinds]
        earlier = np.where((earlier >= 0) & (kinds[earlier] == kinds), at[earlier], -size)
        changes = (np.bincount(np.maximum(earlier, at - size) + 1 + size, minlength=len(part) + size + 1)
                   - np.bincount(at + 1 + size, minlength=len(part) + size + 1))
        starts = np.arange(first - size + 1, last + 1)
        both = np.cumsum(changes)[starts - low + size]
        held = np.minimum(starts + size, len(text)) - np.maximum(starts, 0)
        alike = both / (held + size - both)
        similar = np.flatnonzero(alike >= self.least)
        best = (0.0, 0, 0)
        for k in similar[np.argsort(-alike[similar], kind="stable")].tolist():
            # Of equally similar stretches, the one with most shingles at the item's own places.
            if alike[k] < best[0] or best[1] == size:
                break
            start, begin = int(starts[k]), max(int(starts[k]), 0)
            aligned = np.count_nonzero(own[begin - start:begin - start + held[k]] == text[begin:begin + held[k]])
            if aligned or held[k] in (size, len(text)):
                best = max(best, (float(alike[k]), aligned, begin), key=lambda b: b[:2])
        return best[0], best[2]


def _searched(items: pa.Table, least_similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(items, least_similarity)
        for batch in batches:
            for part in W.slices(batch, "text"):
                found = list(index.search(part.column("text")))
                rows = pa.array([f[0] for f in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(rows), pa.array([index.ids[f[1]] for f in found], items["item_id"].type),
                     pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.int64()),
                     pa.array([int(index.lengths[f[1]]) for f in found], pa.int64())],
                    ["doc_id", "item_id", "similarity", "first_word", "item_words"])
    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, exactly or nearly.

    Needs doc_id and text of `docs`, item_id and text of `benchmark`; other
    columns are ignored. Returns doc_id, item_id, similarity, first_word (where
    the match begins, counted from 0) and item_words; an item found several
    times in a document is returned once, at its best match. Null and empty
    texts match nothing, nor do items of fewer than five words, which have no
    shingle. Repeated rows each give their own matches. The benchmark is taken
    in passes of bounded size, however large it is.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = total // PASS_BYTES + 1
    kinds = {"doc_id": docs.schema["doc_id"], "item_id": benchmark.schema["item_id"]}
    schema = ", ".join(f"{name} {kind.dataType.simpleString()}" for name, kind in kinds.items())
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        matches = docs.select("doc_id", "text").mapInArrow(
            _searched(part, least_similarity), f"{schema}, similarity double, first_word long, item_words long")
        found = matches if found is None else found.union(matches)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of `benchmark` found in `documents`."""
    return contaminated(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
