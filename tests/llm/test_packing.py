"""Packing documents into sequences, against best-fit decreasing one piece at a time."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from pedalflow.llm.packing import best_fit_runs, pack, packed_sequences, token_pieces
from pedalflow.llm.token_files import default_tokenizer


def one_by_one(lengths, capacity):
    """How full each sequence gets when every piece goes to the fullest one that holds it."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [k for k, r in enumerate(room) if r >= length]
        if fits:
            room[min(fits, key=room.__getitem__)] -= length
        else:
            room.append(capacity - length)
    return sorted(capacity - r for r in room)


@pytest.mark.parametrize("seed", range(30))
def test_runs_equal_best_fit_decreasing(seed):
    rnd = random.Random(seed)
    capacity = rnd.choice([1, 7, 32, 100])
    lengths = [rnd.randint(1, rnd.choice([3, capacity])) if capacity > 3 else 1 for _ in range(rnd.choice([1, 40, 400]))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    filled: dict[int, list] = {}
    placed = dict.fromkeys(counts, 0)
    for length, first, pieces, each, sequence, before in best_fit_runs(counts, capacity):
        assert first == placed[length]
        placed[length] += pieces
        for k in range(pieces):
            filled.setdefault(sequence + k // each, []).append((before + k % each * length, length))
    assert placed == counts
    for spans in filled.values():  # without gaps or overlaps
        ends = np.cumsum([0] + [n for _, n in sorted(spans)])
        assert [at for at, _ in sorted(spans)] == list(ends[:-1]) and ends[-1] <= capacity
    assert sorted(sum(n for _, n in spans) for spans in filled.values()) == one_by_one(lengths, capacity)


def test_runs_do_not_grow_with_the_corpus():
    rnd = random.Random(1)
    counts = {n: rnd.randint(1, 10**9) for n in range(1, 2049)}
    runs = best_fit_runs(counts, 2048)
    assert len(runs) < 100_000 and sum(r[2] for r in runs) == sum(counts.values())


def test_documents_come_back_from_their_sequences(spark, documents):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = ["one two three", None, "", "word " * 100, "one two three", "x" * 3000, "Grüße, 世界! \n\n tail ", "a b c d e f g"] + ["filler text"] * 40
    docs = documents(*enumerate(texts)).repartition(3)
    packed = pack(token_pieces(docs, default_tokenizer(), 64), 64)
    sequences = {r["sequence_id"]: bytes(r["ids"]) for r in packed_sequences(packed).collect()}
    found: dict[int, list] = {}
    for r in packed.collect():
        inside = sequences[r["sequence_id"]][4 * r["offset"]:4 * (r["offset"] + r["length"])]
        assert zlib.crc32(inside) == zlib.crc32(r["ids"])
        found.setdefault(r["doc_id"], []).append((r["piece"], r["start"], inside))
    assert all(len(s) <= 4 * 64 for s in sequences.values())
    for k, text in enumerate(texts):
        pieces = sorted(found[k])
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(p[2] for p in pieces) == ids
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert [4 * p[1] for p in pieces] == list(np.cumsum([0] + [len(p[2]) for p in pieces[:-1]]))
        assert all(len(p[2]) == 4 * 64 for p in pieces[1:])
    lengths = [len(p[2]) // 4 for pieces in found.values() for p in pieces]
    assert sorted(len(s) // 4 for s in sequences.values()) == one_by_one(lengths, 64)


def test_empty_table_has_no_sequences(spark, documents):
    docs = documents((1, "gone")).where("doc_id < 0")
    assert packed_sequences(pack(token_pieces(docs, default_tokenizer()))).count() == 0


def test_repeated_and_unnumbered_documents_are_packed_one_by_one(documents):
    packed = pack(token_pieces(documents((1, "same"), (1, "same"), (None, "no number")), default_tokenizer()))
    rows = sorted((r["offset"], r["length"]) for r in packed.collect())
    assert len(rows) == 3 and len({a for a, _ in rows}) == 3
