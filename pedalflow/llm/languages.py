"""The languages of a document, as a mixture inferred from its letter sequences.

Each language is a distribution over hashed sequences of three bytes, learned
from labelled texts. A document is a mixture of languages that generates it in
runs of a few words. Expectation maximisation estimates the proportions, for
the one, two, ... likeliest languages in turn, and the set with the best
penalised likelihood is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import words as W
from pedalflow.storage import read_input

#: Distinct hashed sequences, which bounds the size of a language's model.
BINS = 1 << 16

#: Words that are taken to be of one language.
RUN_WORDS = 8

ROUNDS = 6

#: Log-likelihood that another language must add, for each natural-log unit of the document's runs and in all.
PENALTY, LEAST_GAIN = 2.0, 10.0

#: Letters keep their value, with A-Z in lower case; all other ASCII characters count as space.
_FOLDED = np.full(256, 32, np.uint32)
_FOLDED[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]
_FOLDED[65:91] = np.arange(97, 123)


def _sequences(raw: np.ndarray) -> np.ndarray:
    """The bin of the three bytes from each byte on."""
    folded = np.concatenate([_FOLDED[raw], np.full(2, 32, np.uint32)])
    joined = folded[:-2] | folded[1:-1] << np.uint32(8) | folded[2:] << np.uint32(16)
    return (joined * np.uint32(2654435761)) >> np.uint32(16)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in W.slices(batch, "text"):
            raw, ends = W.text_bytes(part.column("text"))
            bins = _sequences(raw)
            for row, lang in enumerate(part.column("lang").to_pylist()):
                found = np.bincount(bins[ends[row]:ends[row + 1]], minlength=BINS) if ends[row + 1] - ends[row] > BINS else None
                total = counts.setdefault(lang, np.zeros(BINS, np.int64))
                if found is None:
                    np.add.at(total, bins[ends[row]:ends[row + 1]], 1)
                else:
                    total += found
    for lang, total in counts.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at])],
                                         ["lang", "bin", "n"])


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each bin in each, from texts with a language."""
    counts = (labelled.select("text", F.col("lang").cast("string")).where("lang is not null")
              .mapInArrow(_counted, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow())
    langs = sorted(set(counts["lang"].to_pylist()))
    table = np.full((len(langs), BINS), 0.5)
    if langs:
        table[np.searchsorted(langs, counts["lang"].to_pylist()), counts["bin"].to_numpy()] += counts["n"].to_numpy()
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _proportions(likely: np.ndarray, ends: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of each document, whose runs have the given likelihoods, over allowed languages."""
    rows, starts = W.row_numbers(ends), ends[:-1]
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likely * shares[rows]
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, starts, axis=0) / np.diff(ends)[:, None]
    return shares, np.add.reduceat(np.log((likely * shares[rows]).sum(axis=1)), starts)


def infer_mixtures(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """Proportions of the languages in each text; all zero for texts without words."""
    raw, offsets = W.text_bytes(column)
    starts, _ = W.word_spans(raw, offsets)
    word_ends = np.searchsorted(starts, offsets)
    counts = np.diff(word_ends)
    out = np.zeros((len(column), len(table)))
    some = counts > 0
    if not some.any() or not len(table):
        return out
    number = np.arange(len(starts)) - np.repeat(word_ends[:-1], counts)
    run_starts = starts[number % RUN_WORDS == 0]
    ends = np.concatenate([[0], np.cumsum(-(-counts[some] // RUN_WORDS))])
    bins = _sequences(raw)
    scores = np.stack([np.add.reduceat(row[bins], run_starts) for row in table], axis=1).astype(np.float64)
    # The likeliest language of a run counts as 1; a floor keeps the others possible.
    likely = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -50))
    order = np.argsort(-_proportions(likely, ends, np.ones((len(ends) - 1, len(table))))[0], axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    penalty = np.maximum(PENALTY * np.log(np.diff(ends) + 1), LEAST_GAIN)
    best, best_value = None, None
    for size in range(1, len(table) + 1):
        shares, value = _proportions(likely, ends, (rank < size).astype(np.float64))
        value = value - size * penalty
        better = np.ones(len(value), bool) if best is None else value > best_value
        best = np.where(better[:, None], shares, 0 if best is None else best)
        best_value = np.where(better, value, 0 if best_value is None else best_value)
        if not better.any():
            break
    out[some] = best
    return out


def _has_letter(column: pa.Array) -> np.ndarray:
    raw, offsets = W.text_bytes(column)
    latin = np.diff(W.running((raw | 0x20) - 97 < 26)[offsets]) > 0
    for row in np.flatnonzero(~latin):
        latin[row] = any(map(str.isalpha, column[row].as_py() or ""))
    return latin


def _predicted(langs: list[str], table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*langs, "und"], object)
        for batch in batches:
            for part in W.slices(batch, "text"):
                shares = infer_mixtures(part.column("text"), table)
                known = _has_letter(part.column("text")) & (shares.sum(axis=1) > 0)
                shares = np.where(known[:, None], shares, 0)
                first = np.where(known, shares.argmax(axis=1) if len(langs) else 0, len(langs))
                score = np.minimum(shares.max(axis=1, initial=0), 1)
                mixture = [[{"lang": langs[k], "share": float(row[k])} for k in np.flatnonzero(row > 0.01)] for row in shares]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[first], pa.string()), pa.array(score),
                     pa.array(mixture, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                    ["doc_id", "lang_pred", "score", "mixture"])
    return run


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the languages of `docs` with models learned from the text and lang of `labelled`.

    Returns doc_id, lang_pred (the language with the largest share), score (its
    share) and mixture. Only the text is used to predict. A text that is null or
    has no letter, and every text if nothing is labelled, gets ``und`` and 0.
    Rows without a language teach nothing; repeated rows count as often as they
    occur; other columns are ignored. An empty table gives no rows.
    """
    langs, table = learn_languages(labelled)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _predicted(langs, table), f"doc_id {kind}, lang_pred string, score double, mixture array<struct<lang: string, share: double>>")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all `documents`, learned from two thirds of them."""
    docs = read_input(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture")
