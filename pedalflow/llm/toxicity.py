"""Toxicity from two Kneser-Ney models of words in context, one of toxic and one of ordinary texts.

Each model gives the chance of a word after the word before it. Pairs discount
their counts and give what is left to the class's own words; these discount
theirs and give what is left to one shared backoff, the number of different
texts of either class that hold a word. (The number of different words before it
runs full for common words, which then look toxic by chance.) A discount takes off what chance would
explain, so a rare or neutral expression is equally likely in both models and
says nothing, while a word or a pair that marks toxic texts stands out, even a
pair of harmless words. Each word and pair counts once in a text, so that a text
which repeats one does not bend the models. The score of a text is a logistic
function of its length-normalised log-likelihoods under the two models.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import words as W
from pedalflow.llm.scratch import saved
from pedalflow.storage import read_input

#: Labelled documents that the models are fitted on at most, by least hash of their id.
MOST_LABELLED = 20_000

#: One in so many of them fits the logistic function instead of the counts.
CALIBRATING = 4

#: Standard deviations above the expected count that the discount takes off, besides one occurrence.
DISCOUNT = 2.0

#: The same for pairs. There are many more of them, so more stand out by chance.
PAIR_DISCOUNT = 4.0


def _pairs(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all pairs of neighbours, the place of each pair's second word, and the offsets of each row's pairs."""
    rows = W.row_numbers(ends)
    second = np.flatnonzero(rows[1:] == rows[:-1]) + 1
    return W.mix(W.mix(words[second - 1]) + words[second]), second, np.searchsorted(second, ends)


def _words_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words (with before = null) and distinct pairs (before, word)."""
    for batch in batches:
        for part in W.slices(batch, "text"):
            labels = part.column("toxic").to_numpy(zero_copy_only=False)
            words, ends = W.hash_words(part.column("text"))
            single, single_ends = W.distinct_per_row(words, ends)
            pairs, second, pair_ends = _pairs(words, ends)
            rows = W.row_numbers(pair_ends)
            _, first = np.unique(np.stack([rows.astype(np.uint64), pairs]), axis=1, return_index=True)
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([pa.nulls(len(single), pa.int64()), pa.array(words[second[first] - 1].view(np.int64))]),
                pa.array(np.concatenate([single, words[second[first]]]).view(np.int64)),
                pa.array(np.concatenate([labels[W.row_numbers(single_ends)], labels[rows[first]]]), pa.int32()),
            ], ["before", "word", "toxic"])


def _outstanding_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs that are likelier in one class than chance explains: what each class keeps of their chance after `before`."""
    contexts = pairs.groupBy("before").agg(F.sum("ordinary").alias("all_ordinary"), F.sum("toxic").alias("all_toxic"))
    rated = pairs.join(contexts, "before")
    share = (F.col("ordinary") + F.col("toxic")) / (F.col("all_ordinary") + F.col("all_toxic"))

    def kept(label: str):
        expected = share * F.col(f"all_{label}")
        excess = F.col(label) - expected - PAIR_DISCOUNT * F.sqrt(expected) - 1
        return F.greatest(excess, F.lit(0.0)) / F.greatest(f"all_{label}", F.lit(1))

    return (rated.select("before", "word", kept("ordinary").alias("ordinary"), kept("toxic").alias("toxic"))
            .where("ordinary > 0 or toxic > 0"))


def _sums(keys: np.ndarray, ends: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of the values of each row's keys; the last value is that of unknown keys."""
    at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    found = known[at] == keys if len(known) else np.zeros(len(keys), bool)
    return np.diff(np.concatenate([[0], np.cumsum(values[np.where(found, at, len(known))])])[ends])


class ToxicityModel:
    """Log-likelihood ratios of words and of words in context, and the logistic function of their sum."""

    def __init__(self, counts: pa.Table, pairs: pa.Table):
        words = counts["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        self.words = words[order]
        own = np.stack([counts[c].to_numpy()[order] for c in ("ordinary", "toxic")]).astype(np.float64)
        totals = np.maximum(own.sum(axis=1, keepdims=True), 1)
        shared = own.sum(axis=0) / totals.sum()
        expected = totals * shared
        kept = np.maximum(own - expected - DISCOUNT * np.sqrt(expected) - 1, 0) / totals
        left = 1 - kept.sum(axis=1, keepdims=True)
        # What is left is the same share for every word, so it adds nothing but length; unknown words say nothing.
        chances = kept / left + shared
        self.ratios = np.append(np.log(chances[1] / chances[0]), 0.0)
        before, word = (pairs[c].to_numpy().view(np.uint64) for c in ("before", "word"))
        hashes = W.mix(W.mix(before) + word)
        order = np.argsort(hashes)
        self.pairs = hashes[order]
        at = np.searchsorted(self.words, word[order])
        in_context = np.stack([pairs[c].to_numpy()[order] for c in ("ordinary", "toxic")]) + chances[:, at]
        # What the context adds to the ratio of the word alone.
        self.pair_ratios = np.append(np.log(in_context[1] / in_context[0]) - self.ratios[at], 0.0)
        self.weights = np.zeros(3)

    def features(self, column: pa.Array) -> np.ndarray:
        """For each text: 1, and its log-likelihood ratio normalised by length and by its square root."""
        words, ends = W.hash_words(column)
        pairs, _, pair_ends = _pairs(words, ends)
        known = np.isin(pairs, self.pairs)
        pairs, pair_ends = W.distinct_per_row(pairs[known], W.running(known)[pair_ends])
        words, ends = W.distinct_per_row(words, ends)
        total = _sums(words, ends, self.words, self.ratios) + _sums(pairs, pair_ends, self.pairs, self.pair_ratios)
        length = np.maximum(np.diff(ends), 1)
        return np.stack([np.ones(len(total)), total / length, total / np.sqrt(length)], axis=1)

    def fit(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic function by Newton's method with a slight ridge."""
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))
            slope = features.T @ (toxic - chance) - 1e-2 * self.weights
            curve = (features * (chance * (1 - chance))[:, None]).T @ features + 1e-2 * np.eye(features.shape[1])
            self.weights = self.weights + np.linalg.solve(curve, slope)

    def scores(self, column: pa.Array) -> np.ndarray:
        """The chance that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.features(column) @ self.weights, -30, 30)))


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit the models on doc_id, text and toxic (0 or 1) of at most MOST_LABELLED rows."""
    texts = saved(labelled.select(F.xxhash64("doc_id").alias("rank"), "text", F.col("toxic").cast("int").alias("toxic")), "labelled")
    calibrating = F.pmod("rank", F.lit(CALIBRATING)) == 0
    counts = saved(
        texts.where(~calibrating).drop("rank").mapInArrow(_words_of_texts, "before long, word long, toxic int").groupBy("before", "word")
        .agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic")), "expressions")
    pairs = counts.where("before is not null")
    words = counts.where("before is null").drop("before")
    model = ToxicityModel(words.toArrow(), _outstanding_pairs(pairs).toArrow())

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, model.features(part.column("text")).T), part.column("toxic")], ["a", "b", "c", "toxic"])

    held = texts.where(calibrating).drop("rank").mapInArrow(measured, "a double, b double, c double, toxic int").toArrow()
    model.fit(np.stack([held[c].to_numpy() for c in "abc"], axis=1), held["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The chance that each text is toxic: doc_id and score between 0 and 1.

    Needs doc_id and text; other columns are ignored. Null and empty texts get
    the score of a text that says nothing either way. Repeated rows score
    alike; an empty table gives no rows. A model learned from no labels, or
    from one class alone, scores all texts alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.scores(part.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all `documents`, learned from the labels of three quarters of them."""
    docs = read_input(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = (read_input(spark, data_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED).select("doc_id", "toxic"))
    model = learn_toxicity(docs.select("doc_id", "text").join(saved(labels, "labels"), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
