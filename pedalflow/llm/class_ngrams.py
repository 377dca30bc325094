"""Score texts with a class-based bigram model.

A text's probability is the product, over its words and its end, of the chance
that the word's class follows the class before it and that the class emits the
word. Exchange clustering assigns the most frequent words to classes: it moves
one word at a time to the class that makes the training texts likeliest. Every
other word with enough occurrences then moves, in rounds over all texts, to the
class that its neighbours' classes make likeliest. Rare and unseen words belong
to classes by their shape (length and last character).

Word counts cover all training texts and stay in a table. A bounded number of
frequent words is held by every task. The others are few in any text, and only
their counts are joined, as sums per text.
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

#: Shapes of words; the last four bits of a word's key.
SHAPES = 16

#: Codes of words that every task knows, by falling frequency, then one for each shape and one for the end of a text.
CODES = 1 << 20
FIRST_SHAPE, END = CODES - SHAPES - 1, CODES - 1
KNOWN_WORDS = FIRST_SHAPE

#: Words that exchange clustering assigns, and how often it goes through them at most.
CLUSTERED_WORDS, ROUNDS = 1000, 6

#: Occurrences from which on other words move too, and how often they do. Fewer say too little about a word's neighbours.
LEAST_SEEN, MOVES = 10, 2

#: Tokens that a counting task gets at least, so that it adds up much before it passes anything on.
COUNTED_TOKENS = 1 << 25

#: How likely an unseen word is, compared with a word of its shape that was seen once.
UNSEEN = 0.5

#: Weight of a class's overall share in the chance that it follows another.
SMOOTHING = 20.0

#: Distinct words that a task counts before it passes them on.
MOST_COUNTED = 4_000_000


def word_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key for every word, whose last four bits are its shape, and the offsets of the texts."""
    words, ends = W.hash_words(column)
    raw, offsets = W.text_bytes(column)
    starts, stops = W.word_spans(raw, offsets)
    lengths = np.searchsorted([4, 7, 10], stops - starts, "right")
    last = raw[stops - 1] if len(stops) else raw
    mark = np.select([last == ord("."), last == ord(","), last < ord("A")], [1, 2, 3], 0)
    return words & np.uint64(2**64 - SHAPES) | (4 * lengths + mark).astype(np.uint64), ends


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

    def batch_of(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])

    parts = []
    for batch in batches:
        for part in W.slices(batch, "text"):
            parts.append(np.unique(word_keys(part.column("text"))[0], return_counts=True))
            if sum(len(k) for k, _ in parts) > MOST_COUNTED:
                yield batch_of(*merged(parts))
                parts = []
    if parts:
        yield batch_of(*merged(parts))


def _coded(known: np.ndarray, ranks: np.ndarray):
    """Texts as 32-bit codes, with the keys of the words that have no code of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                words, ends = word_keys(part.column("text"))
                at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                found = known[at] == words if len(known) else np.zeros(len(words), bool)
                own = ranks[at] if len(known) else at
                codes = np.where(found, own, FIRST_SHAPE + (words & np.uint64(SHAPES - 1)).astype(np.int64))
                codes = np.insert(codes, ends[1:], END).astype("<u4")
                code_ends = ends + np.arange(len(ends))
                rare = words[~found].view(np.int64)
                rare_ends = W.running(~found)[ends].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("training"),
                     pa.array([codes[a:b].tobytes() for a, b in zip(code_ends[:-1], code_ends[1:], strict=True)], pa.binary()),
                     pa.ListArray.from_arrays(rare_ends, pa.array(rare))], ["doc_id", "training", "codes", "rare"])
    return run


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of fewer texts, so that the arrays made for each stay small."""
    return (batch.slice(at, 1000) for batch in batches for at in range(0, max(batch.num_rows, 1), 1000))


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    """The codes of all texts of a batch in a row."""
    return np.frombuffer(b"".join(batch.column("codes").to_pylist()), "<u4").astype(np.int64)


def _pairs(symbols: np.ndarray):
    """Counts of adjacent symbols; a text begins after an end."""
    size = int(symbols.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for batch in _parts(batches):
            now = symbols[_codes(batch)]
            counts += np.bincount(np.concatenate([[size - 1], now[:-1]]) * size + now, minlength=size * size)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(counts[at])], ["pair", "n"])
    return run


def pair_counts(texts: DataFrame, symbols: np.ndarray) -> np.ndarray:
    """How often each symbol follows another in all texts: a square matrix."""
    found = texts.select("codes").mapInArrow(_pairs(symbols), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    size = int(symbols.max()) + 1
    pairs = np.zeros(size * size)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_clusters(pairs: np.ndarray, free: int, classes: int | None = None, rounds: int = ROUNDS) -> np.ndarray:
    """Assign the first `free` symbols to classes, by default as many as the square root of their number.

    Each other symbol keeps a class of its own. `pairs` counts how often one
    symbol follows another. Returns the class of every symbol. Each move raises
    the likelihood of the class bigrams.
    """
    size = len(pairs)
    classes = max(min(classes or round(free ** 0.5), free), 1)
    # The first symbols begin alone and the rest together; an even spread could leave nothing to gain by any one move.
    of = np.concatenate([np.minimum(np.arange(free), classes - 1), classes + np.arange(size - free)])
    total = classes + size - free
    member = np.eye(total)[of]
    after, before = pairs @ member, pairs.T @ member  # of each symbol: which classes follow and precede it
    grid = member.T @ after
    for _ in range(rounds):
        moved = 0
        for w in range(free):
            own, twice = of[w], pairs[w, w]
            out, into = after[w].copy(), before[w].copy()
            out[own] -= twice
            into[own] -= twice
            grid[own] -= out
            grid[:, own] -= into
            grid[own, own] -= twice
            rows, columns = grid[:classes], grid[:, :classes].T
            diagonal = np.diagonal(grid)[:classes]
            gain = ((_xlogx(rows + out) - _xlogx(rows)).sum(1) + (_xlogx(columns + into) - _xlogx(columns)).sum(1)
                    - _xlogx(diagonal + out[:classes]) - _xlogx(diagonal + into[:classes]) + _xlogx(diagonal)
                    + _xlogx(diagonal + out[:classes] + into[:classes] + twice))
            left, right = rows.sum(1), columns.sum(1)
            gain -= _xlogx(left + out.sum() + twice) - _xlogx(left) + _xlogx(right + into.sum() + twice) - _xlogx(right)
            best = int(gain.argmax())
            best = own if gain[best] <= gain[own] + 1e-9 else best
            grid[best] += out
            grid[:, best] += into
            grid[best, best] += twice
            if best != own:
                moved += 1
                of[w] = best
                after[:, own] -= pairs[:, w]
                after[:, best] += pairs[:, w]
                before[:, own] -= pairs[w]
                before[:, best] += pairs[w]
        if not moved:
            break
    return of


def _neighbours(classes: np.ndarray, total: int, first: int, last: int):
    """How often each class precedes (cells from 0) and follows (cells from `total`) the words with codes `first` to `last`."""
    width = 2 * total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []

        def merged() -> pa.RecordBatch:
            keys, at = np.unique(np.concatenate([k for k, _ in waiting]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([n for _, n in waiting]), len(keys)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array((keys // width).astype(np.int32)), pa.array((keys % width).astype(np.int32)),
                                               pa.array(counts)], ["code", "cell", "n"])

        for batch in _parts(batches):
            codes = _codes(batch)
            now = classes[codes]
            own = np.flatnonzero((codes >= first) & (codes < last))
            before, after = np.append(classes[END], now[:-1])[own], np.append(now[1:], classes[END])[own]
            waiting.append(np.unique(np.concatenate([codes[own] * width + before, codes[own] * width + total + after]), return_counts=True))
            if sum(len(k) for k, _ in waiting) > MOST_COUNTED // 2:
                yield merged()
                waiting = []
        if waiting:
            yield merged()
    return run


def _moved(step: np.ndarray, emitted: np.ndarray, clustered: int, shapes: np.ndarray):
    """The likeliest class of every word: one of the first `clustered`, or that of its shape."""
    total = len(step)
    chances = np.concatenate([step, step.T])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, cells = batch.column("code").to_numpy(), batch.column("cells")
            cell, n = (x.to_numpy() for x in cells.flatten().flatten())
            row = np.repeat(np.arange(len(codes)), cells.value_lengths().to_numpy())
            near = np.bincount(row * 2 * total + cell, n, len(codes) * 2 * total).reshape(len(codes), 2 * total)
            score = near @ chances - near[:, :total].sum(axis=1, keepdims=True) * np.log10(np.maximum(emitted, 1))
            shape = clustered + shapes[codes]
            own = score[np.arange(len(codes)), shape]
            best = score[:, :clustered].argmax(axis=1)
            best = np.where(score[np.arange(len(codes)), best] > own, best, shape)
            yield pa.RecordBatch.from_arrays([batch.column("code"), pa.array(best.astype(np.int32))], ["code", "class"])
    return run


def _transitions(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log10 chance that a class follows another, and how often each class occurs."""
    emitted = pairs.sum(axis=0)
    share = (emitted + 0.5) / (emitted + 0.5).sum()
    return np.log10((pairs + SMOOTHING * share) / (pairs.sum(axis=1, keepdims=True) + SMOOTHING)), emitted


def _scored(step: np.ndarray, classes: np.ndarray, emit: np.ndarray, base: np.ndarray):
    """Sums over whole texts; words without a code count with their class alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            codes = _codes(batch)
            now = classes[codes]
            chance = step[np.append(classes[END], now[:-1]), now] + emit[codes]
            coded = (codes < FIRST_SHAPE) | (codes == END)
            ends = np.cumsum([0] + [len(t) // 4 for t in batch.column("codes").to_pylist()])
            sums = lambda x: np.add.reduceat(x, ends[:-1]) if batch.num_rows else x
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("training"), batch.column("row"), pa.array(np.diff(ends)),
                 pa.array(sums(coded.astype(np.int64))), pa.array(sums(base[codes])), pa.array(sums(chance))],
                ["doc_id", "training", "row", "n_tokens", "n_coded", "base", "score"])
    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model of those with `training` true.

    Needs doc_id, text and training; other columns are ignored. Returns doc_id,
    training, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (single words, one added to each count) and score.
    Null and empty texts are an end alone. Repeated rows are scored one by one.
    Without training texts nothing is known and every text still has a score.
    An empty table gives no rows. Long texts are hashed in pieces and scored
    whole.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    counts = saved(docs.where("training").select("text").mapInArrow(_counted, "word long, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    totals = counts.agg(F.count("*").alias("types"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") == 1).alias("once"),
                        F.count_if(F.col("n") == 2).alias("twice")).first()
    texts = docs.where("training").count()
    tokens, types = totals["n"] + texts, totals["types"] + (texts > 0)
    discount = min(max(totals["once"] / max(totals["once"] + 2 * totals["twice"], 1), 0.1), 0.9)

    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    words, seen = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy().astype(np.float64)
    by_frequency = np.lexsort((words.view(np.int64), -seen))
    words, seen = words[by_frequency], seen[by_frequency]
    shapes = np.zeros(CODES, np.int64)
    shapes[:len(words)] = (words & np.uint64(SHAPES - 1)).astype(np.int64)
    shapes[FIRST_SHAPE:] = np.arange(SHAPES + 1)
    order = np.argsort(words)
    kind = docs.schema["doc_id"].dataType.simpleString()
    coded = saved(docs.mapInArrow(_coded(words[order], order), f"doc_id {kind}, training boolean, codes binary, rare array<long>")
                  .withColumn("row", F.monotonically_increasing_id()), "coded-texts", "zstd")
    learned = coded.where("training").coalesce(max(spark.sparkContext.defaultParallelism, tokens // COUNTED_TOKENS))

    # Symbols: clustered words by frequency, then the shapes, then the end.
    clustered = min(CLUSTERED_WORDS, len(words))
    symbols = np.where(np.arange(CODES) < clustered, np.arange(CODES), clustered + shapes)
    of = exchange_clusters(pair_counts(learned, symbols), clustered)
    classes, total = of[symbols], int(of.max()) + 1
    first_shape, moving = total - SHAPES - 1, int(np.searchsorted(-seen, -LEAST_SEEN, "right"))
    for _ in range(MOVES):
        step, emitted = _transitions(pair_counts(learned, classes))
        near = (learned.select("codes").mapInArrow(_neighbours(classes, total, clustered, moving), "code int, cell int, n long")
                .groupBy("code", "cell").agg(F.sum("n").alias("n")).groupBy("code").agg(F.collect_list(F.struct("cell", "n")).alias("cells")))
        moved = near.mapInArrow(_moved(step, emitted, first_shape, shapes), "code int, class int").toArrow()
        classes[moved["code"].to_numpy()] = moved["class"].to_numpy()
    step, emitted = _transitions(pair_counts(learned, classes))

    # Words of a shape's own class leave a part of their counts to unseen words of that shape.
    emit, base = np.zeros(CODES), np.zeros(CODES)
    at = np.arange(len(words))
    emit[at] = np.log10((seen - np.where(classes[at] < first_shape, 0, discount)) / np.maximum(emitted[classes[at]], 1))
    emit[FIRST_SHAPE:END] = -np.log10(np.maximum(emitted[first_shape:first_shape + SHAPES], 1))
    base[at], base[END] = np.log10(seen + 1), np.log10(texts + 1)
    sums = coded.select("doc_id", "training", "row", "codes").mapInArrow(
        _scored(step, classes, emit, base),
        f"doc_id {kind}, training boolean, row long, n_tokens long, n_coded long, base double, score double")
    n = F.coalesce("n", F.lit(0))
    kept = F.when(n > 0, n - discount).otherwise(UNSEEN * (1 - discount))
    rare = (coded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count_if(n > 0).alias("rare_known"), F.sum(F.log10(n + 1)).alias("rare_base"), F.sum(F.log10(kept)).alias("rare_score")))
    sums = sums.join(rare, "row", "left").fillna(0, ["rare_known", "rare_base", "rare_score"])
    return sums.select(
        "doc_id", "training", "n_tokens", (F.col("n_coded") + F.col("rare_known") - (0 if texts else 1)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare_base") - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
        (F.col("score") + F.col("rare_score")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all `documents` by six sevenths of them."""
    docs = read_input(spark, data_dir, "documents")
    training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_texts(docs.select("doc_id", "text", training.alias("training"))).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
