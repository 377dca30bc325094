"""Mine hard negatives for contrastive training.

For every anchor and each of its best positives (rows of its label) this finds
the best rows of other labels that score well, but clearly below the positive.
All rows are searched, in blocks stored dimension by dimension. A search reads
the dimensions in the order of the anchor's largest entries. After each step the
least and greatest values of the dimensions not yet read bound what every
candidate can still score, and candidates that can no longer be wanted leave the
bitmap, until the few that remain have exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm import vectors as V
from pedalflow.llm.scratch import saved

#: Rows that are searched together, and anchors that search them one after the other.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 4096

#: Dimensions that are read between two looks at the bounds.
STEP = 8

Wanted = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _packed(most: int, names: list[str]):
    """Rows as blocks: lists of their columns, and their vectors as 32-bit numbers, dimension by dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            lists = [pa.array([table[n].to_pylist()], pa.list_(table.schema.field(n).type)) for n in names]
            values = V.matrix(table["x"].combine_chunks()).T.astype("<i4").tobytes()
            return pa.RecordBatch.from_arrays([*lists, pa.array([values], pa.binary())], [*names, "x"])

        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                if rows + part.num_rows > most:
                    yield block()
                    waiting, rows = [], 0
                waiting.append(part)
                rows += part.num_rows
        if rows:
            yield block()
    return run


def blocks(rows: DataFrame, most: int, prefix: str) -> DataFrame:
    """Pack `rows` (x and other columns) into blocks of at most `most` rows, written once; names get a prefix."""
    names = [c for c in rows.columns if c != "x"]
    schema = ", ".join(f"{n} array<{rows.schema[n].dataType.simpleString()}>" for n in names)
    packed = rows.select(*names, "x").mapInArrow(_packed(most, names), f"{schema}, x binary")
    return saved(packed.select(*[F.col(n).alias(prefix + n) for n in [*names, "x"]]), f"{prefix}blocks")


def search(columns: np.ndarray, least: np.ndarray, greatest: np.ndarray, anchor: np.ndarray,
           alive: np.ndarray, wanted: Wanted) -> tuple[np.ndarray, np.ndarray]:
    """Exact inner products of the candidates that stay wanted: their places and scores.

    `columns` holds one row per dimension, with its least and greatest value;
    `alive` is the bitmap of candidates. `wanted` gets lower and upper bounds of
    all candidates' scores and tells which to keep.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * least, anchor * greatest])[:, order]
    low, high = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
    at = np.flatnonzero(alive)
    scores = np.zeros(len(at), np.int64)
    for done in range(0, len(order), STEP):
        read = order[done:done + STEP]
        scores += anchor[read] @ columns[np.ix_(read, at)]
        upto = done + len(read)
        keep = wanted(scores + low[upto], scores + high[upto])
        at, scores = at[keep], scores[keep]
    return at, scores


def _at_least(low: np.ndarray, most: int) -> int:
    """A score that `most` candidates are sure to reach."""
    return np.partition(low, -most)[-most] if len(low) >= most else np.iinfo(np.int64).min


def best(most: int) -> Wanted:
    """Keep candidates that can be among the `most` best."""
    return lambda low, high: high >= _at_least(low, most)


def best_within(windows: np.ndarray, most: int) -> Wanted:
    """Keep candidates that can be among the `most` best of any window of scores (first, last)."""
    def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(low), bool)
        for first, last in windows:
            sure = (low >= first) & (high <= last)
            keep |= (low <= last) & (high >= max(first, _at_least(low[sure], most)))
        return keep
    return wanted


def _searched(most: int, same_label: bool):
    """The best rows of a block for every anchor of a block: positives, or negatives in each of the anchor's windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, labels = np.array(pair["ids"], np.int64), np.array(pair["labels"], np.int64)
                columns = np.frombuffer(pair["x"], "<i4").reshape(-1, len(ids)).astype(np.int64)
                anchors = np.frombuffer(pair["anchor_x"], "<i4").reshape(len(columns), -1).T.astype(np.int64)
                least, greatest = columns.min(axis=1), columns.max(axis=1)
                found = [(np.zeros(0, np.int64),) * 4]
                for k, anchor in enumerate(anchors):
                    alive = (ids != pair["anchor_ids"][k]) & ((labels == pair["anchor_labels"][k]) == same_label)
                    windows = np.array([[-2**63, 2**63 - 1]] if same_label else pair["anchor_windows"][k], np.int64)
                    at, scores = search(columns, least, greatest, anchor, alive, best(most) if same_label else best_within(windows, most))
                    at = at[order := np.lexsort((ids[at], -scores))]
                    scores = scores[order]
                    for number, (first, last) in enumerate(windows):
                        chosen = np.flatnonzero((scores >= first) & (scores <= last))[:most]
                        found.append((np.full(len(chosen), pair["anchor_numbers"][k]), np.full(len(chosen), number + 1), ids[at[chosen]], scores[chosen]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["number", "place", "id", "score"])
    return run


def _best_rows(row_blocks: DataFrame, anchors: DataFrame, most: int, same_label: bool) -> DataFrame:
    """The best `most` rows for each anchor and window over all blocks, ranked from 1."""
    # The anchors are a stated set of queries: every block of them meets every block of rows once.
    pairs = row_blocks.crossJoin(blocks(anchors, BLOCK_ANCHORS, "anchor_"))
    found = pairs.mapInArrow(_searched(most, same_label), "number long, place long, id long, score long")
    order = Window.partitionBy("number", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        lowest: int = 30, highest: int = 90) -> DataFrame:
    """Hard negatives of every anchor and each of its best positives.

    `rows` and `anchors`: ids (long), labels (whole numbers) and x (vectors of
    whole numbers below 2**31 in size, all of one length); none may be null.
    Scores are inner products; equal ones are ordered by id. A negative's score
    lies between `lowest` and `highest` percent of the positive's, so a positive
    scoring below zero has none. Rows that share an id each take part, but never
    as partners of an anchor with that id; each repeated anchor has its own
    results. Without rows, anchors or other labels there are no results.
    """
    row_blocks = blocks(rows.select("ids", "labels", "x"), BLOCK_ROWS, "")
    anchors = saved(anchors.select("ids", "labels", "x").withColumn("numbers", F.monotonically_increasing_id()), "anchors")
    best_positives = saved(_best_rows(row_blocks, anchors, positives, same_label=True).select(
        "number", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    window = F.array(-F.expr(f"floor(-{lowest} * positive_score / 100D)"), F.expr(f"floor({highest} * positive_score / 100D)"))
    windows = best_positives.groupBy("number").agg(F.array_sort(F.collect_list(F.struct("place", window.alias("window")))).alias("windows"))
    searching = anchors.join(windows, F.col("numbers") == F.col("number")).select(
        "ids", "labels", "numbers", F.col("windows.window").alias("windows"), "x")
    found = _best_rows(row_blocks, searching, negatives, same_label=False)
    return (found.join(best_positives, ["number", "place"]).join(anchors.select("ids", F.col("numbers").alias("number")), "number")
            .select(F.col("ids").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


def embedding_hard_negatives(embeddings: DataFrame, steps: int = 256, every: int = 100) -> DataFrame:
    """Hard negatives from all usable `embeddings` (vec_id, label, embedding) for each id divisible by `every`.

    Entries count in steps of 1/`steps`, rounded down, so that scores are exact.
    Rows with a null id or label take no part, nor do those without a usable
    vector.
    """
    rows = V.usable(embeddings.where("vec_id is not null and label is not null"), "embedding")
    rows = saved(rows.select(F.col("vec_id").alias("ids"), F.col("label").cast("long").alias("labels"),
                             F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("long")).alias("x")), "whole-vectors")
    return mine_hard_negatives(rows, rows.where(F.col("ids") % every == 0))
