"""Pack tokenized documents into training sequences of fixed capacity.

Documents longer than a sequence are cut; all pieces are then packed by
best-fit decreasing: the longest piece goes first, each into the open sequence
with the least room that still holds it. Pieces of one length are alike, so the
packing follows from how many pieces each length has. That histogram has at
most as many rows as a sequence has tokens, whatever the size of the corpus:
only it is packed in one place, a whole run of equal pieces at a time, and the
resulting runs tell every piece its sequence where it lies.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.llm import words as W
from pedalflow.llm.scratch import new_folder
from pedalflow.llm.token_files import default_tokenizer, text_encoder
from pedalflow.storage import read_input

#: Tokens that a sequence holds.
CAPACITY = 2048

RUN_SCHEMA = "run_length long, first long, pieces long, per_sequence long, first_sequence long, filled long"


class OpenSequences:
    """Groups of open sequences by the room they have left, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.groups: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int, there: bool) -> None:
        node = self.leaves + room
        self.any[node] = there
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def add(self, room: int, first: int, number: int) -> None:
        """Open the sequences `first` to `first + number - 1`, each with this much room; full ones are closed."""
        if room and number:
            self.groups[room].append((first, number))
            self._mark(room, True)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return a group (room, first, number) with the least room for `length`."""
        node = self.leaves + length
        while not self.any[node]:
            while node % 2:  # a right child has nothing to its right below the same parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, number = self.groups[room].pop()
        if not self.groups[room]:
            self._mark(room, False)
        return room, first, number


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack `counts[length]` pieces of each length by best-fit decreasing.

    Returns runs as in RUN_SCHEMA: of the pieces of one length, those from
    `first` on lie `per_sequence` to a sequence, from `first_sequence` on,
    behind `filled` tokens. Once a piece is in the tightest sequence, that
    sequence is the tightest for the next piece of this length too, until it is
    full; so each takes as many as it holds. The number of runs depends on the
    capacity alone.
    """
    opened, runs, sequences = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            found = opened.take(length)
            if found is None:
                number = math.ceil(left / (capacity // length))
                found = capacity, sequences, number
                sequences += number
            room, first, number = found
            each = room // length
            whole = min(number, left // each)
            rest = left - whole * each if whole < number else 0  # too few for a whole share: one more sequence takes them
            for some, pieces in ((whole, each), (1, rest)):
                if some and pieces:
                    runs.append((length, placed, some * pieces, pieces, first, capacity - room))
                    opened.add(room - pieces * length, first, some)
                    placed, first, number = placed + some * pieces, first + some, number - some
            opened.add(room, first, number)
            left = counts[length] - placed
    return runs


def _cut(definition: str, end_id: int, capacity: int):
    """Ids of every text and an end, cut into pieces; `place` counts a task's earlier pieces of the same length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(definition), np.array([end_id], "<u4").tobytes()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in W.slices(batch, "text"):
                rows, pieces = [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = encoder.encode(text or "") + end
                    first = (len(ids) // 4 - 1) % capacity + 1
                    for piece, stop in enumerate(range(first, len(ids) // 4 + 1, capacity)):
                        start = max(stop - capacity, 0) if piece else 0
                        rows.append(row)
                        pieces.append((piece, start, stop - start, int(seen[stop - start]), ids[4 * start:4 * stop]))
                        seen[stop - start] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*pieces), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows)), *columns],
                                                 ["doc_id", "piece", "start", "length", "place", "ids"])
    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Encode every text, cut what is longer than `capacity` tokens, and write the pieces to the shared folder.

    Needs doc_id and text; other columns are ignored. Each text ends in
    `end_id`; null and empty texts hold it alone. Of a longer document the first
    piece takes what whole pieces leave over. Returns doc_id, piece (from 0),
    start (ids of the document before it), length, ids (little-endian unsigned
    32-bit integers), and part and place, which number the pieces of a length.
    Repeated documents are cut as often as they occur; an empty table gives no
    pieces. A very long text is held by one task, as one row.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, place long, ids binary"
    path = new_folder(docs.sparkSession, "token-pieces")
    (docs.select("doc_id", "text").mapInArrow(_cut(definition, end_id, capacity), schema)
     .withColumn("part", F.spark_partition_id()).write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.schema(f"{schema}, part int").parquet(path)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` (tokens before it there) to pieces written by `token_pieces`.

    Only part, place and length are used, in place of which the result has the
    new columns and length; select few other columns, as the pieces are
    shuffled once. Pieces of equal length are interchangeable: which of them
    lies where follows from the order in which they were written.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(best_fit_runs(totals, capacity), RUN_SCHEMA)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    at = F.col("number") - F.col("first")
    return (pieces.join(before, ["length", "part"]).withColumn("number", F.col("before") + F.col("place"))
            # The runs are bounded by the capacity, so that every task can hold them.
            .join(F.broadcast(runs), (F.col("length") == F.col("run_length")) & (at >= 0) & (at < F.col("pieces")))
            .withColumn("sequence_id", F.col("first_sequence") + F.expr("(number - first) div per_sequence"))
            .withColumn("offset", F.col("filled") + at % F.col("per_sequence") * F.col("length"))
            .drop("part", "place", "before", "number", *runs.columns))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: sequence_id, n_tokens and ids, from packed pieces that still have their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
            .select("sequence_id", "n_tokens", F.expr("aggregate(parts, X'', (a, p) -> a || p.ids)").alias("ids")))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of all `documents` lies in sequences of 2048 tokens."""
    pieces = token_pieces(read_input(spark, data_dir, "documents"), default_tokenizer())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
