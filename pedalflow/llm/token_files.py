"""Token ids of a corpus in ORC files.

Documents are written in ascending order of their id, so that each file and
each stripe covers a range of ids. ORC stores the ids run-length encoded, with
row indexes and Bloom filters on doc_id: a reader takes stripes in parallel and
skips those that cannot hold the documents it wants.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.llm import words as W
from pedalflow.llm.scratch import new_folder, saved
from pedalflow.storage import read_input

TOKEN_SCHEMA = "doc_id long, shard int, ids array<int>"

#: Pieces of text whose ids a Python worker remembers at most; beyond that it starts afresh.
REMEMBERED = 800_000

#: ASCII marks that make one unit of the vocabulary when several follow each other; the apostrophe can begin a unit.
_MARKS = "".join(c for c in string.punctuation if c != "'")

#: White space that belongs together, so that a text must not be cut at each space and line end.
_LONG_SPACE = re.compile(r"\s\s")
_BEFORE_WORD = re.compile(r"(?= \S)")

_encoders: dict[int, Encoder] = {}


def _byte_letters() -> dict[int, str]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + n) for n, b in enumerate(others)}


class _Pieces(dict):
    """Ids of pieces of text, as little-endian bytes, encoded when first asked for."""

    def __init__(self, tokenizer, before: str):
        super().__init__()
        self.tokenizer, self.before, self.units = tokenizer, before, tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.lead = self.letters[0x20] if before else ""

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = found = self._encoded(piece)
        return found

    def _encoded(self, piece: str) -> bytes:
        word = piece.rstrip(_MARKS)
        if not word.isalpha():
            return array("I", self.tokenizer.encode(self.before + piece, add_special_tokens=False).ids).tobytes()
        if len(word) < len(piece):
            # A run of letters is one unit and the marks after it another, so the word's own entry serves here too.
            return self[word] + self._units(piece[len(word):])
        # The model alone gives a single unit the same ids sooner.
        return self._units(self.lead + (word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)))

    def _units(self, spelled: str) -> bytes:
        return array("I", [t.id for t in self.units(spelled)]).tobytes()


class Encoder:
    """Encodes texts with a byte-level vocabulary, piece by piece.

    Such a vocabulary never joins a word to what stands before its space, nor a
    single line end to its neighbours, so a text may be cut at either.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self.first, self.inner = _Pieces(tokenizer, ""), _Pieces(tokenizer, " ")

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if _LONG_SPACE.search(text):
            return b"".join([self.first[p] for p in _BEFORE_WORD.split(text) if p])
        return self.first["\n"].join(map(self._line, text.split("\n")))

    def _line(self, line: str) -> bytes:
        first, *others = line.split(" ")
        return (self.first[first] if first else b"") + b"".join(map(self.inner.__getitem__, others))


def text_encoder(definition: str) -> Encoder:
    """The encoder of a vocabulary, kept by the Python worker for its next tasks."""
    return _encoders.get(hash(definition)) or _encoders.setdefault(hash(definition), Encoder(definition))


def _encoded(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in W.slices(batch, "text"):
                rows = [encoder.encode(text or "") + end for text in part.column("text").to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(rows), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), ids], ["doc_id", "ids"])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every text and write doc_id, shard (the number of the file) and ids to ORC files under `path`.

    Needs doc_id (whole numbers) and text; other columns are ignored. Null and
    empty texts hold the end id alone. Repeated documents are written as often
    as they occur. An empty table writes files without rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(_encoded(definition, end_id), "doc_id long, ids array<int>")
     .select("doc_id", F.spark_partition_id().alias("shard"), "ids")
     .write.option("compression", "zstd").option("orc.bloom.filter.columns", "doc_id")
     .option("orc.create.index", "true").option("orc.row.index.stride", "1000").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files; filters on doc_id skip files, stripes and row groups."""
    return spark.read.schema(TOKEN_SCHEMA).orc(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("shard"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "shard", "n_tokens", "ids_crc32"])


def token_file_contents(tokens: DataFrame) -> DataFrame:
    """Where each document begins in the sequence of all ids, how many it has, and their checksum.

    Totals of whole files give each file's start, so that only the documents
    of one file are summed in one task.
    """
    rows = saved(tokens.mapInArrow(_digests, "doc_id long, shard int, n_tokens long, ids_crc32 long"), "token-digests")
    in_file = Window.partitionBy("shard").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
             .select(F.col("shard").alias("of_shard"), F.coalesce(
                 F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    return (rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
            .join(files, F.col("shard") == F.col("of_shard"))
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def tokenized(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write token files of `docs` in the shared folder and return their contents, read back from them."""
    path = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_file)
    return token_file_contents(read_token_files(docs.sparkSession, path))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all `documents`."""
    return tokenized(read_input(spark, data_dir, "documents"), default_tokenizer())
