"""Large CSV files of a landing folder, read in byte ranges by many tasks.

Spark splits a text file at line ends, but a line end may lie inside a quoted
field, and whether it does depends on all text before it. So the work takes
three steps:

1. Each task cuts its range into pieces of whole lines and reads every piece
   both ways, as text that begins outside and inside quotes. It notes how many
   records begin there and whether the piece ends inside quotes.
2. A window over these few figures per piece tells where each piece really
   begins, and the number of its first record.
3. Each piece is read once more from there. Records that reach over the end of
   a piece are put together from their parts.

Records equal those of `landing.scan_landing`, which reads a file in one task.
A file may have any size, but one record must fit in a single value (2 GiB).
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.sources.landing import LONE_RETURN, SCAN_SCHEMA, relative_path, text_lines
from pedalflow.storage import Warehouse

#: Files of at least this many bytes are worth reading in ranges.
LARGE_BYTES = 256 << 20

_PIECES = """path string, file_bytes long, block long, piece long, body binary, bytes long,
             begun_outside long, open_outside int, begun_inside long, open_inside int"""
_RECORDS = "label string, record_no long, fields array<string>"
_PARTS = "label string, record_no long, block long, piece long, part string"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _records(lines: Iterable[str]) -> Iterator[tuple[list[str], int, bool]]:
    """Each record, how many lines were read up to its end, and whether the lines ran out before it ended."""
    ran_out = False

    def watched() -> Iterator[str]:
        nonlocal ran_out
        yield from lines
        ran_out = True

    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(watched())
    for record in reader:
        yield record, reader.line_num, ran_out


def _opened(lines: list[str]) -> list[str]:
    """Lines that begin inside quotes, with the opening quote put back."""
    return ['"' + lines[0], *lines[1:]]


def outcomes(lines: list[str]) -> tuple[int, int, int, int]:
    """Records begun in these lines and whether they end inside quotes, if they begin outside and if inside."""
    begun = {}
    total, still_open = 0, False
    for record, at, still_open in _records(lines):
        total += bool(record)
        if not still_open:
            begun[at] = total
    inside, inside_open = -1, False
    for record, at, inside_open in _records(_opened(lines)):
        inside += bool(record)
        if at in begun and not inside_open:
            # Both readings end a record here, so they agree on the rest.
            return total, int(still_open), inside + total - begun[at], int(still_open)
    return total, int(still_open), inside, int(inside_open)


def _lines(body: bytes) -> list[str]:
    return list(text_lines(io.BytesIO(body), starts_file=False))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of whole lines with their outcomes; a piece never spans two ranges."""
    piece = 0
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("path", "file_bytes", "block"))))
        at = 0
        while at < len(keys):
            upto = at + 1
            while upto < len(keys) and keys[upto] == keys[at]:
                upto += 1
            body = b"\n".join(batch.column("value").slice(at, upto - at).to_pylist()) + b"\n"
            row = (*keys[at], piece, body, len(body), *outcomes(_lines(body)))
            names = ["path", "file_bytes", "block", "piece", "body", "bytes",
                     "begun_outside", "open_outside", "begun_inside", "open_inside"]
            types = [pa.string(), *[pa.int64()] * 3, pa.binary(), *[pa.int64()] * 2, pa.int32(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)
            piece += 1
            at = upto


def _placed(pieces: DataFrame) -> DataFrame:
    """Where each piece begins: `inside` quotes (0 or 1), and the records `before` it.

    A piece either fixes how it ends, or passes on how it began, or turns it
    round. So a piece ends as the last fixed one before it did, turned round once
    for each turn since.
    """
    upto = Window.partitionBy("path").orderBy("block", "piece").rowsBetween(Window.unboundedPreceding, 0)
    earlier = upto.rowsBetween(Window.unboundedPreceding, -1)
    order = Window.partitionBy("path").orderBy("block", "piece")
    whole = Window.partitionBy("path")
    fixed = F.when(F.col("open_outside") == F.col("open_inside"), F.struct(F.col("open_outside").alias("open"), "turns"))
    # The text reader drops a leading byte-order mark (3 bytes) and gives a last line without a line feed like any other.
    surplus = F.sum("bytes").over(whole) - F.col("file_bytes")
    return (pieces.drop("body")
            .withColumn("turns", F.sum((F.col("open_outside") > F.col("open_inside")).cast("int")).over(upto))
            .withColumn("fixed", F.last(fixed, ignorenulls=True).over(upto))
            .withColumn("ends", F.pmod(F.coalesce("fixed.open", F.lit(0)) + F.col("turns") - F.coalesce("fixed.turns", F.lit(0)), F.lit(2)))
            .withColumn("inside", F.coalesce(F.lag("ends").over(order), F.lit(0)))
            .withColumn("begun", F.when(F.col("inside") == 1, F.col("begun_inside")).otherwise(F.col("begun_outside")))
            .select("path", "block", "piece", "inside", "ends", "begun",
                    F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("before"),
                    (F.lead("piece").over(order).isNull() & surplus.isin(1, -2)).alias("added_end")))


def _reader(parts: bool):
    """Read placed pieces: their whole records, or the parts of records that reach over an end."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lines = _lines(row["body"][:-1] if row["added_end"] else row["body"])
                out, start = [], 0
                number = row["before"] - row["inside"]
                continued = bool(row["inside"])
                for record, at, ran_out in _records(_opened(lines) if continued and lines else lines):
                    if record:
                        number += 1
                        if (continued or ran_out) == parts:
                            out.append((row["path"], number - 1, row["block"], row["piece"], "".join(lines[start:at])) if parts
                                       else (row["path"], number - 1, _restored(record)))
                    start, continued = at, False
                if out:
                    yield _batch(out, parts)
    return read


def _restored(record: list[str]) -> list[str]:
    return [field.replace(LONE_RETURN, "\r") for field in record]


def _batch(rows: list[tuple], parts: bool) -> pa.RecordBatch:
    names, types = ((["label", "record_no", "block", "piece", "part"], [pa.string(), *[pa.int64()] * 3, pa.string()]) if parts
                    else (["label", "record_no", "fields"], [pa.string(), pa.int64(), pa.list_(pa.string())]))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read records that were put together from their parts."""
    for batch in batches:
        rows = [(r["label"], r["record_no"], _restored(record)) for r in batch.to_pylist()
                for record, _, _ in _records(io.StringIO(r["text"], newline="\n"))]
        if rows:
            yield _batch(rows, parts=False)


def _read(pieces: DataFrame) -> DataFrame:
    """All records of placed pieces; the header has record_no 0."""
    whole = pieces.mapInArrow(_reader(parts=False), _RECORDS)
    broken = (pieces.where("inside = 1 or ends = 1").mapInArrow(_reader(parts=True), _PARTS)
              .groupBy("label", "record_no").agg(F.sort_array(F.collect_list(F.struct("block", "piece", "part"))).alias("parts"))
              .select("label", "record_no", F.array_join("parts.part", "").alias("text")))
    return whole.unionByName(broken.mapInArrow(_joined, _RECORDS))


def scan_large_csv(wh: Warehouse, folder: str, least_bytes: int = LARGE_BYTES, done: DataFrame | None = None) -> DataFrame | None:
    """Records and summaries of the CSV files of at least `least_bytes`, as `landing.scan_landing` gives them.

    Files whose relative path is among the labels in `done` are left out. The
    pieces are written once as a private table of `wh`. Returns None if the
    folder has no such file.
    """
    spark: SparkSession = wh.spark
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(folder)
             .where(F.col("length") >= least_bytes).select(relative_path(F.col("path"), folder).alias("label"), "path")
             .where(~F.exists(F.split("label", "/"), lambda s: s.startswith("."))))
    if done is not None:
        files = files.join(done, "label", "left_anti")
    # One path for each new file of this size; characters of file patterns stand for themselves.
    paths = [r[0] for r in files.select(F.regexp_replace("path", r"([\[\]{}*?\\])", r"\\$1")).collect()]
    if not paths:
        return None
    return scan_pieces(wh, wh.write_scratch("_pieces", cut_files(spark, folder, paths)))


def cut_files(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """Pieces of whole lines of the given files of a folder; each task reads the ranges Spark gives it."""
    # This column is a URL, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(paths, lineSep="\n").select(
        relative_path(path, folder).alias("path"), F.col("_metadata.file_size").alias("file_bytes"),
        F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(_cut, _PIECES)


def scan_pieces(wh: Warehouse, path: str) -> DataFrame:
    """Records and summaries of files from their written pieces."""
    spark = wh.spark
    pieces = spark.read.parquet(path)
    places = spark.read.parquet(wh.write_scratch("_places", _placed(pieces)))
    placed = pieces.select("path", "block", "piece", "body").join(places, ["path", "block", "piece"])
    records = _read(placed).where("record_no > 0").withColumn("kind", F.lit("record"))
    headers = _read(placed.where("before - inside < 1")).where("record_no = 0").select("label", F.col("fields").alias("header"))
    counts = places.groupBy(F.col("path").alias("label")).agg(F.greatest(F.sum("begun") - 1, F.lit(0)).alias("records"))
    sources = counts.join(headers, "label", "left").withColumns({
        "kind": F.lit("source"), "status": F.when(F.col("records") > 0, "read").otherwise("empty")})
    found = records.unionByName(sources, allowMissingColumns=True)
    return found.select(*((F.col(f.name) if f.name in found.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCAN_SCHEMA))
