"""Columns of vectors as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries at or beyond this size count as not finite, so that scaled entries and sums of products stay whole 64-bit numbers.
LARGEST = 2.0**16

#: Entries of a matrix that are worked on at a time.
MOST_ENTRIES = 1 << 21


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector can be computed with.

    Null and empty vectors and those with a null, infinite, undefined or huge
    entry are left out. So are vectors of another length than most rows have
    (on a tie, the longest), since they have no place in the same space.
    """
    fine = lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))
    finite = rows.where(F.coalesce(F.size(vector), F.lit(0)) > 0).where(F.forall(vector, fine))
    lengths = finite.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size(vector) == (lengths["length"] if lengths else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def parts(batches: Iterator[pa.RecordBatch], vector: str) -> Iterator[pa.RecordBatch]:
    """Batches cut so that no matrix gets large; empty ones are left out."""
    for batch in batches:
        if batch.num_rows:
            most = max(1, MOST_ENTRIES * batch.num_rows // max(1, len(batch.column(vector).flatten())))
            for at in range(0, batch.num_rows, most):
                yield batch.slice(at, most)
