"""Reading the input tables and publishing output tables atomically.

Output tables live under a *warehouse* folder. Each write goes to a fresh
folder that no reader knows about; a small commit record written last makes
it visible. A table is either a snapshot (a new version replaces the old
one) or a series of appended batches; a batch can also replace earlier rows
by their keys. Several tables named in one commit record change together or not at all, a job that stops half way leaves only
invisible folders behind, and a job never overwrites a folder it reads.

Paths are plain strings, so the warehouse can sit on any file system Spark
can write to; commit records are tiny JSON files written through Spark.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
])


def input_path(data_dir: str, name: str) -> str:
    """Where a given Parquet table lies: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the given Parquet tables."""
    return spark.read.parquet(input_path(data_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names (``spark.checkpoint.dir``).

    On a cluster it must point at storage every executor can reach; a job
    there fails rather than write to a machine-local folder. Only a local
    session without the setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and tables")
            d = tempfile.mkdtemp(prefix="pedalflow-checkpoints-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d


def read_written(spark: SparkSession, schema: T.StructType | str, *paths: str) -> DataFrame:
    """Parquet folders that a job has written; empty when they are missing or hold no file.

    A partitioned write without rows leaves no file to take a schema from.
    Any other failure to read is raised.
    """
    try:
        return spark.read.parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def fresh_warehouse(spark: SparkSession, job: str) -> "Warehouse":
    """A new, empty warehouse for one run of a job, under the checkpoint folder."""
    root = f"{checkpoint_root(spark).rstrip('/')}/warehouse/{job}-{uuid.uuid4().hex[:12]}"
    return Warehouse(spark, root)


@dataclass
class Warehouse:
    """A folder of tables published through commit records."""

    spark: SparkSession
    root: str

    def new_path(self, table: str) -> str:
        """A fresh folder for a new version or batch of ``table``."""
        return f"{self.root}/{table}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def publish(self, *entries: tuple[str, str, str]) -> None:
        """Make written data visible together: entries of (table, kind, path).

        ``kind`` is ``snapshot`` (all snapshot paths of one commit replace the
        table's content), ``batch`` (the path is a batch id appended to the
        table's partitioned folder), ``removal`` (the path names the keys of
        earlier rows that are gone) or ``create`` (the table exists, empty;
        the path holds its schema as JSON). A snapshot's path may also be an
        existing Parquet folder outside the warehouse, which is only read.
        """
        if not entries:
            return
        seq = time.time_ns()
        rows = [(seq, t, kind, path) for t, kind, path in entries]
        (self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/_commits/{seq:020d}-{uuid.uuid4().hex[:8]}"))
        self._cache = None

    def _commits(self) -> list[tuple]:
        # One writer per warehouse is assumed, so the log read once stays
        # valid until this object publishes again.
        if getattr(self, "_cache", None) is not None:
            return self._cache
        try:
            df = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            self._cache = []
            return self._cache
        # Commit records are a handful of rows per run, so this stays small.
        self._cache = [tuple(r) for r in df.orderBy("seq").collect()]
        return self._cache

    def layout(self, table: str) -> tuple[list[str], list[str], list[str]]:
        """(snapshot folders, appended batch ids, folders of removed keys) that make up ``table`` now."""
        parts: dict[str, list[str]] = {"snapshot": [], "batch": [], "removal": []}
        last_seq = None
        for seq, t, kind, path in self._commits():
            if t != table or kind == "create":
                continue
            if kind == "snapshot" and seq != last_seq:
                parts = {k: [] for k in parts}
                last_seq = seq
            parts[kind].append(path)
        return parts["snapshot"], parts["batch"], parts["removal"]

    def changed(self, table: str) -> int:
        """When ``table`` last changed, as the number of its latest commit; 0 if it never held anything."""
        return max((seq for seq, t, kind, _ in self._commits() if t == table and kind != "create"), default=0)

    def exists(self, table: str) -> bool:
        return any(t == table for _, t, _, _ in self._commits())

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The current content of ``table`` with ``schema``; empty when it has none."""
        snaps, batches, removals = self.layout(table)
        cols = [F.col(f.name).cast(f.dataType) for f in schema.fields]
        parts = []
        if snaps:
            parts.append(read_written(self.spark, schema, *snaps).select(*cols, F.lit("").alias("load_batch")))
        if batches:
            with_batch = T.StructType([*schema.fields, T.StructField("load_batch", T.StringType())])
            appended = read_written(self.spark, with_batch, f"{self.root}/{table}/appended")
            parts.append(appended.where(F.col("load_batch").isin(*batches)).select(*cols, "load_batch"))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if removals:
            gone = self.spark.read.parquet(*removals)
            same = out["load_batch"] < gone["removed_before"]
            for key in gone.columns:
                if key != "removed_before":
                    same = same & (out[key] == gone[key])
            out = out.join(gone, same, "left_anti")
        return out.select(*schema.names)

    def creations(self, tables: dict[str, T.StructType]) -> list[tuple[str, str, str]]:
        """Commit entries creating each absent table, empty, with its schema recorded."""
        return [(t, "create", schema.json()) for t, schema in tables.items() if not self.exists(t)]

    def ensure(self, tables: dict[str, T.StructType]) -> None:
        """Create each absent table in one commit record."""
        self.publish(*self.creations(tables))

    def write_snapshot(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a new version of ``table`` into a fresh folder; publish it separately."""
        path = self.new_path(table)
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def write_scratch(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a private intermediate table that no reader sees; drop it with ``drop_scratch``."""
        path = self.write_snapshot(name, df, partition_by)
        self._scratch = [*getattr(self, "_scratch", []), path]
        return path

    def drop_scratch(self) -> None:
        """Delete the intermediate tables that this object wrote, once nothing reads them any more."""
        for path in getattr(self, "_scratch", []):
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._scratch = []

    def write_batch(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Append ``df`` as a new batch of ``table``, invisible until published; returns its id.

        Batches share one folder partitioned by ``load_batch`` and then by
        ``partition_by``, so readers prune unpublished batches by partition.
        """
        batch = f"b{time.time_ns():020d}{uuid.uuid4().hex[:6]}"
        (df.withColumn("load_batch", F.lit(batch)).write.mode("append")
         .partitionBy("load_batch", *(partition_by or [])).parquet(f"{self.root}/{table}/appended"))
        return batch


    def write_replacement(self, table: str, df: DataFrame, keys: DataFrame,
                          partition_by: list[str] | None = None) -> list[tuple[str, str, str]]:
        """Write rows that replace all earlier ones with the given ``keys`` (distinct rows of key columns).

        Nothing else is rewritten: readers leave out earlier rows whose key is
        listed. Publish the returned entries together.
        """
        batch = self.write_batch(table, df, partition_by)
        gone = self.write_snapshot(f"{table}_removed", keys.withColumn("removed_before", F.lit(batch)))
        return [(table, "batch", batch), (table, "removal", gone)]


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer partitions than cores.

    Parquet files split only at row-group boundaries, so a small table can
    arrive as one partition and leave CPU-heavy per-row work (parsing,
    typing) to a single task. Large inputs already have more splits than
    cores and are returned unchanged, without a shuffle. The partition count
    comes from file metadata; no data is read.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
