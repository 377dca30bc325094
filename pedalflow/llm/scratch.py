"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pedalflow.storage import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, in the session's checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table once and read it back, so that later steps neither repeat its work nor lose it.

    The file sizes also tell Spark whether the table is small enough to
    broadcast. The files stay until the shared folder is cleared.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
