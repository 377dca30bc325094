"""Applying column rules in stages.

A rule such as "parse this text as a number, then check its range" refers
to the parsed value several times. Written as one nested expression, every
reference repeats the regular expressions underneath it. Adding each
intermediate result as its own column lets Catalyst keep it as one
projection that later stages read, so each regex runs once per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def with_stages(df: DataFrame, *stages: dict[str, Column]) -> DataFrame:
    """Add the columns of each stage in turn; later stages may read earlier ones."""
    for stage in stages:
        if stage:
            df = df.withColumns(stage)
    return df
