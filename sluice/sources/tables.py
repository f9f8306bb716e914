"""Parquet tables addressed by a root folder and a table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``; filters and projections applied later
    are pushed into the scan by Catalyst."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
