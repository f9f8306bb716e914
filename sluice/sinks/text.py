"""Text directory output that refuses to replace an existing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import render_pair


def write_text(df: DataFrame, path: str, col: str = "value") -> None:
    """Write one line per row as a new directory of text parts; fails when
    ``path`` exists, leaving it as it was."""
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)


def write_pairs(counts: DataFrame, path: str, key: str = "word", value: str = "count") -> None:
    """Write ``(key,value)`` lines."""
    write_text(counts.select(render_pair(key, value).alias("value")), path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written text directory (split at ``\\n`` only)."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def read_pairs(spark: SparkSession, path: str, key: str = "word", value: str = "count") -> DataFrame:
    """Parse ``(key,value)`` lines back; the key may itself hold commas."""
    pat = r"^\((.*),(-?[0-9]+)\)$"
    lines = read_text_lines(spark, path)
    return lines.select(F.regexp_extract("line", pat, 1).alias(key),
                        F.regexp_extract("line", pat, 2).cast("long").alias(value))
