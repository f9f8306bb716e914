"""Set algebra on bags of values.

Nulls compare equal to each other, as in SQL set operations.  ``subtract``
keeps the left side's duplicates, which neither EXCEPT nor EXCEPT ALL does,
so it is a null-safe anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def squares_cubes(df: DataFrame, col: str = "x") -> DataFrame:
    """Add exact 64-bit ``square`` and ``cube`` of ``col``."""
    x = F.col(col).cast("long")
    return df.withColumn("square", x * x).withColumn("cube", x * x * x)


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.union(right).distinct()


def intersect(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.intersect(right)


def subtract(left: DataFrame, right: DataFrame, col: str = "x") -> DataFrame:
    """Rows of ``left`` whose value does not occur in ``right``, repeats
    kept.  The right side is reduced to its distinct values first."""
    r = right.select(F.col(col).alias("_r")).distinct()
    return left.join(r, left[col].eqNullSafe(r["_r"]), "left_anti")
