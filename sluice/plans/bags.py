"""Table-level set algebra over the two integer bags of ``int_values``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import bags as B
from sluice.sources.tables import read_table


def _bag(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, "int_values").where(F.col("bag") == name).select("x")


def squares_cubes(spark: SparkSession, root: str) -> DataFrame:
    """Each integer with its exact square and cube."""
    return B.squares_cubes(read_table(spark, root, "int_values").select("bag", "x"))


SQUARES_CUBES_SQL = """
SELECT bag, x, x::BIGINT * x AS square, x::BIGINT * x * x AS cube FROM int_values
"""


def union_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of either bag."""
    return B.union_distinct(_bag(spark, root, "left"), _bag(spark, root, "right"))


UNION_DISTINCT_SQL = """
SELECT x FROM int_values WHERE bag = 'left' UNION SELECT x FROM int_values WHERE bag = 'right'
"""


def intersect(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values found in both bags."""
    return B.intersect(_bag(spark, root, "left"), _bag(spark, root, "right"))


INTERSECT_SQL = """
SELECT x FROM int_values WHERE bag = 'left' INTERSECT SELECT x FROM int_values WHERE bag = 'right'
"""


def subtract(spark: SparkSession, root: str) -> DataFrame:
    """Left rows whose value is not in the right bag, repeats kept."""
    return B.subtract(_bag(spark, root, "left"), _bag(spark, root, "right"))


SUBTRACT_SQL = """
SELECT l.x FROM int_values l WHERE l.bag = 'left' AND NOT EXISTS (
  SELECT 1 FROM int_values r WHERE r.bag = 'right' AND r.x IS NOT DISTINCT FROM l.x)
"""


def set_algebra_report(spark: SparkSession, root: str) -> DataFrame:
    """Squares, cubes, their union, intersection and difference as
    ``op, v`` rows."""
    sc = B.squares_cubes(read_table(spark, root, "int_values").where(F.col("x").isNotNull())
                         .select("x"))
    s = sc.select(F.col("square").alias("v"))
    c = sc.select(F.col("cube").alias("v"))
    parts = [
        s.select(F.lit("square").alias("op"), "v"),
        c.select(F.lit("cube").alias("op"), "v"),
        B.union_distinct(s, c).select(F.lit("union").alias("op"), "v"),
        B.intersect(s, c).select(F.lit("intersection").alias("op"), "v"),
        B.subtract(s, c, "v").select(F.lit("difference").alias("op"), "v"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SET_ALGEBRA_REPORT_SQL = """
WITH sc AS (SELECT x::BIGINT * x AS s, x::BIGINT * x * x AS c FROM int_values WHERE x IS NOT NULL)
SELECT 'square' AS op, s AS v FROM sc
UNION ALL SELECT 'cube', c FROM sc
UNION ALL SELECT 'union', v FROM (SELECT s AS v FROM sc UNION SELECT c FROM sc)
UNION ALL SELECT 'intersection', v FROM (SELECT s AS v FROM sc INTERSECT SELECT c FROM sc)
UNION ALL SELECT 'difference', s FROM sc WHERE s NOT IN (SELECT c FROM sc)
"""
