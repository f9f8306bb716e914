"""Consecutive numbering of rows within groups, in a sort order, without a
per-group window.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sends each group
to one task, which stalls on a group that holds a large share of the rows.
Here the rows are range-partitioned on ``(g, k)`` instead, so a large group
spreads over several ordered partitions.  A per-row id taken right after the
sort, a tiny table of per-(group, partition) counts and a prefix sum over
partitions give each row its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import fresh_dir

# Per-(group, partition) tables up to this many rows are broadcast.
MAX_BROADCAST_CHUNKS = 200_000


def number_within(df: DataFrame, group_col: str, order_cols: list, out_col: str,
                  start: int = 1) -> DataFrame:
    """Add ``out_col`` numbering the rows of each ``group_col`` value from
    ``start`` in ascending ``order_cols`` order (ties in arbitrary order).

    The sorted rows are written once with their ids; the counts and the
    numbers both come from that table, so they always agree."""
    spark, cols = df.sparkSession, df.columns
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group_col), *order_cols]
    path = fresh_dir(spark, "sorted-rows")
    (df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
     .withColumn("_rid", F.monotonically_increasing_id())
     .withColumn("_part", F.shiftright(F.col("_rid"), 33)).write.parquet(path))
    rows = spark.read.parquet(path)
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = (rows.groupBy(F.col(group_col).alias("_group"), F.col("_part"))
              .agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .select("_group", F.col("_part").alias("_at"), "_first", "_base"))
    if chunks.count() <= MAX_BROADCAST_CHUNKS:
        chunks = F.broadcast(chunks)
    number = F.col("_base") + F.col("_rid") - F.col("_first") + F.lit(start)
    return (rows.join(chunks, F.col(group_col).eqNullSafe(F.col("_group"))
                      & (F.col("_part") == F.col("_at")))
            .select(*cols, number.cast("long").alias(out_col)))
