"""The most frequent tokens of every hour of a topic.

A record counts in the hour of its own timestamp, however late it arrives.  Each
micro-batch stores its counts under its id and ranks anew only the hours that it
touched, over all counts stored so far.  So nothing depends on the order or the
grouping in which records arrive, and a replayed batch replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.notices import payload_text
from sluice.functions.text import COLON, split_tokens
from sluice.streaming.runner import for_each_batch, read_batches, write_batch

COUNTS = "hour timestamp_ntz, value string, count long, batch_id long"
TOP = "hour timestamp_ntz, rank int, value string, count long, batch_id long"


def hour_of(timestamp: str) -> Column:
    """The start of the clock hour; no time zone comes into it."""
    return F.expr(f"{timestamp} - make_interval(0, 0, 0, 0, 0, extract(MINUTE FROM {timestamp}), "
                  f"extract(SECOND FROM {timestamp}))").cast("timestamp_ntz")


def hourly_counts(records: DataFrame) -> DataFrame:
    """``hour, value, count`` of the colon-separated tokens of topic records."""
    texts = records.select(hour_of("timestamp").alias("hour"), payload_text("value").alias("text"))
    tokens = texts.select("hour", F.explode(split_tokens("text", COLON)).alias("value"))
    return tokens.groupBy("hour", "value").agg(F.count(F.lit(1)).alias("count"))


def top_tokens(counts: DataFrame, top: int) -> DataFrame:
    """``hour, rank, value, count``: the largest sums of each hour, ties in the order of
    the token's bytes."""
    order = Window.partitionBy("hour").orderBy(F.desc("count"), "value")
    return (counts.groupBy("hour", "value").agg(F.sum("count").alias("count"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("hour", "rank", "value", "count"))


def trending_tokens(records: DataFrame, out_dir: str, checkpoint: str, top: int = 10,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep the ``top`` tokens of every hour up to date; ``latest_trends`` reads them."""
    root = out_dir.rstrip("/")

    def emit(df: DataFrame, batch_id: int) -> None:
        write_batch(hourly_counts(df), f"{root}/counts", batch_id)
        stored = read_batches(df.sparkSession, f"{root}/counts", COUNTS).where(F.col("batch_id") <= batch_id)
        hours = stored.where(F.col("batch_id") == batch_id).select("hour").distinct()
        write_batch(top_tokens(stored.join(hours, "hour", "left_semi"), top), f"{root}/top", batch_id)
    return for_each_batch(records, emit, checkpoint, trigger)


def latest_trends(spark: SparkSession, out_dir: str) -> DataFrame:
    """``hour, rank, value, count`` as the last batch that touched each hour left them."""
    ranked = read_batches(spark, f"{out_dir.rstrip('/')}/top", TOP)
    last = ranked.groupBy("hour").agg(F.max("batch_id").alias("batch_id"))
    return ranked.join(last, ["hour", "batch_id"]).select("hour", "rank", "value", "count")
