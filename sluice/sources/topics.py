"""Topic records as streaming or batch DataFrames.

Records have the columns of Spark's Kafka source: ``topic, partition,
offset, timestamp, timestamp_type, key, value``.  With broker settings the
Kafka source is used; otherwise a folder of Parquet files holding such
records is read as the topic, one file per arrival, which is how topics are
replayed from archives and how the jobs are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = ("topic string, partition int, offset long, timestamp timestamp_ntz, "
                 "timestamp_type int, key binary, value binary")
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", "offset",
                     F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
                     F.col("timestampType").alias("timestamp_type"), "key", "value")


def read_topic_stream(spark: SparkSession, *, topics: list[str] | None = None,
                      bootstrap_servers: str | None = None, archive_path: str | None = None,
                      starting_offsets: str = "earliest",
                      max_files_per_trigger: int | None = 1,
                      kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics`` from the earliest offsets.

    Either ``bootstrap_servers`` (Kafka) or ``archive_path`` (a folder of
    Parquet record files, read ``max_files_per_trigger`` files per
    micro-batch) must be given.
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", ",".join(topics or []))
                  .option("startingOffsets", starting_offsets))
        for k, v in (kafka_options or {}).items():
            reader = reader.option(k, v)
        return _from_kafka(reader.load())
    if not archive_path:
        raise ValueError("give bootstrap_servers or archive_path")
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(archive_path).select(*RECORD_COLUMNS)
    return df.where(F.col("topic").isin(*topics)) if topics else df


def read_topic(spark: SparkSession, *, topics: list[str] | None = None,
               bootstrap_servers: str | None = None, archive_path: str | None = None) -> DataFrame:
    """The whole topic as a batch DataFrame."""
    if bootstrap_servers:
        df = _from_kafka(spark.read.format("kafka")
                         .option("kafka.bootstrap.servers", bootstrap_servers)
                         .option("subscribe", ",".join(topics or []))
                         .option("startingOffsets", "earliest").load())
    else:
        df = spark.read.schema(RECORD_SCHEMA).parquet(archive_path).select(*RECORD_COLUMNS)
    return df.where(F.col("topic").isin(*topics)) if topics else df
