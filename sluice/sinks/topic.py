"""Publishing values to a topic.

With broker settings, values go to Kafka with a null key and, when given, an
explicit partition column.  Otherwise records are appended to a Parquet
topic archive: offsets continue per partition from the archive's current
end and are numbered without gathering a partition's records in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.numbering import number_within
from sluice.sources import fs
from sluice.sources.topics import RECORD_COLUMNS, RECORD_SCHEMA


def publish(values: DataFrame, topic: str, *, partition_col: str | None = None,
            bootstrap_servers: str | None = None, archive_path: str | None = None,
            order_cols: list[str] | None = None) -> None:
    """Publish the ``value`` column (string or binary) of ``values`` with a
    null key.  ``order_cols`` fixes the offset order inside a partition for
    the archive."""
    value = F.col("value").cast("binary")
    part = F.col(partition_col).cast("int") if partition_col else F.lit(0)
    if bootstrap_servers:
        out = values.select(value.alias("value"), F.lit(None).cast("binary").alias("key"),
                            *( [part.alias("partition")] if partition_col else []))
        (out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
        return
    if not archive_path:
        raise ValueError("give bootstrap_servers or archive_path")
    spark = values.sparkSession
    base = _archive_ends(spark, archive_path, topic)
    keyed = values.select(value.alias("value"), part.alias("partition"),
                          *[F.col(c) for c in (order_cols or [])])
    numbered = number_within(keyed, "partition", [F.col(c) for c in (order_cols or ["value"])],
                             "_n", start=0)
    if base is not None:
        numbered = numbered.join(F.broadcast(base), "partition", "left")
    else:
        numbered = numbered.withColumn("_base", F.lit(0).cast("long"))
    out = numbered.select(
        F.lit(topic).alias("topic"), "partition",
        (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_n")).cast("long").alias("offset"),
        F.localtimestamp().cast("timestamp_ntz").alias("timestamp"),
        F.lit(0).alias("timestamp_type"), F.lit(None).cast("binary").alias("key"), "value")
    tmp = f"{archive_path.rstrip('/')}/_incoming-{uuid.uuid4().hex[:12]}"
    out.select(*RECORD_COLUMNS).write.parquet(tmp)
    for e in fs.list_dir(spark, tmp):
        if e.name.endswith(".parquet"):
            fs.rename(spark, e.path, f"{archive_path.rstrip('/')}/{uuid.uuid4().hex[:8]}-{e.name}")
    fs.delete(spark, tmp, True)


def _archive_ends(spark: SparkSession, archive_path: str, topic: str) -> DataFrame | None:
    """Next offset per partition of ``topic`` in the archive (tiny table)."""
    if not fs.exists(spark, archive_path) or not any(
            e.name.endswith(".parquet") for e in fs.list_dir(spark, archive_path)):
        return None
    recs = spark.read.schema(RECORD_SCHEMA).parquet(archive_path)
    return (recs.where(F.col("topic") == topic).groupBy("partition")
            .agg((F.max("offset") + 1).alias("_base")))
