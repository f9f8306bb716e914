"""Files delivered again and again under one name: what each delivery changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.text import drop_gz_suffix
from sluice.sources.tables import read_table


def delivery_changes(drops: DataFrame) -> DataFrame:
    """``file, sweep, previous_sweep, line, change`` for every distinct line
    that a delivery holds more or fewer times than the file's delivery before.

    Takes ``sweep, name, content``.  Every delivery counts its lines for itself
    and against the next one, so one aggregation compares all of them and no
    file's lines are joined.  Lines end at ``\\n``, ``\\r\\n`` or a lone ``\\r``."""
    files = drops.select(drop_gz_suffix("name").alias("file"), "sweep", "content")
    order = Window.partitionBy("file").orderBy("sweep")
    sweeps = files.select("file", "sweep").distinct().select(
        "file", "sweep", F.lag("sweep").over(order).alias("before"), F.lead("sweep").over(order).alias("after"))
    text = F.regexp_replace(F.regexp_replace("content", "\r\n?", "\n"), "\n\\z", "")
    lines = files.where("content <> ''").select("file", "sweep", F.explode(F.split(text, "\n", -1)).alias("line"))
    counts = lines.groupBy("file", "sweep", "line").agg(F.count("*").alias("n")).join(sweeps, ["file", "sweep"])
    now = counts.where("before is not null").select(
        "file", "sweep", F.col("before").alias("previous_sweep"), "line", "n")
    then = counts.where("after is not null").select(
        "file", F.col("after").alias("sweep"), F.col("sweep").alias("previous_sweep"), "line", (-F.col("n")).alias("n"))
    return (now.unionByName(then).groupBy("file", "sweep", "previous_sweep", "line")
            .agg(F.sum("n").alias("change")).where("change <> 0"))


def redelivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines added and removed by every repeated delivery of a dropped file."""
    return delivery_changes(read_table(spark, root, "dropped_files"))
