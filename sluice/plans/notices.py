"""Table-level queries over the notification topics, the staging listing,
producer runs and the word feed.

Functions take a session and the folder holding the tables.  ``*_SQL``
constants state results in DuckDB SQL where the logic is plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.notices import encode, payload_text
from sluice.functions.text import normalize_path
from sluice.operators import notices as O
from sluice.plans.ingest import copy_notified
from sluice.session import fresh_dir
from sluice.sinks.topic import publish
from sluice.sources.tables import read_table
from sluice.sources.topics import read_topic

ROUTE_PARTITIONS = 6


def _records(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, root, "notice_records")
    return df.where(F.col("topic") == topic) if topic else df


def accepted(spark: SparkSession, root: str, legacy: bool = False) -> DataFrame:
    """Notices of the ingest or the legacy topic that decode."""
    topic = O.LEGACY_TOPIC if legacy else O.NOTICE_TOPIC
    return O.decode_notifications(_records(spark, root, topic), legacy=legacy)


def write_rejects(spark: SparkSession, root: str, legacy: bool = False,
                  rejects_dir: str | None = None) -> DataFrame:
    """Write the records of a topic that its decoder rejects, with their raw
    payload, to a table of their own; returns that table."""
    topic = O.LEGACY_TOPIC if legacy else O.NOTICE_TOPIC
    found = O.rejected_notifications(_records(spark, root, topic), legacy=legacy)
    folder = rejects_dir or fresh_dir(spark, "rejects")
    found.write.mode("overwrite").parquet(folder)
    return spark.read.schema(found.schema).parquet(folder)


def decoded(spark: SparkSession, root: str) -> DataFrame:
    """Five-field notices of the ingest topic; rejects go to their own table."""
    write_rejects(spark, root)
    return accepted(spark, root)


def decoded_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Four-field notices of the legacy topic; rejects go to their own table."""
    write_rejects(spark, root, legacy=True)
    return accepted(spark, root, legacy=True)


def payload_text_query(spark: SparkSession, root: str) -> DataFrame:
    """Each record's value as text."""
    return _records(spark, root).select(*O.RECORD_KEY, payload_text("value").alias("payload"))


PAYLOAD_TEXT_SQL = """
SELECT topic, "partition", "offset", decode(value) AS payload FROM notice_records
"""


def rejected(spark: SparkSession, root: str) -> DataFrame:
    """The reject tables of both topics."""
    return write_rejects(spark, root).unionByName(write_rejects(spark, root, legacy=True))


def encoded(spark: SparkSession, root: str) -> DataFrame:
    """Decoded notices encoded back to JSON with explicit nulls."""
    return O.encode_notifications(accepted(spark, root))


def rendered(spark: SparkSession, root: str) -> DataFrame:
    """Colon-separated text of decoded current and legacy notices."""
    return (O.render_notifications(accepted(spark, root))
            .unionByName(O.render_notifications(accepted(spark, root, legacy=True), legacy=True)))


def skip_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Decoded notices not flagged skipProcessing."""
    return O.skip_filter(accepted(spark, root))


def destinations(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded notice's destination."""
    return O.destinations(accepted(spark, root))


def all_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Current and widened legacy notices in one five-field table."""
    return accepted(spark, root).unionByName(O.widen_legacy(accepted(spark, root, legacy=True)))


def duplicate_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Payloads delivered more than once on the same topic."""
    return O.duplicate_payloads(_records(spark, root))


DUPLICATE_NOTIFICATIONS_SQL = """
SELECT topic, decode(value) AS payload, count(*) AS deliveries, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM notice_records WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2
"""


def task_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Task ids shared by notices for different files."""
    return O.task_id_collisions(accepted(spark, root))


def normalize_paths(spark: SparkSession, root: str) -> DataFrame:
    """Listed paths with the local file scheme stripped."""
    return read_table(spark, root, "staged_files").select(
        "path", normalize_path("path").alias("normalized"))


NORMALIZE_PATHS_SQL = """
SELECT path, CASE WHEN starts_with(path, 'file:///') THEN substr(path, 8)
                  WHEN starts_with(path, 'file:') THEN substr(path, 6) ELSE path END AS normalized
FROM staged_files
"""


def staging_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts, bytes and latest change of the staging listing."""
    f = read_table(spark, root, "staged_files")
    is_file = ~F.col("is_dir")
    return f.agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(is_file, 1)).alias("files"),
        F.count(F.when(F.col("is_dir"), 1)).alias("directories"),
        F.count(F.when(is_file & (F.col("length") == 0), 1)).alias("empty_files"),
        F.count(F.when(is_file & F.lower("path").endswith(".gz"), 1)).alias("gz_files"),
        F.coalesce(F.sum(F.when(is_file, F.col("length"))), F.lit(0)).cast("long").alias("total_bytes"),
        F.max("modified").cast("timestamp_ntz").alias("latest_modified"))


STAGING_SUMMARY_SQL = """
SELECT count(*) AS entries, count(*) FILTER (WHERE NOT is_dir) AS files,
       count(*) FILTER (WHERE is_dir) AS directories,
       count(*) FILTER (WHERE NOT is_dir AND length = 0) AS empty_files,
       count(*) FILTER (WHERE NOT is_dir AND lower(path) LIKE '%.gz') AS gz_files,
       coalesce(sum(length) FILTER (WHERE NOT is_dir), 0) AS total_bytes,
       max(modified) AS latest_modified
FROM staged_files
"""


def validate_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Codes for each distinct notified source path against the listing."""
    names = (accepted(spark, root).where(F.col("fileName").isNotNull())
             .select(F.col("fileName").alias("file_name")).distinct())
    return O.manifest_codes(names, read_table(spark, root, "staged_files"))


def build_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Notifications expanded from the producer runs' file lists."""
    return O.build_notifications(read_table(spark, root, "producer_runs"))


BUILD_NOTIFICATIONS_SQL = """
WITH r AS (
  SELECT run_id, input_root, stage_root, replace(file_list, ' ', '') AS fl FROM producer_runs),
t AS (
  SELECT run_id, input_root, stage_root,
         CASE WHEN fl = '' THEN [''] WHEN rtrim(fl, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(fl, ','), ',') END AS items FROM r)
SELECT run_id, (i - 1)::INTEGER AS item_no, input_root || '/' || items[i] AS file_name,
       stage_root || '/' || items[i] AS hdfs_location, true AS skip_header, false AS skip_processing
FROM t, range(1, len(items) + 1) g(i)
"""


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return (read_table(spark, root, "token_records")
            .withColumn("value_text", payload_text("value"))
            .where(F.col("value_text").isNotNull()))


def route_partitions(spark: SparkSession, root: str, partitions: int = ROUTE_PARTITIONS) -> DataFrame:
    """Outgoing partition of each word-feed record."""
    pins = read_table(spark, root, "route_pins")
    pinned = pins.count()
    return O.route(_feed(spark, root), pins, pinned, partitions).select(*O.RECORD_KEY, "route")


def partition_load(spark: SparkSession, root: str, partitions: int = ROUTE_PARTITIONS) -> DataFrame:
    """Records per outgoing partition."""
    return route_partitions(spark, root, partitions).groupBy("route").agg(
        F.count(F.lit(1)).alias("records"))


def topic_sink(spark: SparkSession, root: str, archive_path: str | None = None,
               partitions: int = ROUTE_PARTITIONS) -> DataFrame:
    """Publish the word-feed values, unkeyed, to a new topic on their routed
    partitions; return ``value, partition`` read back from the topic."""
    target = archive_path or fresh_dir(spark, "routed-topic")
    pins = read_table(spark, root, "route_pins")
    routed = O.route(_feed(spark, root), pins, pins.count(), partitions)
    publish(routed.select(F.col("value_text").alias("value"), "route",
                          F.col("partition").alias("source_partition"),
                          F.col("offset").alias("source_offset")),
            "word-feed-routed", partition_col="route", archive_path=target,
            order_cols=["source_partition", "source_offset"])
    return read_topic(spark, archive_path=target, topics=["word-feed-routed"]).select(
        F.col("value").cast("string").alias("value"), "partition")


def publish_notifications(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """Producer job: notifications of every run's file list, encoded as
    JSON with a task id derived from the run and item, published unkeyed to
    the notification topic; returns the published values read back."""
    target = archive_path or fresh_dir(spark, "notice-topic")
    notes = O.build_notifications(read_table(spark, root, "producer_runs")).select(
        "run_id", "item_no",
        F.xxhash64("run_id", "item_no").cast("string").alias("taskId"),
        F.col("file_name").alias("fileName"), F.col("skip_header").alias("skipHeader"),
        F.col("hdfs_location").alias("hdfsLocation"),
        F.col("skip_processing").alias("skipProcessing"))
    publish(notes.select(encode().alias("value"), "run_id", "item_no"), O.NOTICE_TOPIC,
            archive_path=target, order_cols=["run_id", "item_no"])
    return read_topic(spark, archive_path=target, topics=[O.NOTICE_TOPIC]).select(
        F.col("value").cast("string").alias("value"))


def copy_files(spark: SparkSession, root: str, mirror_root: str, out_dir: str | None = None) -> DataFrame:
    """Copy each notified (source, destination) pair once under a mirrored
    file tree and report ``file_name, destination, code``."""
    return copy_notified(spark, accepted(spark, root), out_dir or fresh_dir(spark, "copy-codes"),
                         mirror_root)


def topic_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition of both topic tables: records, distinct offsets,
    first and last offset, offsets missing inside that range, records with
    a null value, and the broker time span."""
    recs = _records(spark, root).unionByName(read_table(spark, root, "token_records"))
    agg = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("offset").alias("offsets"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    return agg.select("topic", "partition", "records", "offsets", "first_offset", "last_offset",
                      (F.col("last_offset") - F.col("first_offset") + 1 - F.col("offsets"))
                      .alias("missing_offsets"), "null_values", "first_time", "last_time")


TOPIC_PARTITION_SUMMARY_SQL = """
WITH r AS (SELECT * FROM notice_records UNION ALL SELECT * FROM token_records)
SELECT topic, "partition", count(*) AS records, count(DISTINCT "offset") AS offsets,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM r GROUP BY topic, "partition"
"""


def late_notices(spark: SparkSession, root: str) -> DataFrame:
    """Notification records that reached the broker later than a record at a
    smaller offset of the same topic partition, with how far behind they
    are; a consumer that orders by broker time would see them out of
    order."""
    return O.late_records(_records(spark, root))


LATE_NOTICES_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM notice_records)
SELECT topic, "partition", "offset", "timestamp", prior_max,
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM r WHERE "timestamp" < prior_max
"""
