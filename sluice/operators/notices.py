"""Notification records: decode, quarantine, encode, render and analyse.

Topic records have ``topic, partition, offset, timestamp, timestamp_type,
key, value``.  Decoding splits them into accepted rows and rejects in one
pass over the payload; rejects keep their raw payload for a quarantine
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import notices as N
from sluice.functions.text import java_string_hash, normalize_path, split_tokens

RECORD_KEY = ["topic", "partition", "offset"]
NOTICE_TOPIC = "ingest-notices"
LEGACY_TOPIC = "legacy-notices"
# Pin tables up to this many rows are shipped whole to every task.
MAX_BROADCAST_PINS = 100_000


def with_payload(records: DataFrame) -> DataFrame:
    return records.withColumn("payload", N.payload_text("value"))


def _decoded(records: DataFrame, legacy: bool) -> DataFrame:
    return with_payload(records).withColumn("_d", N.decode(F.col("payload"), legacy))


def decode_notifications(records: DataFrame, *, legacy: bool = False,
                         strict: bool = False) -> DataFrame:
    """Accepted records with the decoded fields.  With ``strict`` the first
    rejected record fails the job instead of being set aside."""
    fields = N.LEGACY_FIELDS if legacy else N.NOTICE_FIELDS
    d = _decoded(records, legacy)
    if strict:
        d = d.withColumn("_d", F.when(F.col("_d.ok"), F.col("_d")).otherwise(
            F.raise_error(F.concat(F.lit("undecodable notification at "),
                                   F.col("topic"), F.lit("/"), F.col("partition").cast("string"),
                                   F.lit("/"), F.col("offset").cast("string")))))
    return d.where(F.col("_d.ok")).select(*RECORD_KEY, *[F.col(f"_d.{f}").alias(f) for f in fields])


def rejected_notifications(records: DataFrame, *, legacy: bool = False) -> DataFrame:
    """``topic, partition, offset, payload`` of records the decoder rejects."""
    return _decoded(records, legacy).where(~F.col("_d.ok")).select(*RECORD_KEY, "payload")


def split_decoded(records: DataFrame, *, legacy: bool = False, keep: tuple[str, ...] = ()):
    """Accepted rows, with the columns to ``keep`` of their records, and rejects from
    one decode of the payloads; cache the input when both outputs are written."""
    fields = N.LEGACY_FIELDS if legacy else N.NOTICE_FIELDS
    d = _decoded(records, legacy)
    good = d.where(F.col("_d.ok")).select(*RECORD_KEY, *keep, *[F.col(f"_d.{f}").alias(f) for f in fields])
    bad = d.where(~F.col("_d.ok")).select(*RECORD_KEY, "payload")
    return good, bad


def widen_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy rows in the five-field schema: decimal task id, no skip."""
    return legacy.select(*RECORD_KEY, F.col("taskId").cast("string").alias("taskId"), "fileName",
                         "skipHeader", "hdfsLocation", F.lit(False).alias("skipProcessing"))


def encode_notifications(decoded: DataFrame) -> DataFrame:
    return decoded.select(*RECORD_KEY, N.encode().alias("value"))


def render_notifications(decoded: DataFrame, legacy: bool = False) -> DataFrame:
    fields = N.LEGACY_FIELDS if legacy else N.NOTICE_FIELDS
    return decoded.select(*RECORD_KEY, N.render(fields).alias("rendered"))


def skip_filter(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("skipProcessing"))


def destinations(decoded: DataFrame) -> DataFrame:
    return decoded.select(*RECORD_KEY, F.col("hdfsLocation").alias("hdfs_location"))


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payloads delivered at least twice on a topic (byte-exact)."""
    return (records.where(F.col("value").isNotNull())
            .groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .where(F.col("deliveries") >= 2)
            .select("topic", N.payload_text("value").alias("payload"), "deliveries",
                    "first_offset", "last_offset"))


def task_id_collisions(decoded: DataFrame) -> DataFrame:
    """Task ids used by notices for two or more different files."""
    return (decoded.where(F.col("taskId").isNotNull()).groupBy("taskId")
            .agg(F.count(F.lit(1)).alias("notices"), F.count_distinct("fileName").alias("files"))
            .where(F.col("files") >= 2))


def numeric_task_id(col) -> object:
    """Task id text as a long when it is an optional minus and digits that
    fit; null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("^-?[0-9]+$"), c.try_cast("long"))


def manifest_codes(file_names: DataFrame, listing: DataFrame) -> DataFrame:
    """``file_name, code`` for notified paths against a listing
    ``path, is_dir``: 0 usable file, -2 directory, -1 missing.  Paths are
    compared after stripping the local file scheme."""
    entries = (listing.groupBy(normalize_path("path").alias("_n"))
               .agg(F.max(~F.col("is_dir")).alias("_file"), F.max("is_dir").alias("_dir")))
    return (file_names.withColumn("_n", normalize_path("file_name"))
            .join(entries, "_n", "left")
            .select("file_name", F.when(F.col("_file"), 0).when(F.col("_dir"), -2)
                    .otherwise(-1).cast("int").alias("code")))


def build_notifications(runs: DataFrame) -> DataFrame:
    """Expand producer runs' file lists into notifications."""
    items = split_tokens(F.replace(F.col("file_list"), F.lit(" "), F.lit("")), ",")
    return (runs.select("run_id", "input_root", "stage_root",
                        F.posexplode(items).alias("item_no", "item"))
            .select("run_id", F.col("item_no").cast("int").alias("item_no"),
                    F.concat(F.col("input_root"), F.lit("/"), F.col("item")).alias("file_name"),
                    F.concat(F.col("stage_root"), F.lit("/"), F.col("item")).alias("hdfs_location"),
                    F.lit(True).alias("skip_header"), F.lit(False).alias("skip_processing")))


def route(values: DataFrame, pins: DataFrame, pinned: int, partitions: int) -> DataFrame:
    """Add ``route``: the pinned partition of the text before the first
    colon, else ``pmod(hash, partitions - pinned) + pinned`` with the
    31-multiplier string hash of the whole value.  ``pins`` has ``pinned``
    rows; it is broadcast when that count is small."""
    prefix = F.substring_index(F.col("value_text"), ":", 1)
    spread = F.pmod(java_string_hash(F.col("value_text")), F.lit(partitions - pinned)) + pinned
    small = pins.select(F.col("prefix").alias("_prefix"), F.col("partition").alias("_pin"))
    if pinned <= MAX_BROADCAST_PINS:
        small = F.broadcast(small)
    return (values.withColumn("_prefix", prefix)
            .join(small, "_prefix", "left")
            .withColumn("route", F.coalesce(F.col("_pin"), spread).cast("int"))
            .drop("_prefix", "_pin"))




def late_records(records: DataFrame, bucket_size: int = 100_000) -> DataFrame:
    """Records whose broker time is earlier than that of some record at a
    smaller offset in the same topic partition: ``topic, partition, offset,
    timestamp, prior_max, lag_seconds``.

    The running maximum in offset order is split in two so that no topic
    partition has to sit in one task: offsets are cut into buckets of
    ``bucket_size``; inside a bucket a window gives the maximum of earlier
    offsets, and across buckets a small table of bucket maxima gives the
    maximum of all earlier buckets."""
    keyed = records.select("topic", "partition", "offset", "timestamp").withColumn(
        "_bucket", F.floor(F.col("offset") / F.lit(bucket_size)))
    part = ["topic", "partition"]
    inside = Window.partitionBy(*part, "_bucket").orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1)
    local = keyed.withColumn("_local", F.max("timestamp").over(inside))
    buckets = keyed.groupBy(*part, "_bucket").agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.withColumn("_carry", F.max("_bmax").over(earlier)).drop("_bmax")
    prior = F.greatest(F.col("_local"), F.col("_carry"))
    return (local.join(carry, [*part, "_bucket"])
            .withColumn("prior_max", prior)
            .where(F.col("timestamp") < F.col("prior_max"))
            .select("topic", "partition", "offset", "timestamp", "prior_max",
                    ((F.unix_micros(F.col("prior_max").cast("timestamp"))
                      - F.unix_micros(F.col("timestamp").cast("timestamp"))) / F.lit(1e6))
                    .alias("lag_seconds")))
