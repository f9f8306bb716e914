"""Retries of file copies whose task did not finish.

A retry is a folder of its own.  It claims its work by writing the list of pending
files there, logs their start, copies them, and logs how each ended.  Every step is
skipped when its output is complete, so a retry started again after a failure goes on
where it stopped, and one that has ended copies nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.ledger import DONE_STATUSES, FAILED_PREFIX, STARTED, latest_status
from sluice.operators.notices import numeric_task_id, split_decoded
from sluice.operators.numbering import number_within
from sluice.plans.copy import copy_files
from sluice.plans.ingest import FINISHED, notice_destination
from sluice.sources import fs

LOG_SCHEMA = "entry_id long, task_id long, status string, logged_at timestamp_ntz, run string"


def _once(spark: SparkSession, folder: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """``rows`` as stored in ``folder``; computed only if they are not yet there whole."""
    if not fs.exists(spark, f"{folder}/_SUCCESS"):
        rows().write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def start_log(entries: DataFrame, log_dir: str) -> None:
    """Begin a status log in ``log_dir``, a new folder, with the given entries."""
    entries.select("entry_id", "task_id", "status", "logged_at").write.parquet(f"{log_dir.rstrip('/')}/run=0")


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The status log: the entries that it began with and those of all retries."""
    return spark.read.schema(LOG_SCHEMA).parquet(log_dir).drop("run")


def pending_files(records: DataFrame, log: DataFrame) -> DataFrame:
    """``task_id, file_name, destination, last_status, version`` of the notified files
    whose task is not finished by its last log entry, or has none.  ``version`` is the
    last notice that names them."""
    notices, _ = split_decoded(records, keep=("timestamp",))
    notice = F.struct(F.col("timestamp").cast("timestamp_ntz").alias("timestamp"), "partition", "offset")
    files = (notice_destination(notices.where(~F.col("skipProcessing") & F.col("fileName").isNotNull()))
             .select(numeric_task_id("taskId").alias("task_id"), F.col("fileName").alias("file_name"),
                     "destination", notice.alias("version"))
             .where(F.col("task_id").isNotNull())
             .groupBy("task_id", "file_name", "destination").agg(F.max("version").alias("version")))
    status = latest_status(log).select("task_id", F.col("status").alias("last_status"))
    return (files.join(status, "task_id", "left")
            .where(~F.coalesce(F.col("last_status").isin(*DONE_STATUSES), F.lit(False)))
            .select("task_id", "file_name", "destination", "last_status", "version"))


def retry_pending(records: DataFrame, log_dir: str, retry_dir: str,
                  mirror_root: str | None = None) -> DataFrame:
    """Copy the files of all unfinished tasks once more.

    ``records`` are notification records, ``log_dir`` holds a status log begun by
    ``start_log``, and ``retry_dir`` is a new folder, or that of a retry to be resumed.
    Returns ``task_id, file_name, destination, last_status, code``, the status being that
    before the retry.  Where several pending files have one destination, the latest
    notice decides.  Each file gets a start and an end in the log; failures come last, so
    a task with several files is finished only when all of them are copied."""
    spark, root = records.sparkSession, retry_dir.rstrip("/")
    run = root.rsplit("/", 1)[1]

    def claim() -> DataFrame:
        log = read_log(spark, log_dir)
        last = log.agg(F.coalesce(F.max("entry_id"), F.lit(0)).alias("last")).first()["last"]
        found = pending_files(records, log).withColumn("all", F.lit(0))
        order = [F.col(c) for c in ("task_id", "file_name", "destination")]
        return number_within(found, "all", order, "number").drop("all").withColumn("after", F.lit(last).cast("long"))

    def log_entries(rows: DataFrame, phase: str, entry, status) -> None:
        _once(spark, f"{log_dir.rstrip('/')}/run={run}-{phase}", lambda: rows.select(
            entry.cast("long").alias("entry_id"), "task_id", status.alias("status"),
            F.current_timestamp().cast("timestamp_ntz").alias("logged_at")))

    work = _once(spark, f"{root}/work", claim)
    size = work.count()
    log_entries(work, "start", F.col("after") + F.col("number"), F.lit(STARTED))
    codes = _once(spark, f"{root}/codes", lambda: copy_files(
        work.select("file_name", "destination", "version"), mirror_root))
    done = work.join(codes, ["file_name", "destination"])
    failed = F.col("code") != 0
    log_entries(done, "end", F.col("after") + F.col("number") + F.when(failed, 2 * size).otherwise(size),
                F.when(failed, F.concat(F.lit(FAILED_PREFIX), F.col("code").cast("string"))).otherwise(FINISHED))
    return done.select("task_id", "file_name", "destination", "last_status", "code")
