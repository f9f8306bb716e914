"""Status-ledger logic: merging updates, classifying task outcomes and
reconciling the ledger with notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Statuses that mark a finished task.
DONE_STATUSES = ["FINAL_HDFS", "HDFS_COMPLETE"]
# Prefix of statuses that mark a failed task.
FAILED_PREFIX = "ERROR CODE :"
STARTED = "MOVING_TO_HDFS"


def winning_updates(updates: DataFrame) -> DataFrame:
    """``task_id, new_status``: per task the update with the latest
    ``updated_at``, ties broken by the greatest status."""
    return updates.groupBy("task_id").agg(
        F.max_by("status", F.struct("updated_at", "status")).alias("new_status"))


def apply_updates(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Every ledger row with all its columns, and the winning status for
    updated tasks; unknown tasks gain nothing and rows without a task id are
    untouched."""
    status = F.coalesce("new_status", "status").alias("status")
    return ledger.join(winning_updates(updates), "task_id", "left").select(
        *[status if c == "status" else c for c in ledger.columns])


def latest_status(log: DataFrame) -> DataFrame:
    """``task_id, status, entry_id, logged_at`` of each task's last entry.  The
    entry order decides, not the writers' clocks; a null status stays null."""
    last = F.max(F.struct("entry_id", "status", "logged_at")).alias("last")
    return (log.where(F.col("task_id").isNotNull()).groupBy("task_id").agg(last)
            .select("task_id", "last.status", "last.entry_id", "last.logged_at"))


def task_outcomes(ledger: DataFrame) -> DataFrame:
    """``task_id, rows, outcome`` with outcome conflict, done, failed, open
    or unknown."""
    s = F.col("status")
    agg = ledger.where(F.col("task_id").isNotNull()).groupBy("task_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.coalesce(s.isin(*DONE_STATUSES), F.lit(False))).alias("_done"),
        F.max(F.coalesce(s.startswith(FAILED_PREFIX), F.lit(False))).alias("_failed"),
        F.count(s).alias("_statuses"))
    outcome = (F.when(F.col("_done") & F.col("_failed"), "conflict")
               .when(F.col("_done"), "done").when(F.col("_failed"), "failed")
               .when(F.col("_statuses") > 0, "open").otherwise("unknown"))
    return agg.select("task_id", "rows", outcome.alias("outcome"))


def reconcile(notice_ids: DataFrame, ledger: DataFrame) -> DataFrame:
    """``task_id, notices, ledger_rows, state`` for ids in either input."""
    n = notice_ids.groupBy("task_id").agg(F.count(F.lit(1)).alias("notices"))
    l = (ledger.where(F.col("task_id").isNotNull()).groupBy("task_id")
         .agg(F.count(F.lit(1)).alias("ledger_rows")))
    j = n.join(l, "task_id", "full")
    notices = F.coalesce(F.col("notices"), F.lit(0)).cast("long")
    rows = F.coalesce(F.col("ledger_rows"), F.lit(0)).cast("long")
    state = F.when((notices > 0) & (rows > 0), "both").when(notices > 0, "notice_only") \
        .otherwise("ledger_only")
    return j.select("task_id", notices.alias("notices"), rows.alias("ledger_rows"),
                    state.alias("state"))
