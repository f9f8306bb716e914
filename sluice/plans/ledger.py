"""Table-level ledger jobs: append transitions, apply updates, classify
outcomes and reconcile with notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import ledger as L
from sluice.operators.notices import numeric_task_id
from sluice.plans.notices import accepted
from sluice.session import fresh_dir
from sluice.sinks import ledger as store
from sluice.sources.tables import read_table

LEDGER_SCHEMA = "task_id long, status string"


def task_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every task in the ledger."""
    return L.task_outcomes(read_table(spark, root, "task_status"))


TASK_OUTCOMES_SQL = """
SELECT task_id, count(*) AS rows,
  CASE WHEN bool_or(coalesce(status IN ('FINAL_HDFS', 'HDFS_COMPLETE'), false))
        AND bool_or(coalesce(starts_with(status, 'ERROR CODE :'), false)) THEN 'conflict'
       WHEN bool_or(coalesce(status IN ('FINAL_HDFS', 'HDFS_COMPLETE'), false)) THEN 'done'
       WHEN bool_or(coalesce(starts_with(status, 'ERROR CODE :'), false)) THEN 'failed'
       WHEN count(status) > 0 THEN 'open' ELSE 'unknown' END AS outcome
FROM task_status WHERE task_id IS NOT NULL GROUP BY task_id
"""


def notification_ledger_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Notices never logged and ledger tasks without a notice."""
    ids = (accepted(spark, root).where(~F.col("skipProcessing"))
           .select(numeric_task_id("taskId").alias("task_id")).where(F.col("task_id").isNotNull()))
    return L.reconcile(ids, read_table(spark, root, "task_status"))


def status_append(spark: SparkSession, root: str, ledger_path: str | None = None) -> DataFrame:
    """Ledger after appending the pending transitions as one batch; the
    batch is applied twice to show that a replay adds nothing."""
    path = ledger_path or fresh_dir(spark, "ledger")
    store.append_batch(spark, path, read_table(spark, root, "task_status")
                       .select("task_id", "status"), "initial")
    batch = read_table(spark, root, "status_updates").select("task_id", "status")
    store.append_batch(spark, path, batch, "updates")
    store.append_batch(spark, path, batch, "updates")
    return store.read_ledger(spark, path, LEDGER_SCHEMA)


STATUS_APPEND_SQL = """
SELECT task_id, status FROM task_status UNION ALL SELECT task_id, status FROM status_updates
"""


def status_update(spark: SparkSession, root: str, ledger_path: str | None = None) -> DataFrame:
    """Ledger after applying the pending updates to every row of each
    updated task, stored as a new version of the ledger."""
    path = ledger_path or fresh_dir(spark, "ledger")
    if store.current_version(spark, path) is None:
        store.append_batch(spark, path, read_table(spark, root, "task_status")
                           .select("task_id", "status"), "initial")
    current = store.read_ledger(spark, path, f"{LEDGER_SCHEMA}, batch string")
    store.rewrite(spark, path, L.apply_updates(current, read_table(spark, root, "status_updates")))
    return store.read_ledger(spark, path, LEDGER_SCHEMA)


STATUS_UPDATE_SQL = """
WITH w AS (SELECT task_id, arg_max(status, (updated_at, status)) AS s FROM status_updates
           GROUP BY task_id)
SELECT t.task_id, coalesce(w.s, t.status) AS status
FROM task_status t LEFT JOIN w ON t.task_id = w.task_id
"""


def latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every task in the ordered status log."""
    return L.latest_status(read_table(spark, root, "status_log"))


LATEST_STATUS_SQL = """
SELECT task_id, status, entry_id, logged_at FROM status_log WHERE task_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY entry_id DESC NULLS LAST,
                           status DESC NULLS LAST, logged_at DESC NULLS LAST) = 1
"""
