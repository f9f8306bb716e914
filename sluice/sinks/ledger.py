"""A task-status ledger kept as Parquet under a folder.

Appends are written as one partition per batch id with dynamic partition
overwrite, so replaying a batch after a failure rewrites the same partition
instead of adding rows twice.  A rewrite (applying status updates to every
row of a task) produces a new version folder in which every row keeps its
batch, so a batch replayed later still counts as applied.  Readers always take
the newest complete version, and older versions stay for audit until a
retention job removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.ledger import winning_updates
from sluice.sources import fs

_DONE = "_COMMITTED"


def _versions(spark: SparkSession, path: str) -> list[int]:
    if not fs.exists(spark, path):
        return []
    out = []
    for e in fs.list_dir(spark, path):
        if e.is_dir and e.name.startswith("v") and e.name[1:].isdigit() \
                and fs.exists(spark, f"{e.path}/{_DONE}"):
            out.append(int(e.name[1:]))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> int | None:
    v = _versions(spark, path)
    return v[-1] if v else None


def _commit(spark: SparkSession, folder: str) -> None:
    fs.touch(spark, f"{folder}/{_DONE}")


def append_batch(spark: SparkSession, path: str, rows: DataFrame, batch_id: str) -> None:
    """Add ``rows`` as batch ``batch_id`` (a number or plain name).  A replay
    replaces that batch's rows, or changes nothing once a rewrite has taken
    the batch over, as its rows may have newer statuses by then."""
    v = current_version(spark, path) or 0
    if v and fs.exists(spark, f"{path}/v{v - 1}/batch={batch_id}"):
        return
    folder = f"{path}/v{v}"
    (rows.withColumn("batch", F.lit(str(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(folder))
    if not fs.exists(spark, f"{folder}/{_DONE}"):
        _commit(spark, folder)


def read_ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest version's rows; ``batch`` is a column like any other."""
    v = current_version(spark, path)
    if v is None:
        return spark.createDataFrame([], schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    stored = schema if "batch" in cols else f"{schema}, batch string"
    return spark.read.schema(stored).parquet(f"{path}/v{v}").select(*cols)


def rewrite(spark: SparkSession, path: str, rows: DataFrame) -> int:
    """Store ``rows``, each with its ``batch``, as the ledger's full new
    content; returns the new version number.  ``rows`` may be computed from
    the current version."""
    v = current_version(spark, path)
    nxt = 0 if v is None else v + 1
    folder = f"{path}/v{nxt}"
    rows.write.mode("overwrite").partitionBy("batch").parquet(folder)
    _commit(spark, folder)
    return nxt


def append_jdbc(rows: DataFrame, url: str, table: str, key: list[str],
                properties: dict | None = None) -> None:
    """Append ledger rows to an existing JDBC table, skipping keys already
    present so a replayed batch inserts nothing twice."""
    props = dict(properties or {})
    present = rows.sparkSession.read.jdbc(url, table, properties=props).select(*key)
    rows.join(present, key, "left_anti").write.jdbc(url, table, mode="append", properties=props)


def update_jdbc(updates: DataFrame, url: str, table: str, staging_table: str,
                properties: dict | None = None) -> int:
    """Apply the winning status of each updated task to every row of that
    task in a JDBC ledger: the winners are written to ``staging_table`` by
    Spark's JDBC writer, then one ``UPDATE`` joins them in the database.
    Returns the number of updated rows.  Tasks absent from the ledger gain
    nothing."""
    spark = updates.sparkSession
    props = dict(properties or {})
    winners = winning_updates(updates).withColumnRenamed("new_status", "status")
    winners.write.jdbc(url, staging_table, mode="overwrite", properties=props)
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        return int(stmt.executeUpdate(
            f'UPDATE {table} SET "status" = (SELECT s."status" FROM {staging_table} s '
            f'WHERE s."task_id" = {table}."task_id") '
            f'WHERE "task_id" IN (SELECT "task_id" FROM {staging_table})'))
    finally:
        conn.close()
