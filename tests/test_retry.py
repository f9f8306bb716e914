"""Retries of unfinished copies, over notices and log entries made up for the test."""

import json
import os

from pyspark.sql import functions as F

from sluice.plans import retry
from sluice.session import fresh_dir


def test_retry_copies_only_what_is_pending(spark):
    root = fresh_dir(spark, "retry").replace("file:", "")
    os.makedirs(f"{root}/in")
    for name in "abcde":
        with open(f"{root}/in/{name}.csv", "w") as f:
            f.write(name)
    notices = [("1", "a", "a"), ("2", "b", "b"), ("2", "gone", "gone"), ("3", "c", "c"), ("4", "d", "shared"),
               ("5", "e", "shared"), ("4", "d", "d"), ("4", "d", "d"), ("x", "a", "x"), ("6", "a", "six")]
    values = [json.dumps({"taskId": t, "fileName": f"{root}/in/{n}.csv", "hdfsLocation": f"{root}/out/{d}.csv",
                          "skipHeader": False, "skipProcessing": t == "6"}) for t, n, d in notices]
    records = spark.createDataFrame(
        [("ingest-notices", 0, i, v.encode()) for i, v in enumerate([*values, "{", "null"])],
        "topic string, partition int, offset long, value binary").withColumn(
        "timestamp", F.lit("2026-03-01").cast("timestamp_ntz"))
    log = spark.createDataFrame(
        [(1, 1, "MOVING_TO_HDFS"), (2, 1, "FINAL_HDFS"), (3, 2, "FINAL_HDFS"), (9, 2, "ERROR CODE :-1"),
         (5, 3, "HDFS_COMPLETE"), (7, 3, None), (8, None, "INITED")],
        "entry_id long, task_id long, status string").withColumn("logged_at", F.current_timestamp().cast("timestamp_ntz"))
    retry.start_log(log, f"{root}/log")

    def run(name):
        rows = retry.retry_pending(records, f"{root}/log", f"{root}/{name}").collect()
        return sorted((r.task_id, os.path.basename(r.file_name)[:-4], os.path.basename(r.destination)[:-4],
                       r.last_status, r.code) for r in rows)

    first = run("first")
    assert first == [(2, "b", "b", "ERROR CODE :-1", 0), (2, "gone", "gone", "ERROR CODE :-1", -1),
                     (3, "c", "c", None, 0), (4, "d", "d", None, 0), (4, "d", "shared", None, 0),
                     (5, "e", "shared", None, 0)]
    assert sorted(os.listdir(f"{root}/out")) == ["b.csv", "c.csv", "d.csv", "shared.csv"]
    with open(f"{root}/out/shared.csv") as f:
        assert f.read() == "e"  # the later notice
    entries = retry.read_log(spark, f"{root}/log").collect()
    assert len(entries) == 7 + 2 * len(first) == len({r.entry_id for r in entries})

    # Resumed after its end, a retry copies and logs nothing.
    os.remove(f"{root}/out/b.csv")
    assert run("first") == first and not os.path.exists(f"{root}/out/b.csv")
    assert retry.read_log(spark, f"{root}/log").count() == len(entries)
    # Only the task with a missing file is still pending.
    assert run("second") == [(2, "b", "b", "ERROR CODE :-1", 0), (2, "gone", "gone", "ERROR CODE :-1", -1)]
    assert all(os.path.exists(f"{root}/in/{n}.csv") for n in "abcde")
