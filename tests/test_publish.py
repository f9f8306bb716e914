"""Publishing single files whose lines span many tasks."""

import gzip
import os

from pyspark.sql import functions as F
from sluice.session import fresh_dir
from sluice.sinks.single_file import BY_NAME, publish_single_files
from sluice.sources import fs
from sluice.sources.text import scan_lines


def test_multi_part_files_keep_order(spark):
    n = 5000
    rows = spark.range(n).select(
        F.when(F.col("id") % 5 == 0, F.lit("small one.txt")).otherwise(F.lit("big % file 1.txt"))
        .alias("name"), F.col("id").alias("k"),
        F.format_string("line %05d", F.col("id")).alias("line"))
    target = fresh_dir(spark, "publish-test")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        manifest = publish_single_files(spark, rows.repartition(7), target, order_cols=["k"],
                                        expected_names=["empty.txt"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    m = {r.name: r for r in manifest.collect()}
    assert all(r.published for r in m.values())
    assert m["big % file 1.txt"].parts > 1 and m["empty.txt"].parts == 0
    local = target.replace("file:", "")
    visible = sorted(n for n in os.listdir(local) if not n.startswith("."))
    assert visible == ["big % file 1.txt", "empty.txt", "small one.txt"]
    with open(os.path.join(local, "big % file 1.txt")) as f:
        big = f.read().split("\n")
    assert big[-1] == "" and big[:-1] == [f"line {i:05d}" for i in range(n) if i % 5]
    back = scan_lines(spark, os.path.join(local, "small one.txt")).orderBy("pos").collect()
    assert [r.line for r in back] == [f"line {i:05d}" for i in range(0, n, 5)]
    assert [r.pos for r in back] == list(range(n // 5))


def test_existing_target_is_kept(spark):
    target = fresh_dir(spark, "publish-keep")
    df = spark.createDataFrame([("a.txt", 1, "x")], "name string, k int, line string")
    publish_single_files(spark, df, target, order_cols=["k"])
    again = publish_single_files(spark, df.withColumn("line", F.lit("y")), target, order_cols=["k"])
    assert again.first().published is False
    kept = publish_single_files(spark, df, target, order_cols=["k"], if_exists="keep")
    assert kept.first().published is True
    with open(os.path.join(target.replace("file:", ""), "a.txt")) as f:
        assert f.read() == "x\n"


def test_calls_do_not_grow_with_the_files(spark, monkeypatch):
    """Files are moved into place and listed without a call to the session for each."""
    calls, ask = [], fs._hadoop
    monkeypatch.setattr(fs, "_hadoop", lambda *args: calls.append(args) or ask(*args))
    used = []
    for count in (3, 60):
        calls.clear()
        rows = spark.range(count).select(F.format_string("%d.txt", "id").alias("name"), F.lit("x").alias("line"))
        target = fresh_dir(spark, "publish-calls")
        manifest = publish_single_files(spark, rows, target, expected_names=[f"empty {i}" for i in range(count)])
        assert manifest.where("published").count() == 2 * count
        assert len(fs.list_dir(spark, target)) == 2 * count
        assert scan_lines(spark, [r.target for r in manifest.where("parts > 0").collect()]).count() == count
        used.append(len(calls))
    assert used[1] <= used[0] + 5


def test_files_are_packed_by_name_and_rows_without_a_name_left_out(spark):
    local = fresh_dir(spark, "by-name").replace("file:", "")
    rows = spark.createDataFrame([("a.txt", 0, "x"), ("b.GZ", 0, "y"), ("b.GZ", 1, "z"), ("", 0, "no"), (None, 0, "no")],
                                 "name string, n int, line string")
    manifest = publish_single_files(spark, rows, local, order_cols=["n"], compression=BY_NAME).collect()
    assert sorted(r.name for r in manifest if r.published) == ["a.txt", "b.GZ"] and len(manifest) == 2
    with open(os.path.join(local, "a.txt")) as plain, gzip.open(os.path.join(local, "b.GZ"), "rt") as packed:
        assert (plain.read(), packed.read()) == ("x\n", "y\nz\n")
