"""Publish exactly one named file per group of rows, in a given line order.

The rows are range-partitioned on ``(file name, order columns)`` so a very
large file is written by many tasks as consecutive ordered parts, and no
task has to hold one whole file.  Tasks write the parts into a temporary
folder inside the target and note them in a table.  Other tasks then move
them into place: a single part is renamed, several parts are joined by the
file system's ``concat`` where it has one (HDFS) or by a streaming copy.  So
the work per file is spread over the executors, however many files there are.
"""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from sluice.sources import fs
from sluice.sources.arrowfs import copy_bytes, is_there, open_fs

# Executor tasks receive these functions by value (see sources.arrowfs).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST_SCHEMA = StructType([
    StructField("name", StringType()),
    StructField("target", StringType()),
    StructField("parts", LongType()),
    StructField("published", BooleanType()),
])

# As ``compression``: gzip for the files whose name ends in .gz, none for the others.
BY_NAME = "by name"
_NAME = "_file"
# A part of a file: the task that wrote it, none for an empty file, and whether the
# target existed before.
_PARTS = "name string, task int, path string, taken boolean"


def _codec_of(name: str, codec: str | None) -> str | None:
    if codec == BY_NAME:
        return "gzip" if name.lower().endswith(".gz") else None
    return codec


def _write_parts(batches, target_dir: str, folder: str, codec: str | None):
    """Write each run of rows of one name as a file in ``folder``; gives its ``_PARTS``."""
    import pyarrow as pa
    import pyarrow.compute as pc
    from pyspark import TaskContext
    task, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex[:12]
    store, root = open_fs(folder)
    parts, out = [], None
    try:
        for batch in batches:
            runs = pc.run_end_encode(batch.column(0))
            lines = pc.fill_null(batch.column(1).cast(pa.binary()), b"")
            starts = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends.cast(pa.int32())])
            texts = pc.binary_join(pa.ListArray.from_arrays(starts, lines), b"\n")
            for name, text in zip(runs.values.to_pylist(), texts):
                if not name:
                    # Left out here: a filter on names made from paths would make them anew for each line.
                    continue
                if not parts or parts[-1]["name"] != name:
                    if out:
                        out.close()
                    file = f"part-{task:06d}-{attempt}-{len(parts)}"
                    out = store.open_output_stream(f"{root}/{file}", compression=_codec_of(name, codec))
                    parts.append({"name": name, "task": task, "path": f"{folder}/{file}",
                                  "taken": is_there(f"{target_dir}/{name}")})
                out.write(text.as_buffer())
                out.write(b"\n")
    finally:
        if out:
            out.close()
    if parts:
        yield pa.RecordBatch.from_pylist(parts, pa.schema([
            ("name", pa.string()), ("task", pa.int32()), ("path", pa.string()), ("taken", pa.bool_())]))


def _write_empty(batches, target_dir: str, folder: str):
    """An empty file in ``folder`` for each name; gives its ``_PARTS``."""
    for names in batches:
        paths = [f"{folder}/empty-{uuid.uuid4().hex}" for _ in names["name"]]
        for path in paths:
            copy_bytes([], path)
        yield names.assign(task=None, path=paths, taken=[is_there(f"{target_dir}/{n}") for n in names["name"]])


def _place(paths: list[str], target: str) -> bool:
    """Join the parts of a file and move them to ``target``, which is free."""
    try:
        store, path = open_fs(target)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        joined = paths[0]
        if len(paths) > 1:
            joined = f"{paths[0]}-joined"
            copy_bytes(paths, joined)
        elif not is_there(joined):
            return is_there(target)  # moved by an earlier attempt of this task
        store.move(open_fs(joined)[1], path)
        return True
    except Exception:
        return False


def _place_files(batches, target_dir: str, keep: bool):
    for files in batches:
        yield files.assign(published=[
            keep if taken else _place(list(paths), f"{target_dir}/{name}")
            for name, paths, taken in zip(files["name"], files["paths"], files["taken"])]).drop(columns=["paths", "taken"])


def publish_single_files(spark: SparkSession, df: DataFrame, target_dir: str, *,
                         name_col: str = "name", order_cols: list[str] | None = None,
                         line_col: str = "line", compression: str | None = None,
                         expected_names: list[str] | None = None,
                         if_exists: str = "fail") -> DataFrame:
    """Write ``df`` as one file per distinct ``name_col`` under ``target_dir``.

    Lines are written in ascending ``order_cols`` order, each followed by
    ``\\n``.  ``compression`` is a codec or ``BY_NAME``.  ``expected_names`` lists files that must exist even without
    rows; they are published empty.  A target that already exists is never
    replaced: with ``if_exists="fail"`` its publish is reported as failed,
    with ``"keep"`` (replays of a deterministic batch) the existing file is
    kept and reported as published.  Returns a manifest
    ``name, target, parts, published`` with one row per file.
    """
    if if_exists not in ("fail", "keep"):
        raise ValueError("if_exists must be 'fail' or 'keep'")
    order_cols = list(order_cols or [])
    target_dir = target_dir.rstrip("/")
    fs.mkdirs(spark, target_dir)
    place = fs.qualify(spark, target_dir)
    tmp = f"{place}/_publishing-{uuid.uuid4().hex[:12]}"
    fs.mkdirs(spark, f"{tmp}/files")
    keyed = df.select(F.col(name_col).alias(_NAME), *[F.col(c) for c in order_cols],
                      F.col(line_col).cast("string").alias("value"))
    (keyed.orderBy(_NAME, *order_cols).select(_NAME, "value")
     .mapInArrow(lambda rows: _write_parts(rows, place, f"{tmp}/files", compression), _PARTS)
     .write.parquet(f"{tmp}/parts"))
    parts = spark.read.schema(_PARTS).parquet(f"{tmp}/parts")
    if expected_names:
        names = spark.createDataFrame([(n,) for n in set(expected_names)], "name string")
        (names.join(parts, "name", "left_anti")
         .mapInPandas(lambda rows: _write_empty(rows, place, f"{tmp}/files"), _PARTS)
         .write.parquet(f"{tmp}/empty"))
        parts = parts.unionByName(spark.read.schema(_PARTS).parquet(f"{tmp}/empty"))
    files = parts.groupBy("name").agg(
        F.count("task").alias("parts"), F.max("taken").alias("taken"),
        F.sort_array(F.collect_list(F.struct("task", "path")))["path"].alias("paths"))
    if place.startswith("hdfs:"):
        # Joined in place, without copying.
        whole = [r["name"] for r in files.where("parts > 1 and not taken").collect()
                 if fs.concat(spark, r["paths"][0], r["paths"][1:])]
        files = files.withColumn("paths", F.when(F.col("name").isin(whole), F.slice("paths", 1, 1)).otherwise(F.col("paths")))
    tasks = 4 * spark.sparkContext.defaultParallelism
    keep = if_exists == "keep"
    placed = files.repartition(tasks, "name").mapInPandas(
        lambda rows: _place_files(rows, place, keep), "name string, parts long, published boolean").collect()
    fs.delete(spark, tmp, True)
    return spark.createDataFrame(
        [(r["name"], f"{target_dir}/{r['name']}", r["parts"], r["published"]) for r in placed], MANIFEST_SCHEMA)
