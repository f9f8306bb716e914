"""Byte-for-byte file copies and source validation, run on the executors.

A manifest of ``(source, destination)`` pairs is shuffled by destination,
so every copy into one destination happens in one task, in order, and two
tasks never write the same file.  Each copy streams bytes (no
decompression) into a hidden temporary name beside the destination and
then moves it into place.  Result codes: 0 copied, -1 source missing,
-2 source is a directory, -3 the destination could not be written.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sluice.functions.paths import rebase
from sluice.functions.text import base_name, normalize_path
from sluice.session import fresh_dir
from sluice.sources.arrowfs import open_fs

# Executor tasks receive the copy functions by value (see sources.arrowfs).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USABLE, MISSING, DIRECTORY, WRITE_FAILED, UNREADABLE = 0, -1, -2, -3, -4
# Where a notice without a destination is staged.
DEFAULT_STAGE = "/stage/data_csv/"


def probe(path: str | None) -> int:
    """Result code of a source path: 0 file, -1 missing, -2 directory."""
    if path is None:
        return MISSING
    from pyarrow import fs as pafs
    try:
        f, p = open_fs(path)
        info = f.get_file_info(p)
    except Exception:
        return MISSING
    if info.type == pafs.FileType.NotFound:
        return MISSING
    if info.type == pafs.FileType.Directory:
        return DIRECTORY
    return USABLE


def check_readable(path: str) -> int:
    """UNREADABLE for a gzip file that breaks off or is damaged, else 0."""
    import gzip
    import zlib
    if not path.lower().endswith(".gz"):
        return USABLE
    f, p = open_fs(path)
    try:
        with f.open_input_stream(p, compression=None) as raw, gzip.GzipFile(fileobj=raw) as text:
            while text.read(1 << 22):
                pass
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return UNREADABLE
    return USABLE


def copy_one(src: str | None, dst: str | None) -> int:
    """Copy one file; returns its result code.  A failed attempt removes
    the temporary file it created."""
    import uuid
    code = probe(src)
    if code != USABLE:
        return code
    if dst is None:
        return WRITE_FAILED
    dfs, tmp = None, None
    try:
        sfs, spath = open_fs(src)
        dfs, dpath = open_fs(dst)
        parent, _, name = dpath.rpartition("/")
        if parent:
            dfs.create_dir(parent, recursive=True)
        tmp = f"{parent}/.{name}.copying-{uuid.uuid4().hex[:8]}"
        with sfs.open_input_stream(spath, compression=None) as i, \
                dfs.open_output_stream(tmp, compression=None) as o:
            while True:
                chunk = i.read(1 << 22)
                if not chunk:
                    break
                o.write(chunk)
        dfs.move(tmp, dpath)
        return USABLE
    except Exception:
        if dfs is not None and tmp is not None:
            try:
                dfs.delete_file(tmp)
            except Exception:
                pass
        return WRITE_FAILED


def _run(batches, fn, cols):
    import pandas as pd
    for pdf in batches:
        codes = [fn(*args) for args in zip(*[pdf[c] for c in cols])]
        yield pdf.assign(code=pd.Series(codes, dtype="int32"))


def _tasks(df: DataFrame) -> int:
    """Tasks for file work: a few for each core, so that one large file does
    not hold up the others."""
    return 4 * df.sparkSession.sparkContext.defaultParallelism


def copy_manifest(pairs: DataFrame, src_col: str = "_src", dst_col: str = "_dst") -> DataFrame:
    """Add ``code`` to each row of ``pairs`` after copying ``src_col`` to
    ``dst_col``; rows are grouped by destination before copying.  The number
    of tasks is explicit, as a small manifest would be merged into one."""
    schema = StructType(list(pairs.schema.fields) + [StructField("code", IntegerType())])
    return (pairs.repartition(_tasks(pairs), dst_col)
            .mapInPandas(lambda it: _run(it, copy_one, [src_col, dst_col]), schema))


def probe_manifest(paths: DataFrame, src_col: str = "_src") -> DataFrame:
    """Add ``code`` (0 file, -1 missing, -2 directory) to each row."""
    schema = StructType(list(paths.schema.fields) + [StructField("code", IntegerType())])
    return paths.repartition(_tasks(paths), src_col).mapInPandas(lambda it: _run(it, probe, [src_col]), schema)


def readable_manifest(paths: DataFrame, col: str) -> DataFrame:
    """Add ``code`` (0 readable to the end, -4 not) to each row of files."""
    schema = StructType(list(paths.schema.fields) + [StructField("code", IntegerType())])
    return paths.repartition(_tasks(paths), col).mapInPandas(
        lambda it: _run(it, check_readable, [col]), schema)


def default_destination(file_name) -> object:
    """Where a notice is staged when it names no destination."""
    return F.concat(F.lit(DEFAULT_STAGE), base_name(file_name))


def resolve(col, mirror_root: str | None):
    """Physical location of a notified path: rebased onto ``mirror_root``
    when given, else the path with the local file scheme stripped."""
    c = F.col(col) if isinstance(col, str) else col
    return rebase(c, mirror_root) if mirror_root else normalize_path(c)


def copy_files(pairs: DataFrame, mirror_root: str | None = None) -> DataFrame:
    """``file_name, destination, code`` for distinct pairs, after copying.

    Sources are probed in parallel; per destination only one usable source is
    copied, so a destination named by many notices is written once and never
    becomes one long task.  It is the one of greatest ``version``, a column that
    ``pairs`` may have, else the greatest name; where all versions are null the
    destination is left as it is.  Pairs with an unusable source keep its code; the
    other pairs of a destination share the code of its copy (0, or -3 when it could
    not be written)."""
    version = F.max("version") if "version" in pairs.columns else F.lit(0)
    distinct = pairs.groupBy("file_name", "destination").agg(version.alias("version"))
    staged = distinct.select("file_name", "destination", "version",
                             resolve("file_name", mirror_root).alias("_src"),
                             resolve("destination", mirror_root).alias("_dst"))
    # Stored, so that the notices behind the pairs are decoded once.
    found = fresh_dir(staged.sparkSession, "copy-pairs")
    staged.write.parquet(found)
    staged = staged.sparkSession.read.schema(staged.schema).parquet(found)
    probed = probe_manifest(staged.select("_src").distinct())
    # Stored, so that sources are not looked at again after the copies.
    codes = fresh_dir(staged.sparkSession, "source-codes")
    staged.join(probed.withColumnRenamed("code", "_probe"), "_src").write.parquet(codes)
    with_codes = staged.sparkSession.read.parquet(codes)
    winners = (with_codes.where((F.col("_probe") == USABLE) & F.col("version").isNotNull())
               .groupBy("destination", "_dst").agg(F.max_by("_src", F.struct("version", "_src")).alias("_src")))
    copied = copy_manifest(winners).select("destination", F.col("code").alias("_copy"))
    return (with_codes.join(copied, "destination", "left")
            .select("file_name", "destination",
                    F.when(F.col("_probe") != USABLE, F.col("_probe"))
                    .otherwise(F.coalesce(F.col("_copy"), F.lit(USABLE)))
                    .cast("int").alias("code")))
