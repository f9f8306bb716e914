"""Metadata calls on Hadoop-compatible file systems, made from the driver.

Only listings, renames, deletes and existence checks go through here; bytes
never pass through the driver.  The calls use the session's Hadoop
configuration, so HDFS, object stores and local paths behave alike.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    path: str
    name: str
    is_dir: bool
    length: int
    modified_ms: int


_HANDLES: dict = {}
# Paths that are fully qualified as they stand.
_QUALIFIED = re.compile(r"^(file:|[a-z][a-z0-9+.-]*://[^/]+)(/(?!\.\.?(/|$))[^/]+)+\Z")


def _hadoop(spark: SparkSession, path: str):
    """``(FileSystem, Path)`` for a path; the Path class and one FileSystem
    per scheme and authority are kept per session, so a call costs few
    gateway round trips."""
    sc = spark.sparkContext
    key = id(sc)
    handles = _HANDLES.get(key)
    if handles is None:
        handles = _HANDLES[key] = {"Path": sc._jvm.org.apache.hadoop.fs.Path,
                                   "conf": sc._jsc.hadoopConfiguration(), "fs": {}}
    hpath = handles["Path"](path)
    # Scheme and authority select the file system; bare paths use the default.
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", path)
    fs_key = m.group(0) if m else ""
    fs = handles["fs"].get(fs_key)
    if fs is None:
        fs = handles["fs"][fs_key] = hpath.getFileSystem(handles["conf"])
    return fs, hpath


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path (``/x`` becomes ``file:/x`` locally)."""
    if _QUALIFIED.match(path):
        return path
    fs, hpath = _hadoop(spark, path)
    return str(fs.makeQualified(hpath).toString())


def path_part(path: str) -> str:
    """A path without scheme and authority, for comparing spellings."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)


def _list_local(spark: SparkSession, path: str) -> list[Entry] | None:
    """``list_dir`` of a local folder, None for anything else.  It is read directly, as
    each question to the session about an entry takes a round trip.  Checksum files are
    left out, as Hadoop does."""
    place = qualify(spark, path)
    folder = re.sub("^file:/+", "/", place)
    if not place.startswith("file:") or not os.path.isdir(folder):
        return None
    out = []
    for found in os.scandir(folder):
        if found.name.startswith(".") and found.name.endswith(".crc"):
            continue
        try:
            st = found.stat()
        except FileNotFoundError:
            continue
        out.append(Entry(f"{place.rstrip('/')}/{found.name}", found.name, found.is_dir(), st.st_size,
                         st.st_mtime_ns // 1_000_000))
    return out


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """Entries directly inside ``path``, without recursion and without
    hiding names that start with ``_`` or ``.``."""
    local = _list_local(spark, path)
    if local is not None:
        return local
    fs, hpath = _hadoop(spark, path)
    out = []
    for status in fs.listStatus(hpath):
        p = status.getPath()
        out.append(Entry(str(p.toString()), str(p.getName()), bool(status.isDirectory()),
                         int(status.getLen()), int(status.getModificationTime())))
    return out


def list_files(spark: SparkSession, path: str) -> tuple[list[str], list[str]] | None:
    """The regular files and the folders directly inside a folder; for a file, the
    file itself.  None when nothing is there."""
    local = _list_local(spark, path)
    if local is not None:
        return [e.path for e in local if not e.is_dir], sorted(e.path for e in local if e.is_dir)
    fs, hpath = _hadoop(spark, path)
    if not fs.exists(hpath):
        return None
    found = fs.listStatus(hpath)
    paths = joined(spark, spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found))
    folders = {p for p, entry in zip(paths, found) if entry.isDirectory()}
    return [p for p in paths if p not in folders], sorted(folders)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def mkdirs(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop(spark, path)
    return bool(fs.mkdirs(hpath))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename and report whether the file system accepted it.  Callers check
    that ``dst`` is free first: some file systems replace an existing file,
    others refuse."""
    fs, s = _hadoop(spark, src)
    _, d = _hadoop(spark, dst)
    return bool(fs.rename(s, d))


def delete(spark: SparkSession, path: str, recursive: bool = False) -> bool:
    """Delete a path that the calling job created itself."""
    fs, hpath = _hadoop(spark, path)
    return bool(fs.delete(hpath, recursive))


def concat(spark: SparkSession, target: str, parts: list[str]) -> bool:
    """Join ``parts`` onto ``target`` where the file system supports it
    without copying (HDFS).  Returns False when unsupported."""
    fs, t = _hadoop(spark, target)
    path_cls = _HANDLES[id(spark.sparkContext)]["Path"]
    arr = spark.sparkContext._gateway.new_array(path_cls, len(parts))
    for i, p in enumerate(parts):
        arr[i] = path_cls(p)
    try:
        fs.concat(t, arr)
        return True
    except Exception:
        return False


def touch(spark: SparkSession, path: str) -> bool:
    """Create an empty file (used to publish an empty input as empty)."""
    fs, hpath = _hadoop(spark, path)
    out = fs.create(hpath, True)
    out.close()
    return True


def status(spark: SparkSession, path: str) -> Entry | None:
    """The entry at ``path``, or None when nothing is there."""
    fs, hpath = _hadoop(spark, path)
    if not fs.exists(hpath):
        return None
    st = fs.getFileStatus(hpath)
    p = st.getPath()
    return Entry(str(p.toString()), str(p.getName()), bool(st.isDirectory()),
                 int(st.getLen()), int(st.getModificationTime()))


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so ``path`` matches only itself."""
    return "".join("\\" + c if c in "{}[]*?\\" else c for c in path)


def joined(spark: SparkSession, java_array) -> list[str]:
    """The string forms of a Java array's elements, fetched in one gateway
    call (NUL cannot occur in a path, so it separates them)."""
    if java_array is None or len(java_array) == 0:
        return []
    seq = spark.sparkContext._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(java_array)
    return str(seq.mkString("\x00")).split("\x00")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, from one listing call."""
    fs, hpath = _hadoop(spark, pattern)
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return []
    return joined(spark, spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses))


def input_files(df) -> list[str]:
    """Files a file-based DataFrame reads, as listed by Spark's file index,
    with percent escapes undone (the same spelling as ``scan_lines``)."""
    from urllib.parse import unquote
    return [unquote(p) for p in joined(df.sparkSession, df._jdf.inputFiles())]


def count_input_files(df) -> int:
    """Number of files a file-based DataFrame reads, without fetching them."""
    return len(df._jdf.inputFiles())
