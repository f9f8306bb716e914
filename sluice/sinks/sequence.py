"""SequenceFile export of lines keyed by their starting byte offset.

There is no DataFrame writer for SequenceFiles, and Python-side pairs turn
small integers into 32-bit writables, so the pairs stay in the JVM.  All files
are read as one RDD with Hadoop's text input format, whose keys are the exact
byte offsets of the lines, also where a split cuts a line or its end, and that
RDD is saved once through the current and once through the older Hadoop output
API.  A part of an output holds one split of a large file, or many small files one
after the other.  Offset 0 stands only at the start of a file, which is how the
read-back restores the file of every record.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sluice.functions.text import strip_cr
from sluice.sources import fs
from sluice.sources.plain_names import ODD_NAME, plain_copies
from sluice.sources.text import decoded_file_path, open_text

_LONG = "org.apache.hadoop.io.LongWritable"
_TEXT = "org.apache.hadoop.io.Text"
_SEQUENCE_INPUT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
# Characters that a list of Hadoop input paths gives a meaning, and suffixes of names
# that it takes for compressed.
_PATTERN = re.compile(r"[,{}\[\]*?\\]")
_CODEC = re.compile(r"\.(gz|bz2|deflate|lz4|snappy|zst)$", re.IGNORECASE)


@dataclass(frozen=True)
class Export:
    new_api_dir: str
    old_api_dir: str
    sources: list[list[str]]   # the source files of each part, in order


# Files up to this size share parts, of about PART_BYTES each.
SMALL_FILE, PART_BYTES = 16 << 20, 64 << 20
# A file of so many bytes may be only a byte order mark, which is no line.
_MARK_BYTES = 3


def _small_files(spark: SparkSession, read: list[str], limit: int) -> dict[str, int]:
    """The size of each file of up to ``limit`` bytes that has lines for certain."""
    folders = {f.rpartition("/")[0] for f in read}
    sizes = {fs.path_part(e.path): e.length for folder in folders for e in fs.list_dir(spark, folder) if not e.is_dir}
    small = {f: size for f in read if 0 < (size := sizes.get(fs.path_part(f), 0)) <= limit and size != _MARK_BYTES}
    packed = [f for f in small if _CODEC.search(f)]
    if packed:
        found = open_text(spark, packed)[0].select(decoded_file_path().alias("path")).distinct()
        filled = {re.sub("^/+", "/", fs.path_part(r["path"])) for r in found.collect()}
        small = {f: size for f, size in small.items() if f not in set(packed) or fs.path_part(f) in filled}
    return small


def _cls(jvm, name: str):
    return jvm.java.lang.Class.forName(name)


def export_offset_lines(spark: SparkSession, files: list[str], new_api_dir: str, old_api_dir: str, *,
                        any_end: bool = False, compressed: bool = True,
                        split_bytes: int | None = None) -> Export:
    """Write ``(LongWritable offset, Text line)`` for every line of
    ``files`` to two SequenceFile outputs.

    Lines end at ``\\n``, with ``any_end`` also at ``\\r\\n`` and at a lone ``\\r``.
    Files are decompressed by their suffix unless ``compressed`` is false.
    ``split_bytes`` limits the size of a split."""
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = jvm.org.apache.hadoop.conf.Configuration(sc._jsc.hadoopConfiguration())
    if not any_end:
        conf.set("textinputformat.record.delimiter", "\n")
    if split_bytes:
        conf.set("mapreduce.input.fileinputformat.split.maxsize", str(split_bytes))
    odd = [f for f in files if ODD_NAME.search(f.rsplit("/", 1)[-1]) or _PATTERN.search(f)
           or not compressed and _CODEC.search(f)]
    folder, copies = plain_copies(spark, odd, compressed) if odd else ("", {})
    read = [*set(files).difference(odd), *(f"{folder}/{name}" for name in copies)]
    given = {fs.path_part(f): f for f in files}

    def source(path: str) -> str:
        path = fs.path_part(path)
        return copies.get(path.rsplit("/", 1)[-1]) or given[path]

    def open_lines(paths: list[str], conf):
        return sc._jsc.newAPIHadoopFile(
            ",".join(paths), _cls(jvm, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat"),
            _cls(jvm, _LONG), _cls(jvm, _TEXT), conf)

    sources = []
    if read:
        sizes = _small_files(spark, read, min(SMALL_FILE, split_bytes or SMALL_FILE))
        small, large = list(sizes), [f for f in read if f not in sizes]
        lines = None
        if small:
            # One split for each file, in the given order.
            whole = jvm.org.apache.hadoop.conf.Configuration(conf)
            whole.set("mapreduce.input.fileinputformat.split.minsize", str(1 << 60))
            whole.set("mapreduce.input.fileinputformat.list-status.num-threads", "1")
            count = max(4 * sc.defaultParallelism, sum(sizes.values()) // PART_BYTES)
            lines = open_lines(small, whole).coalesce(min(len(small), count))
            sources += [[source(small[int(i)]) for i in fs.joined(spark, part.parentsIndices())]
                        for part in lines.rdd().partitions()]
        if large:
            rest = open_lines(large, conf)
            sources += [[source(str(part.serializableHadoopSplit().value().getPath().toString()))]
                        for part in rest.rdd().partitions()]
            lines = lines.union(rest) if lines else rest
        lines.saveAsNewAPIHadoopFile(
            new_api_dir, _cls(jvm, _LONG), _cls(jvm, _TEXT),
            _cls(jvm, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"), conf)
        lines.saveAsHadoopFile(
            old_api_dir, _cls(jvm, _LONG), _cls(jvm, _TEXT),
            _cls(jvm, "org.apache.hadoop.mapred.SequenceFileOutputFormat"))
    return Export(new_api_dir, old_api_dir, sources)


def read_back(spark: SparkSession, export: Export, old_api: bool = False) -> DataFrame:
    """``path, offset, line`` read from one of the two outputs, with one
    trailing carriage return removed from the text."""
    schema, sources = "path string, offset long, line string", export.sources
    if not sources:
        return spark.createDataFrame([], schema)
    folder = export.old_api_dir if old_api else export.new_api_dir
    pattern = "part-{:05d}" if old_api else "part-r-{:05d}"
    # Parts are read whole and in the given order, so a partition's number is its part's.
    pairs = spark.sparkContext.newAPIHadoopFile(
        ",".join(f"{folder}/{pattern.format(i)}" for i in range(len(sources))), _SEQUENCE_INPUT, _LONG, _TEXT,
        conf={"mapreduce.input.fileinputformat.split.minsize": str(1 << 60)})
    named = spark.sparkContext.broadcast(sources)

    def name_rows(i, part):
        files, path = iter(named.value[i]), None
        for offset, line in part:
            if path is None or offset == 0:
                path = next(files)
            yield path, int(offset), line

    rows = pairs.mapPartitionsWithIndex(name_rows)
    return spark.createDataFrame(rows, schema).withColumn("line", strip_cr("line"))
