"""Text files as tables of lines with their position in the file.

``scan_lines`` reads any mix of plain and compressed text files (the codec is
chosen by file suffix) and numbers each file's lines from 0.  A small file is
read as one text and cut into lines, so a folder of many small files is read
once.  Lines of larger files are tagged with the split they came from and a
per-partition row id taken directly on the scan; a small table of per-split line
counts, summed in split order within each file, turns those ids into file
positions.  The big side is never shuffled by file, so one huge file does not
become one huge task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.text import strip_cr
from sluice.sources import fs
from sluice.sources.plain_names import READABLE, readable_paths, restore_paths


def decoded_file_path() -> Column:
    """The scanned file's URI with percent escapes undone (``+`` kept)."""
    path = F.col("_metadata.file_path")
    return F.when(F.contains(path, F.lit("%")), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)


def open_text(spark: SparkSession, paths, recursive: bool = False) -> tuple[DataFrame, dict[str, str]]:
    """The raw scan of exactly the named files and folders, with lines ending at
    ``\\n``, and the file that each copy in it stands for (see ``plain_names``)."""
    paths, originals = readable_paths(spark, [paths] if isinstance(paths, str) else list(paths), recursive)
    return _read(spark, paths, recursive, lineSep="\n"), originals


def _read(spark: SparkSession, paths: list[str], recursive: bool, kind: str = "text", **options) -> DataFrame:
    reader = spark.read.format(kind).options(**options)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    else:
        reader = reader.option("pathGlobFilter", READABLE)
    return _look_up(spark, lambda: reader.load(paths))


# By default every file that is named by itself is looked up by a task of its own.
_LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _look_up(spark: SparkSession, read) -> DataFrame:
    """``read()`` with the named files shared out to a few tasks for each core."""
    before = spark.conf.get(_LOOKUP_TASKS)
    spark.conf.set(_LOOKUP_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        return read()
    finally:
        spark.conf.set(_LOOKUP_TASKS, before)


# Plain files up to WHOLE_BYTES are read as one text each, and gzip files up to
# WHOLE_GZIP_BYTES, which hold about a thousand times as many bytes at most.
WHOLE_BYTES, WHOLE_GZIP_BYTES = 4 << 20, 64 << 10
_PACKED = r"\.(gz|bz2|deflate|lz4|snappy|zst|zstd)$"


def _is_small() -> Column:
    """Whether a scanned file is read as one text.  As this asks only for facts about
    files, Spark opens no others."""
    name, size = F.col("_metadata.file_name"), F.col("_metadata.file_size")
    return F.when(name.endswith(".gz"), size <= WHOLE_GZIP_BYTES).otherwise(
        (size <= WHOLE_BYTES) & ~name.rlike(_PACKED))


def _small_texts(spark: SparkSession, paths: list[str], recursive: bool) -> DataFrame:
    """``path, _text`` of the files that are read as one text.  Plain ones are read as
    bytes, as the reader of texts takes several times as long for each file it opens."""
    packed, path = F.col("_metadata.file_name").endswith(".gz"), decoded_file_path().alias("path")
    plain = _read(spark, paths, recursive, "binaryFile").where(_is_small() & ~packed)
    gzipped = _read(spark, paths, recursive, wholetext=True).where(_is_small() & packed)
    texts = plain.select(path, F.col("content").cast("string").alias("value")).unionByName(gzipped.select(path, "value"))
    # The reader of lines leaves out a byte order mark too.
    text = F.when(F.startswith("value", F.lit("\ufeff")), F.substr("value", F.lit(2))).otherwise(F.col("value"))
    return texts.select("path", text.alias("_text")).where(F.col("_text") != "")


def cut_lines(text) -> Column:
    """The lines of a text, each ended by ``\\n`` but perhaps the last.  Bytes that are
    not UTF-8 stay as they are."""
    body = F.when(F.endswith(text, F.lit("\n")), F.substr(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    # A split goes through decoded text, where other bytes would be lost.
    raw = F.split(F.decode(text.cast("binary"), "ISO-8859-1"), "\n", -1)
    raw = F.when(F.get(raw, F.size(raw) - 1) == "", F.slice(raw, F.lit(1), F.size(raw) - 1)).otherwise(raw)
    return F.when(F.is_valid_utf8(text), F.split(body, "\n", -1)).otherwise(
        F.transform(raw, lambda line: F.encode(line, "ISO-8859-1").cast("string")))


def _join_header(lines: DataFrame, files: int) -> DataFrame:
    first = lines.where(F.col("pos") == 0).select("path", F.col("line").alias("header"))
    return lines.join(F.broadcast(first) if files <= MAX_BROADCAST_CHUNKS else first, "path")


def numbered_lines(spark: SparkSession, paths, recursive: bool = False, keep_cr: bool = False,
                   any_end: bool = False, with_header: bool = False) -> tuple[DataFrame, dict[str, str]]:
    """``scan_lines`` before copies get the path of the file that they stand for, and
    that file for each copy."""
    paths, originals = readable_paths(spark, [paths] if isinstance(paths, str) else list(paths), recursive)
    scan = _read(spark, paths, recursive, **({} if any_end else {"lineSep": "\n"}))
    large = scan if any_end else scan.where(~_is_small())
    splits = large.rdd.getNumPartitions()
    raw = large.select(decoded_file_path().alias("path"), F.col("_metadata.file_block_start").alias("_block"), "value")
    # Every partition holds whole splits, and a file adds at most one split boundary to each.
    files = fs.count_input_files(scan)
    lines = lines_with_positions(raw, keep_cr, files + splits)
    if any_end:
        return (_join_header(lines, files) if with_header else lines), originals
    first = F.substring_index("_text", "\n", 1)
    small = (_small_texts(spark, paths, recursive)
             .select("path", (first if keep_cr else strip_cr(first)).alias("header"), "_text")
             .select("path", "header", F.posexplode(cut_lines(F.col("_text"))).alias("pos", "line"))
             .select("path", F.col("pos").cast("long").alias("pos"), "line" if keep_cr else strip_cr("line").alias("line"),
                     *(["header"] if with_header else [])))
    if with_header and splits:
        lines = _join_header(lines, files)
    return (small.unionByName(lines) if splits else small), originals


def scan_lines(spark: SparkSession, paths, *, recursive: bool = False,
               keep_cr: bool = False, any_end: bool = False, with_header: bool = False) -> DataFrame:
    """Lines of text files: ``path string, pos long, line string``, and ``with_header``
    also the first line of the file that each line is from.

    Lines end at ``\\n``; one trailing ``\\r`` is removed unless ``keep_cr``.  With
    ``any_end`` they end at ``\\r\\n`` and at a lone ``\\r`` too.
    ``pos`` is the 0-based position of the line in its file and does not
    depend on how the files are split for reading.
    """
    return restore_paths(*numbered_lines(spark, paths, recursive, keep_cr, any_end, with_header))


# Split tables up to this many rows are shipped whole to every task.
MAX_BROADCAST_CHUNKS = 200_000


def lines_with_positions(raw: DataFrame, keep_cr: bool = False,
                         bound: int | None = None) -> DataFrame:
    """Positions for a text scan ``path, _block, value`` (also a micro-batch
    of a text stream).  Must be applied directly on the scan.  ``bound``
    caps the number of splits; when it is small the per-split table is
    broadcast so the lines are never shuffled, otherwise they are joined
    with it on ``(path, split)``, a key no larger than one split."""
    tagged = raw.select("path", "_block", F.monotonically_increasing_id().alias("_rid"), "value")
    chunks = (tagged.groupBy("path", "_block")
              .agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    line = F.col("value") if keep_cr else strip_cr("value")
    pos = (F.col("_base") + F.col("_rid") - F.col("_first")).alias("pos")
    small = chunks.select("path", "_block", "_first", "_base")
    if bound is not None and bound <= MAX_BROADCAST_CHUNKS:
        small = F.broadcast(small)
    return tagged.join(small, ["path", "_block"]).select("path", pos, line.alias("line"))


def scan_plain_lines(spark: SparkSession, paths, *, recursive: bool = False,
                     keep_cr: bool = False) -> DataFrame:
    """Lines without positions (``path, line``): one pass, no join.  Use when
    order does not matter, as for counts and set operations."""
    line = F.col("value") if keep_cr else strip_cr("value")
    scan, originals = open_text(spark, paths, recursive)
    return restore_paths(scan.select(decoded_file_path().alias("path"), line.alias("line")), originals)


def scan_byte_offsets(spark: SparkSession, paths, *, recursive: bool = False) -> DataFrame:
    """Lines keyed by the byte offset where they start:
    ``path string, offset long, line string``.

    Offsets are counted on the raw line (a ``\\r`` included) plus one byte
    for the ``\\n``; the returned text has one trailing ``\\r`` removed.  The
    same split-wise prefix sums as ``scan_lines`` are used, over bytes.
    """
    scan, originals = open_text(spark, paths, recursive)
    tagged = scan.select(
        decoded_file_path().alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        F.col("value"),
        (F.octet_length("value") + 1).alias("_bytes"))
    # Bytes before each line inside its split, then the bytes of all earlier
    # splits of the same file.
    within = Window.partitionBy("path", "_block").orderBy("_rid").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = tagged.groupBy("path", "_block").agg(F.sum("_bytes").alias("_size"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_base", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    inner = tagged.withColumn("_in", F.coalesce(F.sum("_bytes").over(within), F.lit(0)))
    return restore_paths(
        inner.join(chunks.select("path", "_block", "_base"), ["path", "_block"])
        .select("path", (F.col("_base") + F.col("_in")).cast("long").alias("offset"),
                strip_cr("value").alias("line")), originals)
