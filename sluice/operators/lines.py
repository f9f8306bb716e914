"""Per-file operations on tables of lines.

Input frames have a file column (``path``), a position column (``line_no``
for stored lines, ``pos`` for scanned files) and ``line``.  A file's first
line is its line with the smallest position.  Joins that compare lines to a
file's header use ``(path, line)`` or ``(path, position)`` as the key, so a
file holding a large share of all lines is spread across tasks; per-file
aggregates rely on partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import SPACE, first_token, split_field, split_tokens, strip_cr
from sluice.operators.numbering import number_within


def first_lines(lines: DataFrame, pos: str = "line_no") -> DataFrame:
    """``path, line``: each file's first physical line (its header).

    The smallest position per file is a hash aggregate over a long; the
    line itself is fetched with a semi join on ``(path, position)``, so no
    sort of all lines is needed and a large file does not land in one task.
    """
    return (lines.join(first_positions(lines, pos), ["path", pos], "left_semi")
            .select("path", "line").distinct())


def first_positions(lines: DataFrame, pos: str = "line_no") -> DataFrame:
    return lines.groupBy("path").agg(F.min(pos).alias(pos))


def drop_header_by_value(lines: DataFrame, pos: str = "line_no") -> DataFrame:
    """Every line except those equal to the file's first line."""
    return lines.join(first_lines(lines, pos), ["path", "line"], "left_anti")


def drop_header_by_position(lines: DataFrame, pos: str = "line_no") -> DataFrame:
    """Every line except the file's first one; later copies stay."""
    return lines.join(first_positions(lines, pos), ["path", pos], "left_anti")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``path, line``: exact whole-line dedup within each file."""
    return lines.select("path", "line").distinct()


def stable_distinct_lines(lines: DataFrame, pos: str = "line_no") -> DataFrame:
    """``path, line, first_line_no``: each distinct line with the position of
    its first occurrence; ordering by that position keeps input order."""
    return lines.groupBy("path", "line").agg(F.min(pos).alias("first_line_no"))


def sort_lines(lines: DataFrame) -> DataFrame:
    """``path, rank, line``: each file's lines ranked 1, 2, ... in ascending
    UTF-8 byte order of the line."""
    return number_within(lines.select("path", "line"), "path", [F.col("line")], "rank") \
        .select("path", "rank", "line")


def sort_key_field(line) -> object:
    """Second comma-separated field (quotes ignored, trailing empty fields
    removed); null when the line has fewer than two fields."""
    return split_field(line, 1, ",")


def sort_by_field(lines: DataFrame) -> DataFrame:
    """``path, rank, line``: ranked by the second comma field (missing
    first), ties by the whole line."""
    keyed = lines.select("path", "line", sort_key_field(F.col("line")).alias("_key"))
    return number_within(keyed, "path", [F.col("_key").asc_nulls_first(), F.col("line")],
                         "rank").select("path", "rank", "line")


def union_all(lines: DataFrame, pos: str = "line_no") -> DataFrame:
    """``path, section, line_no, line``: each file's first line (section 0)
    followed by its header-free body (section 1), duplicates kept."""
    first = lines.join(first_positions(lines, pos), ["path", pos], "left_semi")
    body = drop_header_by_value(lines, pos)
    return (first.select("path", F.lit(0).alias("section"), F.col(pos).alias("line_no"), "line")
            .unionByName(body.select("path", F.lit(1).alias("section"),
                                     F.col(pos).alias("line_no"), "line")))


def clean_for_publish(lines: DataFrame, pos: str = "pos") -> DataFrame:
    """``path, section, line``: the header (section 0) and the distinct lines
    not equal to it (section 1).  Sorting by ``(section, line)`` gives the
    published order; applying it again to its own output changes nothing.

    One hash aggregate over ``(path, line)`` both removes duplicates and
    marks the pair that holds the file's first line: that pair is the
    header, every other pair is body.  The input is read once for it."""
    pairs = lines.groupBy("path", "line").agg(F.max(F.col(pos) == 0).alias("_header"))
    return pairs.select("path", F.when(F.col("_header"), 0).otherwise(1).alias("section"),
                        "line")


def key_by_first_token(lines: DataFrame, pos: str = "line_no") -> DataFrame:
    """``path, <pos>, first_token, line``."""
    return lines.select("path", pos, first_token("line").alias("first_token"), "line")


def file_profile(lines: DataFrame, pos: str = "pos") -> DataFrame:
    """``path, header, line_count, distinct_count`` per file.

    Counting per ``(path, line)`` first (a hash aggregate that spreads a
    large file) gives both counts and marks the header pair."""
    pairs = lines.groupBy("path", "line").agg(F.count(F.lit(1)).alias("_n"),
                                              F.max(F.col(pos) == F.lit(0)).alias("_first"))
    counts = pairs.groupBy("path").agg(F.sum("_n").alias("line_count"),
                                       F.count(F.lit(1)).alias("distinct_count"))
    header = pairs.where("_first").select("path", F.col("line").alias("header"))
    return counts.join(header, "path", "left").select("path", "header", "line_count",
                                                      "distinct_count")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """``path, line, occurrences`` for lines seen at least twice in a file."""
    return (lines.groupBy("path", "line").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= 2))


def shared_lines(lines: DataFrame) -> DataFrame:
    """``line, files, occurrences`` for lines found in two or more files.
    Counting per ``(line, path)`` first keeps a very common line cheap."""
    per_file = lines.groupBy("line", "path").agg(F.count(F.lit(1)).alias("_n"))
    return (per_file.groupBy("line").agg(F.count(F.lit(1)).alias("files"),
                                         F.sum("_n").alias("occurrences"))
            .where(F.col("files") >= 2))


def files_by_header(lines: DataFrame, pos: str = "line_no") -> DataFrame:
    """``header, files, lines``: files grouped by their header line with one
    trailing carriage return removed."""
    counts = lines.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    per_file = counts.join(first_lines(lines, pos).withColumnRenamed("line", "_h"), "path")
    return (per_file.groupBy(strip_cr("_h").alias("header"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("_n").alias("lines")))


def tokenize(lines: DataFrame, pos: str = "line_no", delimiter: str = SPACE) -> DataFrame:
    """``path, <pos>, token_no, token``: one row per token of each line."""
    return lines.select("path", pos, F.posexplode(split_tokens("line", delimiter))
                        .alias("token_no", "token"))
