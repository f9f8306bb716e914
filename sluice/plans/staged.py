"""Table-level queries over the stored lines of staged files.

Each function takes a session and the folder holding the tables and returns
a DataFrame; the ``*_SQL`` constants beside them state the same results in
DuckDB SQL over those tables and serve as their tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import base_name
from sluice.operators import lines as L
from sluice.plans.clean import published_name
from sluice.session import fresh_dir
from sluice.sinks.single_file import publish_single_files
from sluice.sources.tables import read_table
from sluice.sources.text import scan_lines


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_lines").select("path", "line_no", "line")


def first_line(spark: SparkSession, root: str) -> DataFrame:
    """Each file's first physical line."""
    return L.first_lines(_staged(spark, root))


FIRST_LINE_SQL = """
SELECT path, arg_min(line, line_no) AS line FROM staged_lines GROUP BY path
"""


def drop_header_by_value(spark: SparkSession, root: str) -> DataFrame:
    """Lines that differ from their file's first line."""
    return L.drop_header_by_value(_staged(spark, root)).select("path", "line_no", "line")


DROP_HEADER_BY_VALUE_SQL = """
WITH h AS (SELECT path, arg_min(line, line_no) AS header FROM staged_lines GROUP BY path)
SELECT s.path, s.line_no, s.line FROM staged_lines s JOIN h ON s.path = h.path
WHERE s.line <> h.header
"""


def drop_header_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Every line but each file's first."""
    return L.drop_header_by_position(_staged(spark, root)).select("path", "line_no", "line")


DROP_HEADER_BY_POSITION_SQL = """
WITH h AS (SELECT path, min(line_no) AS first_no FROM staged_lines GROUP BY path)
SELECT s.path, s.line_no, s.line FROM staged_lines s JOIN h ON s.path = h.path
WHERE s.line_no <> h.first_no
"""


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines of each file."""
    return L.distinct_lines(_staged(spark, root))


DISTINCT_LINES_SQL = "SELECT DISTINCT path, line FROM staged_lines"


def stable_distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines of each file with the position of their first copy."""
    return L.stable_distinct_lines(_staged(spark, root))


STABLE_DISTINCT_LINES_SQL = """
SELECT path, line, min(line_no) AS first_line_no FROM staged_lines GROUP BY path, line
"""


def sort_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each file's lines ranked in byte order."""
    return L.sort_lines(_staged(spark, root))


SORT_LINES_SQL = """
SELECT path, row_number() OVER (PARTITION BY path ORDER BY line) AS rank, line
FROM staged_lines
"""


def sort_by_field(spark: SparkSession, root: str) -> DataFrame:
    """Each file's lines ranked by their second comma field, then the line."""
    return L.sort_by_field(_staged(spark, root))


SORT_BY_FIELD_SQL = """
SELECT path,
       row_number() OVER (PARTITION BY path ORDER BY
           list_extract(string_split(rtrim(line, ','), ','), 2) ASC NULLS FIRST, line) AS rank,
       line
FROM staged_lines
"""


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Header rows (section 0) and header-free bodies (section 1)."""
    return L.union_all(_staged(spark, root))


UNION_ALL_SQL = """
WITH h AS (SELECT path, min(line_no) AS first_no, arg_min(line, line_no) AS header
           FROM staged_lines GROUP BY path)
SELECT s.path, 0 AS section, s.line_no, s.line FROM staged_lines s JOIN h
  ON s.path = h.path AND s.line_no = h.first_no
UNION ALL
SELECT s.path, 1 AS section, s.line_no, s.line FROM staged_lines s JOIN h
  ON s.path = h.path WHERE s.line <> h.header
"""


def key_by_first_token(spark: SparkSession, root: str) -> DataFrame:
    """Each line keyed by the text before its first space."""
    return L.key_by_first_token(_staged(spark, root))


KEY_BY_FIRST_TOKEN_SQL = """
SELECT path, line_no, split_part(line, ' ', 1) AS first_token, line FROM staged_lines
"""


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per space-separated token of every line."""
    return L.tokenize(_staged(spark, root))


TOKENIZE_SQL = """
WITH t AS (
  SELECT path, line_no,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM staged_lines)
SELECT path, line_no, (i - 1)::INTEGER AS token_no, toks[i] AS token
FROM t, range(1, len(toks) + 1) r(i)
"""


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines seen more than once in a file, with their counts."""
    return L.duplicate_lines(_staged(spark, root))


DUPLICATE_LINES_SQL = """
SELECT path, line, count(*) AS occurrences FROM staged_lines GROUP BY path, line
HAVING count(*) >= 2
"""


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines found in more than one file."""
    return L.shared_lines(_staged(spark, root))


SHARED_LINES_SQL = """
SELECT line, count(DISTINCT path) AS files, count(*) AS occurrences FROM staged_lines
GROUP BY line HAVING count(DISTINCT path) >= 2
"""


def files_by_header(spark: SparkSession, root: str) -> DataFrame:
    """Files grouped by header line."""
    return L.files_by_header(_staged(spark, root))


FILES_BY_HEADER_SQL = """
WITH f AS (SELECT path, arg_min(line, line_no) AS h, count(*) AS n FROM staged_lines GROUP BY path)
SELECT regexp_replace(h, '\\r$', '') AS header, count(*) AS files, sum(n) AS lines
FROM f GROUP BY 1
"""


def single_file_sink(spark: SparkSession, root: str, target_dir: str | None = None) -> DataFrame:
    """Publish each staged path as one file of its lines in order, named by
    its base name without .gz, and return ``name, pos, line`` read back."""
    target = target_dir or fresh_dir(spark, "single-files")
    lines = _staged(spark, root).withColumn("name", published_name(F.col("path")))
    clash = (lines.select("path", "name").distinct().groupBy("name").count()
             .where("count > 1").limit(1).collect())
    if clash:
        raise ValueError(f"two staged paths publish as {clash[0]['name']!r}")
    manifest = publish_single_files(spark, lines, target, name_col="name", order_cols=["line_no"])
    targets = [r["target"] for r in manifest.where("published").collect()]
    return (scan_lines(spark, targets, keep_cr=True)
            .select(base_name(F.col("path")).alias("name"), "pos", "line"))


SINGLE_FILE_SINK_SQL = """
SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '\\.[gG][zZ]$', '') AS name,
       row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS pos, line
FROM staged_lines
"""


def listing_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Compare the staging listing with the lines actually staged: one row
    per path found in either, with its listed type and size, its line count
    and byte size (each line plus its newline), and whether it appears in
    the listing only, in the lines only, or in both.  The listing is a
    snapshot, so drift between the two shows files that arrived or left
    while it was taken."""
    listing = read_table(spark, root, "staged_files").select(
        "path", "is_dir", F.col("length").alias("listed_length"))
    lines = _staged(spark, root).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("line_bytes"))
    j = listing.join(lines, "path", "full")
    state = (F.when(F.col("listed_length").isNotNull() & F.col("lines").isNotNull(), "both")
             .when(F.col("lines").isNotNull(), "lines_only").otherwise("listing_only"))
    return j.select("path", "is_dir", "listed_length",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("line_bytes", F.lit(0)).cast("long").alias("line_bytes"),
                    state.alias("state"))


LISTING_RECONCILE_SQL = """
WITH l AS (SELECT path, count(*) AS lines, sum(octet_length(encode(line)) + 1) AS line_bytes
           FROM staged_lines GROUP BY path)
SELECT coalesce(f.path, l.path) AS path, f.is_dir, f.length AS listed_length,
       coalesce(l.lines, 0) AS lines, coalesce(l.line_bytes, 0) AS line_bytes,
       CASE WHEN f.path IS NOT NULL AND l.path IS NOT NULL THEN 'both'
            WHEN l.path IS NOT NULL THEN 'lines_only' ELSE 'listing_only' END AS state
FROM staged_files f FULL OUTER JOIN l ON f.path = l.path
"""
