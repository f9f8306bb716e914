"""One table per schema from a mix of CSV files.

The first line of each file that is not blank names its columns.  All files are read
and written in one job: the rows go as JSON objects into a folder per distinct list of
names, which any JSON reader opens as a table with those columns.  ``schemas`` lists the
folders with their names as they stand in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import csv_fields, fit_fields
from sluice.sources import fs
from sluice.sources.csv import MAX_BROADCAST_FILES
from sluice.sources.text import scan_lines

FILE = "_file"  # the column that holds each row's source
SCHEMAS = "table string, names array<string>, columns array<string>"


def records_by_header(lines: DataFrame, max_files: int | None = None) -> DataFrame:
    """``path, names, values`` for every record of CSV files, from ``path, pos, line``.

    Blank lines do not count.  ``values`` has one text per name: empty and missing
    fields are null, extra ones are left out; an empty name is empty text.  Each file is
    taken by itself.  Under a small ``max_files`` bound the headers are broadcast."""
    filled = lines.where(F.trim("line") != "")
    headers = filled.groupBy("path").agg(F.min("pos").alias("first"), F.min_by("line", "pos").alias("header"))
    headers = headers.select("path", "first", F.transform(
        csv_fields(F.col("header")), lambda name: F.coalesce(name, F.lit(""))).alias("names"))
    if max_files is not None and max_files <= MAX_BROADCAST_FILES:
        headers = F.broadcast(headers)
    fields = filled.join(headers, "path").where(F.col("pos") > F.col("first")).select(
        "path", "names", csv_fields(F.col("line")).alias("fields"))
    return fields.select("path", "names", fit_fields("fields", F.size("names")).alias("values"))


def _columns():
    """Column names of a table.  Where the file's own ones are empty, repeated or taken,
    all columns are called _c0, _c1 and so on."""
    lower = F.transform("names", F.lower)
    unusable = F.array_contains(lower, "") | F.array_contains(lower, FILE) | (
        F.size(F.array_distinct(lower)) < F.size(lower))
    return F.when(unusable, F.transform("names", lambda _, i: F.concat(F.lit("_c"), i.cast("string")))).otherwise(
        F.col("names"))


def load_by_header(spark: SparkSession, files: list[str], out_dir: str) -> None:
    """Write the records of all ``files`` to a table per header in ``out_dir``, which
    must be new.  Files without records add nothing."""
    root = out_dir.rstrip("/")
    records = records_by_header(scan_lines(spark, files), max_files=len(files))
    # Worked out once for each list of names, not for each record.
    (records.select("names").distinct()
     .select(F.sha2(F.to_json("names"), 256).alias("table"), "names", _columns().alias("columns"))
     .write.parquet(f"{root}/schemas"))
    rows = records.join(spark.read.schema(SCHEMAS).parquet(f"{root}/schemas"), "names").select("table", F.to_json(
        F.map_from_arrays(F.concat(F.array(F.lit(FILE)), "columns"), F.concat(F.array("path"), "values"))).alias("value"))
    rows.write.partitionBy("table").text(f"{root}/tables")


def open_table(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    """The table of all files whose header is ``names``, with _file, the source."""
    root = out_dir.rstrip("/")
    found = spark.read.schema(SCHEMAS).parquet(f"{root}/schemas").where(
        F.to_json("names") == F.to_json(F.array(*map(F.lit, names)))).head()
    if found is None:
        raise ValueError(f"no file has the header {names}")
    quoted = ", ".join(f"`{c.replace('`', '``')}` string" for c in [FILE, *found["columns"]])
    return spark.read.schema(quoted).json(f"{root}/tables/table={found['table']}")


def all_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """``path, names, values`` of all tables, read back."""
    root = out_dir.rstrip("/")
    schemas = spark.read.schema(SCHEMAS).parquet(f"{root}/schemas")
    if not any(e.is_dir for e in fs.list_dir(spark, f"{root}/tables")):
        return spark.createDataFrame([], "path string, names array<string>, values array<string>")
    rows = spark.read.schema("value string, table string").text(f"{root}/tables")
    held = rows.join(schemas, "table").withColumn("row", F.from_json("value", "map<string, string>"))
    return held.select(F.col("row")[FILE].alias("path"), "names",
                       F.transform("columns", lambda c: F.try_element_at("row", c)).alias("values"))
