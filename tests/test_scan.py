"""Scanning, cleaning and deduplicating small files written by the test."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from sluice.operators.lines import sort_lines
from sluice.session import fresh_dir
from sluice.sources.text import scan_byte_offsets, scan_lines, scan_plain_lines

STAGED = ["id,n", "2,b", "1,a", "2,b", "id,n", "10,c"]


def _write(folder, name, lines, end="\n", final=True, gz=False):
    data = end.join(lines) + (end if final and lines else "")
    path = os.path.join(folder, name)
    if gz:
        with gzip.open(path, "wb") as f:
            f.write(data.encode())
    else:
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(data)
    return path


@pytest.fixture()
def staging(spark):
    folder = fresh_dir(spark, "staging").replace("file:", "")
    os.makedirs(folder)
    _write(folder, "plain.csv", STAGED)
    _write(folder, "crlf.csv", STAGED, end="\r\n")
    _write(folder, "open end.csv", STAGED, final=False)
    _write(folder, "packed.csv.gz", STAGED, gz=True)
    _write(folder, "header only.csv", ["id,n"])
    _write(folder, "empty.csv", [])
    _write(folder, "other.csv", ["h", "2,b", "ünï", "", "  "])
    return folder


def test_positions_and_offsets(spark, staging):
    rows = scan_lines(spark, staging).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.path), {})[r.pos] = r.line
    assert sorted(by_file) == ["crlf.csv", "header only.csv", "open end.csv", "other.csv",
                               "packed.csv.gz", "plain.csv"]
    for name in ("plain.csv", "crlf.csv", "open end.csv", "packed.csv.gz"):
        assert [by_file[name][i] for i in range(6)] == STAGED
    assert by_file["other.csv"] == {0: "h", 1: "2,b", 2: "ünï", 3: "", 4: "  "}
    assert "empty.csv" not in by_file
    offs = scan_byte_offsets(spark, os.path.join(staging, "plain.csv")).orderBy("offset").collect()
    assert [r.offset for r in offs] == [0, 5, 9, 13, 17, 22]
    crlf = scan_byte_offsets(spark, os.path.join(staging, "crlf.csv")).orderBy("offset").collect()
    assert [r.offset for r in crlf] == [0, 6, 11, 16, 21, 27] and crlf[0].line == "id,n"


def test_many_splits(spark):
    folder = fresh_dir(spark, "big").replace("file:", "")
    os.makedirs(folder)
    lines = [f"{(i * 7919) % 5003:05d} line {i}" for i in range(6000)]
    _write(folder, "big.txt", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = scan_lines(spark, folder)
        got = sorted((r.pos, r.line) for r in df.collect())
        ranked = sort_lines(df.select("path", "line")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    assert got == list(enumerate(lines))
    assert sorted((r.rank, r.line) for r in ranked) == list(enumerate(sorted(lines), 1))


def test_joined_split_table(spark, staging, monkeypatch):
    from sluice.sources import text
    monkeypatch.setattr(text, "MAX_BROADCAST_CHUNKS", 0)
    joined = sorted((r.path, r.pos, r.line) for r in scan_lines(spark, staging).collect())
    monkeypatch.setattr(text, "MAX_BROADCAST_CHUNKS", 200_000)
    plain = sorted((r.path, r.pos, r.line) for r in scan_lines(spark, staging).collect())
    assert joined == plain and len(plain) == 30


def test_joined_rank_table(spark, monkeypatch):
    from pyspark.sql import functions as F

    from sluice.operators import numbering
    df = spark.range(3000).select((F.col("id") % 7).cast("string").alias("path"),
                                  F.format_string("%04d", (F.col("id") * 37) % 1009).alias("line"))
    monkeypatch.setattr(numbering, "MAX_BROADCAST_CHUNKS", 0)
    joined = sorted(map(tuple, sort_lines(df).collect()))
    monkeypatch.setattr(numbering, "MAX_BROADCAST_CHUNKS", 200_000)
    assert joined == sorted(map(tuple, sort_lines(df).collect()))


def test_numbers_are_unique_with_extra_columns(spark):
    from pyspark.sql import functions as F

    from sluice.operators.numbering import number_within
    rows = spark.range(50_000).select((F.col("id") % 3).alias("g"), F.hash("id").alias("k"),
                                      F.col("id").cast("string").alias("extra"))
    got = number_within(rows, "g", [F.col("k")], "n", start=0).groupBy("g").agg(
        F.count("*").alias("rows"), F.countDistinct("n").alias("numbers"), F.max("n").alias("last"))
    for r in got.collect():
        assert r["rows"] == r["numbers"] == r["last"] + 1


def test_small_files_are_read_once_and_as_line_by_line(spark):
    folder = fresh_dir(spark, "small").replace("file:", "")
    os.makedirs(folder)
    # Made up for this test, damaged text included.
    texts = {"end.txt": b"a\n\nb\r\n\n", "open.txt": b"a\nb", "blank.txt": b"\n", "mark.txt": b"\xef\xbb\xbfa\nb\n",
             "only mark.txt": b"\xef\xbb\xbf", "damaged.txt": b"x\xff\n\xc3y\r\n\nz", "cr.txt": b"a\rb\n"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(text)
    for name, text in {"empty.txt.gz": b"", "packed.txt.gz": b"p\n\nq\n"}.items():
        with gzip.open(os.path.join(folder, name), "wb") as out:
            out.write(text)
        texts[name] = text
    lines = scan_lines(spark, folder, keep_cr=True)
    bare = F.hex(F.col("line").cast("binary")).alias("line")
    found = lines.select("path", "pos", bare).collect()
    want = {(name, pos, line.hex().upper()) for name, text in texts.items()
            for pos, line in enumerate(text.removeprefix(b"\xef\xbb\xbf").removesuffix(b"\n").split(b"\n"))
            if text not in (b"", b"\xef\xbb\xbf")}
    assert {(os.path.basename(r.path), r.pos, r.line) for r in found} == want and len(found) == len(want)
    by_line = scan_plain_lines(spark, folder, keep_cr=True).select("path", bare).collect()
    assert sorted((r.path, r.line) for r in found) == sorted((r.path, r.line) for r in by_line)
    assert lines._jdf.queryExecution().executedPlan().toString().count("FileScan text") == 1


def test_lines_carry_the_first_line_of_their_file(spark, staging, monkeypatch):
    from sluice.sources import text
    wanted = [(os.path.basename(r.path), r.pos, r.line) for r in scan_lines(spark, staging).collect()]
    first = {name: line for name, pos, line in wanted if pos == 0}
    wanted = sorted((*row, first[row[0]]) for row in wanted)
    for most in (text.WHOLE_BYTES, 10):  # read whole, and line by line
        monkeypatch.setattr(text, "WHOLE_BYTES", most)
        rows = scan_lines(spark, staging, with_header=True).collect()
        assert sorted((os.path.basename(r.path), r.pos, r.line, r.header) for r in rows) == wanted
