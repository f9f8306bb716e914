"""Column expressions on small hand-made rows, odd cases included."""

from pyspark.sql import functions as F
from sluice.functions.text import (COLON, SPACE, WHITESPACE, base_name, csv_fields, drop_gz_suffix, first_token,
                                   fit_fields, split_tokens, strip_cr)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_space_split_rule(spark):
    lines = ["a b", "a  b", " a", "a  ", "", " ", "a\tb", None]
    got = _one(spark, lines, lambda c: split_tokens(c, SPACE))
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"], None]
    keys = _one(spark, lines[:-1], first_token)
    assert keys == ["a", "a", "", "a", "", "", "a\tb"]


def test_colon_and_whitespace_split(spark):
    assert _one(spark, ["a:b:a", "::", "a::b:", ":a"], lambda c: split_tokens(c, COLON)) == [
        ["a", "b", "a"], [], ["a", "", "b"], ["", "a"]]
    assert _one(spark, ["a\tb c\x0bd", "a\r\n", "\n"], lambda c: split_tokens(c, WHITESPACE)) == [
        ["a", "b", "c", "d"], ["a"], []]


def test_csv_fields(spark):
    # CSV lines made up for the test.
    lines = ['1,a', '1,"a"', '2,', '2,""', '3,"x,y"', '4,"say ""hi"""', '5,"q"  ,z', 'a,,b,']
    assert _one(spark, lines, csv_fields) == [
        ["1", "a"], ["1", "a"], ["2", None], ["2", None], ["3", "x,y"], ["4", 'say "hi"'],
        ["5", "q  ", "z"], ["a", None, "b", None]]


def test_long_csv_field_and_long_blank_line(spark):
    # A megabyte of doubled quotes and commas, made up for the test.
    inner = 'a,""b""' * 150_000
    assert _one(spark, [f'1,"{inner}",z'], csv_fields) == [["1", inner.replace('""', '"'), "z"]]
    assert _one(spark, ["a" + " " * 100_000 + "b  "], lambda c: F.size(split_tokens(c, SPACE))) == [100_001]


def test_names_and_line_ends(spark):
    assert _one(spark, ["a/b c", "a/", "b", "", None], base_name) == ["b c", "", "b", "", None]
    assert _one(spark, ["a.gz", "a.GZ", ".gz", "agz", "a.gz.csv", None], drop_gz_suffix) == [
        "a", "a", "", "agz", "a.gz.csv", None]
    assert _one(spark, ["a\r", "a\r\r", "ö\r", "\ra", "\r", "", None], strip_cr) == [
        "a", "a\r", "ö", "\ra", "", "", None]


def test_fields_are_cut_or_padded_and_parsed_once_for_each_line(spark):
    # CSV lines made up for the test.
    rows = spark.createDataFrame([("a,b,c", 2), ('"x,y"', 3), ("a", 0)], "line string, k int").repartition(1)
    fitted = rows.select(csv_fields(F.col("line")).alias("f"), "k").select(fit_fields("f", "k").alias("v"))
    assert sorted((r["v"] for r in fitted.collect()), key=len) == [[], ["a", "b"], ["x,y", None, None]]
