"""Property tests: generated inputs against plain statements of the rules."""

import json
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.notices import decode, encode
from sluice.functions.text import SPACE, WHITESPACE, split_tokens
from sluice.operators.bags import subtract
from tests.oracle import bag

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def regex_split(text, pattern):
    """Split with no limit: trailing empty tokens dropped; the empty string
    gives one empty token."""
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINES = st.lists(st.text(alphabet=" a\tb,:\x0bé\r", max_size=12), min_size=1, max_size=30)


@SETTINGS
@given(LINES)
def test_split_matches_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: (r.a, r.b) for r in df.select(
        "i", split_tokens(F.col("s"), SPACE).alias("a"),
        split_tokens(F.col("s"), WHITESPACE).alias("b")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == (regex_split(s, " "), regex_split(s, "[ \t\n\x0b\f\r]"))


VALUES = st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=25)


@SETTINGS
@given(VALUES, VALUES)
def test_subtract_keeps_left_repeats(spark, left, right):
    l_df = spark.createDataFrame([(x,) for x in left], "x int")
    r_df = spark.createDataFrame([(x,) for x in right], "x int")
    want = [(x,) for x in left if x not in right]
    assert bag(subtract(l_df, r_df).collect()) == bag(want)


TEXT = st.one_of(st.none(), st.text(max_size=8))


@SETTINGS
@given(st.lists(st.tuples(TEXT, TEXT, st.booleans(), TEXT, st.booleans()), min_size=1, max_size=10))
def test_encode_then_decode_is_identity(spark, rows):
    df = spark.createDataFrame(rows, "taskId string, fileName string, skipHeader boolean, "
                                     "hdfsLocation string, skipProcessing boolean")
    enc = df.select("*", encode().alias("value"))
    back = enc.select("*", decode(F.col("value")).alias("d")).collect()
    for r in back:
        assert r.d.ok
        assert (r.d.taskId, r.d.fileName, r.d.skipHeader, r.d.hdfsLocation, r.d.skipProcessing) == \
            (r.taskId, r.fileName, r.skipHeader, r.hdfsLocation, r.skipProcessing)
        assert set(json.loads(r.value)) == {"taskId", "fileName", "skipHeader", "hdfsLocation",
                                            "skipProcessing"}


def _python_nodes(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [n for n in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                        "FlatMapGroupsInPandas") if n in plan]


def test_plans_stay_in_the_jvm(spark, sf001):
    from sluice.plans import bags, ledger, notices, staged
    for fn in (staged.sort_lines, staged.tokenize, staged.union_all, notices.decoded,
               notices.rejected, notices.route_partitions, notices.all_notifications,
               bags.set_algebra_report, ledger.task_outcomes):
        assert _python_nodes(fn(spark, sf001)) == [], fn.__name__


FIELD = st.text(alphabet='ab ,"\té', max_size=6)


@SETTINGS
@given(st.lists(st.lists(FIELD, min_size=1, max_size=5), min_size=1, max_size=15))
def test_csv_fields_round_trip(spark, records):
    import csv
    import io

    from sluice.functions.text import csv_fields
    lines = []
    for rec in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(rec)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: r.f for r in df.select("i", csv_fields(F.col("s")).alias("f")).collect()}
    for i, rec in enumerate(records):
        want = [v if v != "" else None for v in rec]
        if lines[i] == "":
            want = [None]
        assert got[i] == want, (lines[i], got[i], want)


@SETTINGS
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_string_hash_matches_rule(spark, values):
    from sluice.functions.text import java_string_hash
    from tests import brute
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.h for r in df.select("i", java_string_hash(F.col("v")).alias("h")).collect()}
    assert all(got[i] == brute.java_hash(v) for i, v in enumerate(values))
