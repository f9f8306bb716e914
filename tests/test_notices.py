import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sluice.plans import ledger
from sluice.plans import notices as Q
from tests import brute
from tests.oracle import assert_same, bag


def _records(folder):
    df = pd.read_parquet(f"{folder}/notice_records.parquet")
    df["text"] = [None if v is None else bytes(v).decode("utf-8", "replace") for v in df["value"]]
    return df


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_matches_plain_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    recs = _records(folder)
    want5, want4, rej = [], [], []
    for r in recs.itertuples():
        legacy = r.topic == "legacy-notices"
        d = brute.decode(r.text, legacy)
        key = (r.topic, r.partition, r.offset)
        if d is None:
            rej.append(key + (r.text,))
        elif legacy:
            want4.append(key + d)
        else:
            want5.append(key + d)
    assert bag(Q.decoded(spark, folder).collect()) == bag(want5)
    assert bag(Q.decoded_legacy(spark, folder).collect()) == bag(want4)
    assert bag(Q.rejected(spark, folder).collect()) == bag(rej)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_on_decoded_notices_match_plain_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    current, legacy = [], []
    for r in _records(folder).itertuples():
        old = r.topic == "legacy-notices"
        d = brute.decode(r.text, old)
        if d is not None:
            (legacy if old else current).append((r.topic, r.partition, r.offset, *d))

    unskipped = [d for d in current if not d[7]]
    assert 0 < len(unskipped) < len(current)
    assert bag(Q.skip_filtered(spark, folder).collect()) == bag(unskipped)
    widened = [(*d[:3], str(d[3]), *d[4:], False) for d in legacy]
    assert bag(Q.all_notifications(spark, folder).collect()) == bag(current + widened)

    def word(v):
        return "null" if v is None else str(v).lower() if isinstance(v, bool) else str(v)

    assert bag(Q.rendered(spark, folder).collect()) == bag(
        [(*d[:3], ":".join(map(word, d[3:]))) for d in current + legacy])

    files, notices = defaultdict(set), Counter()
    for d in current:
        if d[3] is not None:
            notices[d[3]] += 1
            files[d[3]].update({d[4]} - {None})
    assert bag(Q.task_id_collisions(spark, folder).collect()) == bag(
        [(t, notices[t], len(names)) for t, names in files.items() if len(names) >= 2])

    asked = Counter(int(d[3]) for d in unskipped if d[3] is not None and re.fullmatch("-?[0-9]+", d[3])
                    and -2**63 <= int(d[3]) < 2**63)
    status = pd.read_parquet(f"{folder}/task_status.parquet", dtype_backend="pyarrow")
    logged = Counter(int(t) for t in status["task_id"].dropna())
    assert bag(ledger.notification_ledger_reconcile(spark, folder).collect()) == bag(
        [(t, asked[t], logged[t], "both" if asked[t] and logged[t] else "notice_only" if asked[t] else "ledger_only")
         for t in asked.keys() | logged.keys()])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_partition_load_matches_plain_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    pins = pd.read_parquet(f"{folder}/route_pins.parquet")
    pinned = dict(zip(pins["prefix"], pins["partition"]))
    load = Counter()
    for value in pd.read_parquet(f"{folder}/token_records.parquet")["value"].dropna():
        text = bytes(value).decode("utf-8", "replace")
        load[int(pinned.get(text.split(":")[0], brute.java_hash(text) % (6 - len(pinned)) + len(pinned)))] += 1
    assert bag(Q.partition_load(spark, folder).collect()) == bag(load.items())


def test_notification_examples(spark):
    from pyspark.sql import functions as F
    from sluice.functions.notices import decode, render, NOTICE_FIELDS, LEGACY_FIELDS
    # Payloads made up for the test, including deliberately broken ones.
    rows = [('{"taskId":"0","fileName":"Input-File_10","skipHeader":true,'
             '"hdfsLocation":"HDFS-File-Location_10","skipProcessing":false}',),
            ('{"taskId":7,"fileName":"a"}',), ('{"skipHeader":"true"}',),
            ('{bad',), ('[1]',), ('null',), ('',), ('{"taskId":"1","x":1}',)]
    df = spark.createDataFrame(rows, "p string").select(decode(F.col("p")).alias("d")).select("d.*")
    got = df.where("ok").select(render(NOTICE_FIELDS).alias("r")).collect()
    assert sorted(r.r for r in got) == sorted([
        "0:Input-File_10:true:HDFS-File-Location_10:false", "7:a:false:null:false",
        "null:null:true:null:false"])
    assert df.where("not ok").count() == 5
    legacy = spark.createDataFrame([('{"taskId":0,"fileName":"fileName","skipHeader":true,'
                                     '"hdfsLocation":"hdfsLocation"}',)], "p string")
    out = legacy.select(decode(F.col("p"), True).alias("d")).select("d.*")
    assert out.select(render(LEGACY_FIELDS).alias("r")).first().r == "0:fileName:true:hdfsLocation"


def test_numbers_keep_their_text(spark):
    from sluice.functions.notices import decode
    written = ["1.50", "1e2", "-0", "1E400", "12345678901234567890123"]
    rows = [(f'{{"fileName": "\\"taskId\\": 9", "taskId": 3, "taskId" : {n}}}',) for n in written]
    got = spark.createDataFrame(rows, "p string").select(decode(F.col("p")).alias("d")).collect()
    assert [(r.d.ok, r.d.taskId) for r in got] == [(True, n) for n in written]


def test_strict_mode_fails_on_a_reject(spark):
    from sluice.operators.notices import decode_notifications
    rows = spark.createDataFrame([("t", 0, 7, bytearray(b"{bad"))],
                                 "topic string, partition int, offset long, value binary")
    assert decode_notifications(rows).count() == 0
    with pytest.raises(Exception, match="t/0/7"):
        decode_notifications(rows, strict=True).collect()


def test_encode_round_trip(spark, sf001):
    from pyspark.sql import functions as F
    from sluice.functions.notices import decode
    enc = Q.encoded(spark, sf001)
    back = enc.select("topic", "partition", "offset", decode(F.col("value")).alias("d")) \
        .select("topic", "partition", "offset", "d.*")
    assert back.where("not ok").count() == 0
    assert bag(back.drop("ok").collect()) == bag(Q.decoded(spark, sf001).collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sql_backed(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(Q.payload_text_query(spark, folder), folder, Q.PAYLOAD_TEXT_SQL)
    assert_same(Q.duplicate_notifications(spark, folder), folder, Q.DUPLICATE_NOTIFICATIONS_SQL)
    assert_same(Q.normalize_paths(spark, folder), folder, Q.NORMALIZE_PATHS_SQL)
    assert_same(Q.staging_summary(spark, folder), folder, Q.STAGING_SUMMARY_SQL)
    assert_same(Q.build_notifications(spark, folder), folder, Q.BUILD_NOTIFICATIONS_SQL)
    assert_same(Q.topic_partition_summary(spark, folder), folder, Q.TOPIC_PARTITION_SUMMARY_SQL)
    assert_same(Q.late_notices(spark, folder), folder, Q.LATE_NOTICES_SQL)


def test_route_partitions_rule(spark, sf001):
    feed = pd.read_parquet(f"{sf001}/token_records.parquet")
    pins = dict(pd.read_parquet(f"{sf001}/route_pins.parquet")[["prefix", "partition"]].values)
    k = len(pins)
    want = []
    for r in feed.itertuples():
        if r.value is None:
            continue
        v = bytes(r.value).decode("utf-8", "replace")
        p = v.split(":", 1)[0]
        route = pins[p] if p in pins else brute.java_hash(v) % (6 - k) + k
        want.append((r.topic, r.partition, r.offset, int(route)))
    assert bag(Q.route_partitions(spark, sf001).collect()) == bag(want)


def test_java_hash_examples(spark):
    from pyspark.sql import functions as F
    from sluice.functions.text import java_string_hash
    vals = ["b:1", "c:1", "polygenelubricants", "", "цъьбо", "😀x"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.h for r in df.select(java_string_hash(F.col("v")).alias("h")).collect()]
    assert got == [brute.java_hash(v) for v in vals]
    assert got[:3] == [96025, 96986, -2147483648]


def test_topic_sink_and_publish(spark, sf001):
    routes = {(r.topic, r.partition, r.offset): r.route
              for r in Q.route_partitions(spark, sf001).collect()}
    feed = pd.read_parquet(f"{sf001}/token_records.parquet")
    want = [(bytes(r.value).decode("utf-8", "replace"), routes[(r.topic, r.partition, r.offset)])
            for r in feed.itertuples() if r.value is not None]
    back = Q.topic_sink(spark, sf001).collect()
    assert bag(back) == bag(want)
    pub = Q.publish_notifications(spark, sf001).collect()
    built = Q.build_notifications(spark, sf001).collect()
    decoded = [brute.decode(r.value) for r in pub]
    assert all(d is not None and d[0] is not None for d in decoded)
    assert sorted((d[1], d[2], d[3], d[4]) for d in decoded) == sorted(
        (b.file_name, b.skip_header, b.hdfs_location, b.skip_processing) for b in built)


def test_late_records_across_buckets(spark):
    from sluice.operators.notices import late_records
    rows = [("t", 0, o, f"2026-03-01 00:00:{s:02d}") for o, s in
            [(0, 10), (1, 5), (2, 20), (5, 15), (6, 30), (9, 1)]]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts string") \
        .select("topic", "partition", "offset", F.col("ts").cast("timestamp_ntz").alias("timestamp"))
    got = sorted((r.offset, r.lag_seconds) for r in late_records(df, bucket_size=3).collect())
    assert got == [(1, 5.0), (5, 5.0), (9, 29.0)]
