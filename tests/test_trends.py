"""Hourly token trends do not depend on the order in which records arrive."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.session import fresh_dir
from sluice.sources import fs
from sluice.sources.topics import read_topic_stream
from sluice.streaming import trends

# Word-feed values made up for the test: minutes after midnight, value.
RECORDS = [(0, "a:b:a"), (59, "b:c::"), (60, "a"), (1, "z:z:z:z"), (61, None), (5, ""), (62, "b:b:é:x"), (3, ":::")]


def expected(top):
    counts = {}
    for minute, value in RECORDS:
        for token in [] if value is None else [""] if value == "" else value.rstrip(":").split(":") if value.strip(":") else []:
            counts.setdefault(dt.datetime(2026, 3, 8, 1 + minute // 60), Counter())[token] += 1
    return {(hour, i + 1, token, n) for hour, own in counts.items()
            for i, (token, n) in enumerate(sorted(own.items(), key=lambda x: (-x[1], x[0].encode()))[:top])}


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5, 6, 7], [7, 2, 6, 5, 0, 4, 3, 1]])
def test_late_records_change_their_hour(spark, order):
    archive, out, checkpoint = (fresh_dir(spark, f"trend-{x}") for x in ("topic", "out", "checkpoint"))
    fs.mkdirs(spark, archive)
    for half in (order[:4], order[4:]):  # the stream restarts in between
        for i in half:
            minute, value = RECORDS[i]
            at = dt.datetime(2026, 3, 8, 1, 0, 0, 1) + dt.timedelta(minutes=minute)
            row = [("word-feed", 0, i, at, 0, None, None if value is None else value.encode())]
            (spark.createDataFrame(row, "topic string, partition int, offset long, timestamp timestamp_ntz, "
                                        "timestamp_type int, key binary, value binary")
             .coalesce(1).write.mode("append").parquet(archive))
        query = trends.trending_tokens(read_topic_stream(spark, archive_path=archive), out, checkpoint, top=3,
                                       trigger={"availableNow": True})
        query.awaitTermination()
        assert query.exception() is None
    assert set(map(tuple, trends.latest_trends(spark, out).collect())) == expected(3)
    replayed = trends.top_tokens(spark.read.parquet(f"{out}/counts").where(F.col("batch_id") >= 0), 3)
    assert set(map(tuple, replayed.collect())) == expected(3)
