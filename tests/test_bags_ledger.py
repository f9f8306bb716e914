import pytest

from sluice.plans import bags, ledger
from tests.oracle import assert_same

CASES = [
    ("squares_cubes", bags.squares_cubes, bags.SQUARES_CUBES_SQL),
    ("union_distinct", bags.union_distinct, bags.UNION_DISTINCT_SQL),
    ("intersect", bags.intersect, bags.INTERSECT_SQL),
    ("subtract", bags.subtract, bags.SUBTRACT_SQL),
    ("set_algebra_report", bags.set_algebra_report, bags.SET_ALGEBRA_REPORT_SQL),
    ("task_outcomes", ledger.task_outcomes, ledger.TASK_OUTCOMES_SQL),
    ("status_append", ledger.status_append, ledger.STATUS_APPEND_SQL),
    ("status_update", ledger.status_update, ledger.STATUS_UPDATE_SQL),
    ("latest_status", ledger.latest_status, ledger.LATEST_STATUS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, fn, sql):
    for folder in (sf001, odd):
        assert_same(fn(spark, folder), folder, sql)


def test_small_bags(spark):
    from sluice.operators import bags as B
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "x int")
    right = spark.createDataFrame([(2,), (None,)], "x int")
    assert sorted(r.x for r in B.subtract(left, right).collect()) == [1, 1]
    demo = spark.createDataFrame([(0,), (10,), (20,), (30,), (1291,)], "x int")
    got = {r.x: (r.square, r.cube) for r in B.squares_cubes(demo).collect()}
    assert got[30] == (900, 27000) and got[1291][1] == 2151685171


def test_update_example(spark):
    from sluice.operators.ledger import apply_updates
    led = spark.createDataFrame([(3, "INITED"), (None, "X")], "task_id long, status string")
    upd = spark.createDataFrame([(3, "HDFS_COMPLETE", "2026-03-01 00:00:00"),
                                 (4, "FINAL_HDFS", "2026-03-01 00:00:00")],
                                "task_id long, status string, updated_at string")
    out = sorted(apply_updates(led, upd).collect(), key=lambda r: str(r.task_id))
    assert [(r.task_id, r.status) for r in out] == [(3, "HDFS_COMPLETE"), (None, "X")]


def test_replay_after_a_rewrite_adds_nothing(spark):
    from sluice.operators.ledger import apply_updates
    from sluice.session import fresh_dir
    from sluice.sinks import ledger as store
    path, schema = fresh_dir(spark, "ledger"), "task_id long, status string"
    first = spark.createDataFrame([(1, "INITED"), (1, "INITED"), (2, None)], schema)
    more = spark.createDataFrame([(3, "INITED")], schema)
    store.append_batch(spark, path, first, "0")
    updates = spark.createDataFrame([(1, "FINAL_HDFS", 5)], schema + ", updated_at long")
    store.rewrite(spark, path, apply_updates(store.read_ledger(spark, path, schema + ", batch string"), updates))
    for rows, batch in ((first, "0"), (more, "1"), (more, "1")):
        store.append_batch(spark, path, rows, batch)
    got = sorted(map(str, (tuple(r) for r in store.read_ledger(spark, path, schema).collect())))
    assert got == ["(1, 'FINAL_HDFS')", "(1, 'FINAL_HDFS')", "(2, None)", "(3, 'INITED')"]
