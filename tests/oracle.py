"""Compare a DataFrame with DuckDB SQL over the same Parquet tables."""

import glob
import math
import os

import duckdb


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(f)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def bag(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(df, sf_dir: str, sql: str):
    got = bag(df.collect())
    want = bag(duck(sf_dir, sql))
    if got != want:
        sg, sw = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {list(sg - sw)[:3]}; "
            f"missing {list(sw - sg)[:3]}")
