"""CSV rows delivered to destinations, and tables by header, over files made up here."""

import json
import os

from sluice.plans import csv_tables
from sluice.session import fresh_dir
from sluice.sources import fs


def _files(spark, **contents):
    folder = fresh_dir(spark, "csv").replace("file:", "")
    os.makedirs(folder)
    for name, text in contents.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    return folder


def test_tables_by_header(spark):
    folder = _files(spark, a="  \nid,n\n01, x \nid,n\n2,\"a,\"\"b\\\",z\n\n", b="id,n\n3\n", c="ID,id,\n1,2,3\n",
                    d="only,a,header\n", e="")
    out = fresh_dir(spark, "tables")
    csv_tables.load_by_header(spark, [f"{folder}/{name}" for name in "abcde"], out)
    table = csv_tables.open_table(spark, out, ["id", "n"])
    assert table.columns == ["_file", "id", "n"]
    assert sorted((r.id, r.n or "") for r in table.collect()) == [
        ("01", " x "), ("2", 'a,"b\\'), ("3", ""), ("id", "n")]
    odd = csv_tables.open_table(spark, out, ["ID", "id", ""])
    assert [tuple(r)[1:] for r in odd.select("_file", "_c0", "_c1", "_c2").collect()] == [("1", "2", "3")]
    rows = csv_tables.all_records(spark, out).collect()
    assert len(rows) == 5 and [r["values"] for r in rows if r.names == ["ID", "id", ""]] == [["1", "2", "3"]]
    nothing = fresh_dir(spark, "tables")
    csv_tables.load_by_header(spark, [f"{folder}/d", f"{folder}/e"], nothing)
    assert csv_tables.all_records(spark, nothing).count() == 0
