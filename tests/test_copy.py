"""Byte copies on the executors, with every result code."""

import os
import uuid

from sluice.plans.copy import copy_files
from sluice.session import fresh_dir


def test_copy_codes(spark):
    root = fresh_dir(spark, "copies").replace("file:", "")
    os.makedirs(f"{root}/src/dir")
    for name, data in (("a.csv", b"a\n1\n"), ("b.csv", b"b\n2\n"), ("z.gz", b"\x1f\x8bnot-gz")):
        with open(f"{root}/src/{name}", "wb") as f:
            f.write(data)
    with open(f"{root}/blocker", "wb") as f:
        f.write(b"x")
    pairs = spark.createDataFrame([
        (f"file://{root}/src/a.csv", f"{root}/out/same.csv"),
        (f"file:{root}/src/b.csv", f"{root}/out/same.csv"),
        (f"{root}/src/a.csv", f"{root}/out/a.csv"),
        (f"{root}/src/a.csv", f"{root}/out/a.csv"),
        (f"{root}/src/z.gz", f"{root}/out/z.gz"),
        (f"{root}/src/missing.csv", f"{root}/out/m.csv"),
        (f"{root}/src/dir", f"{root}/out/d"),
        (f"{root}/src/a.csv", f"{root}/blocker/under-a-file.csv"),
    ], "file_name string, destination string")
    got = {(os.path.basename(r.file_name), os.path.basename(r.destination)): r.code
           for r in copy_files(pairs).collect()}
    assert got == {("a.csv", "same.csv"): 0, ("b.csv", "same.csv"): 0, ("a.csv", "a.csv"): 0,
                   ("z.gz", "z.gz"): 0, ("missing.csv", "m.csv"): -1, ("dir", "d"): -2,
                   ("a.csv", "under-a-file.csv"): -3}
    with open(f"{root}/out/same.csv", "rb") as f:
        assert f.read() in (b"a\n1\n", b"b\n2\n")
    with open(f"{root}/out/z.gz", "rb") as f:
        assert f.read() == b"\x1f\x8bnot-gz"
    assert os.path.exists(f"{root}/src/a.csv") and os.path.exists(f"{root}/src/b.csv")


def test_pairs_are_computed_once(spark):
    root, seen = (fresh_dir(spark, x).replace("file:", "") for x in ("once", "passes"))
    os.makedirs(root)
    os.makedirs(seen)
    with open(os.path.join(root, "a"), "w") as out:
        out.write("text")

    def note(batches):
        for rows in batches:
            with open(os.path.join(seen, uuid.uuid4().hex), "w"):
                yield rows

    pairs = spark.createDataFrame([(f"{root}/a", f"{root}/b")], "file_name string, destination string").coalesce(1)
    codes = copy_files(pairs.mapInPandas(note, pairs.schema)).collect()
    assert [r.code for r in codes] == [0] and os.path.exists(os.path.join(root, "b"))
    assert len(os.listdir(seen)) == 1
