"""Reading exactly the named files, whatever their names are.

Spark's text reader skips names that start with ``_`` or ``.``, takes ``[``,
``{``, ``*`` and ``?`` as patterns, and decompresses only lower-case ``.gz``.
Files with such names are copied by executors under plain names first, and the
rows read from a copy get the path of the file that it stands for.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import base_name
from sluice.plans.copy import USABLE, copy_manifest
from sluice.session import fresh_dir
from sluice.sources import fs

ODD_NAME = re.compile(r"^[_.]|\._COPYING_$|\.(?!gz$)[gG][zZ]$")
# All names but those that end in .gz written otherwise.
READABLE = "{?,??,*[^zZ],*[^gG][zZ],*[^.][gG][zZ],*.gz}"
# Copies are named so that they can be told from any other file.
COPY_NAME = "sluice-copy-"
# From so many named files of one folder on, the folder is listed.
SHARED_FOLDER = 4
# Names of copies sent to all executors at most.
MAX_BROADCAST_NAMES = 200_000


def shown_path(path: str) -> str:
    """A path as the text reader shows it (``file:///a`` for ``file:/a``)."""
    return re.sub(r"^file:/(?!/)", "file:///", path)


def plain_copies(spark: SparkSession, files: list[str], compressed: bool = True) -> tuple[str, dict[str, str]]:
    """Copy files under plain names; returns the copies' folder and the file behind
    each name.  Unless ``compressed``, names ending in .gz hold plain text too."""
    folder = fresh_dir(spark, "plain-names")
    fs.mkdirs(spark, folder)
    names = {f"{COPY_NAME}{i}{'.gz' if compressed and p.lower().endswith('.gz') else '.txt'}": p
             for i, p in enumerate(files)}
    if names:
        pairs = spark.createDataFrame([(p, f"{folder}/{name}") for name, p in names.items()],
                                      "_src string, _dst string")
        failed = [r["_src"] for r in copy_manifest(pairs).collect() if r["code"] != USABLE]
        if failed:
            raise OSError(f"{len(failed)} files could not be read, the first is {failed[0]}")
    return folder, names


def _contents(spark: SparkSession, paths: list[str]) -> list[tuple[str, tuple[list[str], list[str]] | None]]:
    """``fs.list_files`` of each path.  Where several files of one folder are named, one
    listing of the folder answers for all of them."""
    beside: dict[str, list[str]] = {}
    for path in paths:
        beside.setdefault(path.rstrip("/").rpartition("/")[0], []).append(path)
    files = {fs.path_part(f) for folder, own in beside.items() if folder and len(own) >= SHARED_FOLDER
             for f in (fs.list_files(spark, folder) or [[]])[0]}
    return [(p, ([p], []) if fs.path_part(p) in files else fs.list_files(spark, p)) for p in paths]


def _whole_folders(spark: SparkSession, files: list[str]) -> list[str]:
    """The files, but where they are all that the reader finds in a folder, the folder:
    it is listed at once, while each file named is looked up by itself."""
    beside: dict[str, list[str]] = {}
    for file in files:
        beside.setdefault(file.rpartition("/")[0], []).append(file)
    out = []
    for folder, own in beside.items():
        found, folders = (fs.list_files(spark, folder) if folder and len(own) >= SHARED_FOLDER else None) or ([], [])
        seen = sorted(fs.path_part(f) for f in found if not ODD_NAME.search(f.rsplit("/", 1)[-1]))
        whole = not folders and seen == sorted(map(fs.path_part, own))
        out += map(fs.glob_escape, [folder] if whole else own)
    return out


def readable_paths(spark: SparkSession, paths: list[str], recursive: bool = False) -> tuple[list[str], dict[str, str]]:
    """Paths for the text reader, and the file that each copy among them stands for.

    Of a folder only its regular files count, whatever folders are beside them; with
    ``recursive`` folders are left to the reader.  Patterns stand for what they match.
    A path that does not exist is left as it is, so that reading it fails."""
    plain, single, odd = [], [], []
    for path, contents in _contents(spark, paths):
        found = [(path, contents)]
        if contents is None:
            found = _contents(spark, fs.glob_paths(spark, path))
            if not found:
                plain.append(path)
        for own, (files, folders) in found:
            strange = [f for f in files if ODD_NAME.search(f.rsplit("/", 1)[-1])]
            named = [f.rsplit("/", 1)[-1] for f in files] == [own.rstrip("/").rsplit("/", 1)[-1]]
            if recursive or not (folders or named):
                plain.append(fs.glob_escape(own))
            else:
                single += set(files).difference(strange)
            odd += [] if recursive else strange
    plain += _whole_folders(spark, single)
    if not odd and plain:
        return plain, {}
    folder, copies = plain_copies(spark, odd)
    return [*plain, folder], {name: shown_path(p) for name, p in copies.items()}


def restore_paths(lines: DataFrame, originals: dict[str, str]) -> DataFrame:
    """Replace the ``path`` of copies by that of the files they stand for."""
    if not originals:
        return lines
    names = lines.sparkSession.createDataFrame(list(originals.items()), "_copy string, _file string")
    if len(originals) <= MAX_BROADCAST_NAMES:
        names = F.broadcast(names)
    return (lines.join(names, base_name(F.col("path")) == F.col("_copy"), "left")
            .withColumn("path", F.coalesce("_file", "path")).drop("_copy", "_file"))
