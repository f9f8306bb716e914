"""Long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes is filed under the smallest fingerprint among
its short substrings, so equal windows meet under one key wherever they stand.
Windows that follow each other under one key form a region; equal regions are
folded into one with a count before any text moves.

Regions under one key that differ are compared by merging their suffix orders.
The interleave starts with the windows' last pieces, region after region, and is
refined piece by piece: each round deals the windows out by the piece in front,
keeping the order reached so far, as the inverse Burrows-Wheeler step does.  A
boundary opens between neighbours in the round where their common prefix ends;
windows with no boundary between them at the end are equal.

A passage that very many documents hold, each with other text around it, files
as many different regions under one key.  The regions of keys over HOT are filed
again under longer substrings: most windows then stand alone or in equal regions,
and in the end a key is a whole window.

Passages can also be measured in words.  Each word then stands as a code of fixed
length, so that a number of words is a number of bytes.

The texts are dealt out by row once and kept in buckets.  All joins that need them
read the same buckets, so that they never move again.
"""

from __future__ import annotations

import math
import re
import sys
import uuid
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import ROW_KEY, row_key, stored, text_bytes
from sluice.session import fresh_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM = 64         # bytes of the substrings whose fingerprints file a window
PIECES = 10       # pieces in which windows are compared, or a divisor of it
BLOCK = 1 << 18   # bytes fingerprinted at once
CHUNK = 1 << 19   # bytes of regions that are merged together, if keys allow
HOT = 4096        # different regions of one key that a task merges at most
CODE = 5          # bytes that stand for a word
KNOWN = 300_000   # words whose codes a task keeps at most
BROADCAST = 100_000  # rows of a table sent to all executors at most
# Characters from U+3000 to U+DFFF, whose scripts mostly set no spaces, are words.
WORD = re.compile(rb"[\xe3-\xed][\x80-\xbf]{2}|[^\s\xe3-\xed]+")
REGION = f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, start int, windows int, key long, region long"


class Fingerprints:
    """Fingerprints of all substrings of one length, from running sums."""

    def __init__(self, most: int):
        import numpy as np

        base = 0x9E3779B97F4A7C15
        self.letters = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.up, self.down = np.full((2, most), base, np.uint64)
        self.down[:] = pow(base, -1, 1 << 64)
        self.up[0] = self.down[0] = 1
        np.multiply.accumulate(self.up, out=self.up)
        np.multiply.accumulate(self.down, out=self.down)

    def of(self, data, size: int):
        import numpy as np

        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.up[:len(data)], out=sums[1:])
        found = (sums[size:] - sums[:-size]) * self.down[:len(data) - size + 1]
        found ^= found >> np.uint64(29)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        return found ^ found >> np.uint64(32)


class WordCodes:
    """Puts the code of each word in its place and leaves out all white space."""

    def __init__(self):
        self.known: dict[bytes, bytes] = {}

    def of(self, text: bytes) -> bytes:
        from xxhash import xxh3_64_digest

        own = WORD.findall(text)
        if len(self.known) > KNOWN:
            self.known.clear()
        for word in set(own):
            if word not in self.known:
                self.known[word] = xxh3_64_digest(word)[:CODE]
        return b"".join(map(self.known.__getitem__, own))


def cut_regions(text: bytes, length: int, gram: int, prints: Fingerprints) -> list[tuple[int, int, int]]:
    """Regions of a text: start, number of windows, and key, the smallest
    fingerprint among the substrings of ``gram`` bytes."""
    import numpy as np

    width, regions = length - gram + 1, []
    for at in range(0, len(text) - length + 1, BLOCK):
        data = np.frombuffer(text[at:at + BLOCK + length - 1], np.uint8)
        grams = prints.of(data, gram)
        # The place in the low bits lets the leftmost of equal fingerprints win.
        placed = (grams & ~np.uint64((1 << 20) - 1)) | np.arange(len(grams), dtype=np.uint64)
        rows = np.full(-(-len(placed) // width) * width, np.uint64((1 << 64) - 1))
        rows[:len(placed)] = placed
        rows = rows.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[:len(placed) - width + 1], ahead[width - 1:len(placed)])
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        keys = grams[(least[starts] & np.uint64((1 << 20) - 1)).astype(np.int64)].view(np.int64)
        sizes = np.diff(np.append(starts, len(least)))
        regions += zip((starts + at).tolist(), sizes.tolist(), keys.tolist())
    return regions


def _all_regions(texts: DataFrame, length: int, gram: int, coded: bool) -> DataFrame:
    """Every region of every text, with a hash of its bytes.  With ``coded``, here and
    below, the text is what the codes of its words make."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from xxhash import xxh3_64_intdigest

        prints, codes = Fingerprints(BLOCK + length), WordCodes()
        for batch in batches:
            ids, out = [c.to_pylist() for c in batch.columns[:2]], []
            for row, text in enumerate(text_bytes(batch.column(2))):
                text = codes.of(text) if coded else text
                out += [(ids[0][row], ids[1][row], start, n, key,
                         xxh3_64_intdigest(text[start:start + n - 1 + length]) - (1 << 63))
                        for start, n, key in cut_regions(text, length, gram, prints)]
                if len(out) > 100_000:
                    yield _batch(out)
                    out = []
            if out:
                yield _batch(out)

    def _batch(rows: list[tuple]):
        import pyarrow as pa

        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
            names=[*ROW_KEY, "start", "windows", "key", "region"])

    return texts.select(*ROW_KEY, "text").mapInArrow(run, REGION)


def equal_windows(data, starts, windows, length: int, prints: Fingerprints):
    """Which windows occur twice or more among regions of ``data``.

    ``starts`` and ``windows`` give the place of each region and its number of
    windows.  Returns one flag per window, region after region.
    """
    import numpy as np

    pieces_each = math.gcd(length, PIECES)
    size = length // pieces_each
    first = np.repeat(starts - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    pieces = prints.of(data, size)
    names = np.unique(pieces, return_inverse=True)[1].astype(np.uint32)
    order, block = np.arange(len(first)), np.zeros(len(first), np.int64)
    for piece in range(pieces_each - 1, -1, -1):
        front = names[first + piece * size]
        for half in (front & np.uint32(0xFFFF), front >> np.uint32(16)):  # deals out by the piece
            order = order[np.argsort(half.astype(np.uint16)[order], kind="stable")]
        ahead, own = front[order], block[order]
        opens = np.append(True, (ahead[1:] != ahead[:-1]) | (own[1:] != own[:-1]))
        block[order] = np.cumsum(opens)
    return np.bincount(block)[block] > 1


def _merge_regions(length: int):
    """Reads regions (key, region, windows, text) by key and gives for each the
    runs of its windows that occur again under that key."""
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        prints = Fingerprints(CHUNK + 64 * length)

        def finish(rows: list[tuple]):
            nonlocal prints
            data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
            if len(data) > len(prints.up):
                prints = Fingerprints(2 * len(data))
            sizes = np.array([len(r[3]) for r in rows])
            windows = np.array([r[2] for r in rows])
            again = equal_windows(data, np.cumsum(sizes) - sizes, windows, length, prints)
            runs, at = [], 0
            for n in windows.tolist():
                edge = np.flatnonzero(np.diff(np.concatenate([[0], again[at:at + n], [0]])))
                runs.append(edge.astype(np.int32))
                at += n
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array(runs, pa.list_(pa.int32()))], names=["key", "region", "runs"])

        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > CHUNK and row[0] != held[-1][0]:
                    yield finish(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield finish(held)

    return run


def _region_texts(texts: DataFrame, wanted: DataFrame, length: int, coded: bool) -> DataFrame:
    """The bytes of the wanted regions."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        codes = WordCodes()
        for batch in batches:
            out = []
            for text, regions in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist()):
                text = codes.of(text) if coded else text
                out += [(r["key"], r["region"], r["windows"],
                         text[r["start"]:r["start"] + r["windows"] - 1 + length]) for r in regions]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                    names=["key", "region", "windows", "text"])

    by_row = wanted.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("start", "windows", "key", "region")).alias("regions"))
    return texts.join(by_row, ROW_KEY).select("text", "regions").mapInArrow(run, "key long, region long, windows int, text binary")


def in_buckets(docs: DataFrame) -> DataFrame:
    """``docs`` with the row key, written as a table in buckets of the row key; joins
    on it need not move the texts.  The session's catalog keeps the table's name."""
    spark = docs.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    name = f"texts_{uuid.uuid4().hex}"
    (docs.withColumn("text", F.col("text").cast("string")).select("*", *row_key())
     .repartition(buckets, *ROW_KEY).write.bucketBy(buckets, *ROW_KEY)
     .option("path", fresh_dir(spark, "texts")).option("compression", "zstd").saveAsTable(name))
    return spark.table(name)


def repeated_spans(texts: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """Spans of ``texts`` (``in_buckets``) covered by a string of ``length`` bytes that
    starts anywhere else too, in the same document or another.

    Returns the row key and spans, an array of (start, end), possibly overlapping;
    documents without any do not appear.  ``length`` must be over GRAM.  With
    ``words``, passages of so many words count, whatever space is between them, and the
    spans count words."""
    if not words:
        return _spans(texts, length, GRAM)
    # The next word's code may start alike by chance: only whole codes count.
    return _spans(texts, words * CODE, GRAM, coded=True).withColumn("spans", F.transform("spans", lambda x: F.struct(
        F.ceil(x["start"] / CODE).cast("int").alias("start"), F.floor(x["end"] / CODE).cast("int").alias("end"))))


def _spans(source: DataFrame, length: int, gram: int, coded: bool = False) -> DataFrame:
    """The spans of ``source`` (row key, text), with windows filed by ``gram``."""
    regions = stored(_all_regions(source, length, gram, coded), "regions")
    # Written out, so that the join can split a key that very many regions have.
    shared = stored(regions.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"),
                    "shared-keys")
    places = stored(regions.join(shared, "key"), "shared-regions")
    distinct = places.groupBy("key", "region").agg(
        F.count("*").alias("n"), F.min(F.struct(*ROW_KEY, "start", "windows")).alias("at"))
    distinct = stored(distinct.select("key", "region", "n", "at.*"), "distinct-regions")
    # Only keys with a region that occurs once need a look at the text.
    open_keys = distinct.groupBy("key").agg(F.min("n").alias("least"), F.count("*").alias("kinds")).where(
        "least = 1 and kinds > 1").select("key", "kinds")
    texts = _region_texts(source, distinct.join(open_keys.where(F.col("kinds") <= HOT), "key"), length, coded)
    merged = (texts.repartition("key").sortWithinPartitions("key")
              .mapInArrow(_merge_regions(length), "key long, region long, runs array<int>"))
    hot = stored(open_keys.where(F.col("kinds") > HOT), "hot-keys")
    hot_keys = hot.count()
    if hot_keys:
        if hot_keys <= BROADCAST:
            hot = F.broadcast(hot)
        wide = stored(_region_texts(source, distinct.join(hot, "key"), length, coded).select(
            F.col("key").alias(ROW_KEY[0]), F.col("region").alias(ROW_KEY[1]), "text"), "hot-regions")
        again = _spans(wide, length, length + 1 - max(1, (length + 1 - gram) // 7))
        merged = merged.unionByName(again.select(
            F.col(ROW_KEY[0]).alias("key"), F.col(ROW_KEY[1]).alias("region"),
            F.flatten(F.transform("spans", lambda x: F.array(x["start"], x["end"] + 1 - length))).alias("runs")))
    once = merged.where("size(runs) > 0").join(
        distinct.where("n = 1").select("key", "region"), ["key", "region"])
    whole = distinct.where("n > 1").select(
        "key", "region", F.array(F.lit(0), F.col("windows")).alias("runs"))
    found = places.join(once.unionByName(whole), ["key", "region"])
    edges = F.transform(F.sequence(F.lit(0), F.size("runs") - 2, F.lit(2)), lambda i: F.struct(
        (F.col("start") + F.col("runs")[i]).alias("start"),
        (F.col("start") + F.col("runs")[i + 1] - 1 + length).alias("end")))
    return found.select(*ROW_KEY, edges.alias("spans")).groupBy(*ROW_KEY).agg(
        F.flatten(F.collect_list("spans")).alias("spans"))


def _without_spans(kind: str, words: bool):
    """What is left of text without __spans, which count bytes or ``words``; ``kind`` is
    binary, or string without the characters that were cut in half."""
    @F.pandas_udf(f"n_bytes long, n_removed long, n_spans long, kept {kind}")
    def cut(texts, spans):
        import pandas as pd

        out = []
        for text, found in zip(texts, spans):
            text, kept, at, runs = text or b"", [], 0, 0
            cuts = sorted((s["start"], s["end"]) for s in found) if found is not None else []
            if words and cuts:
                places = [m.span() for m in WORD.finditer(text)]
                cuts = [(places[start][0], places[end - 1][1]) for start, end in cuts]
            for start, end in cuts:
                if start > at or not runs:
                    kept.append(text[at:start])
                    runs += 1
                at = max(at, end)
            rest = b"".join([*kept, text[at:]])
            out.append((len(text), len(text) - len(rest), runs,
                        rest if kind == "binary" else rest.decode("utf-8", "ignore")))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return cut(F.col("text").cast("binary"), F.col("__spans"))


def _cut(texts: DataFrame, length: int, words: int | None, kind: str) -> DataFrame:
    """``texts`` (``in_buckets``) with __cut, what is left of each text."""
    spans = repeated_spans(texts, length, words).withColumnRenamed("spans", "__spans")
    return texts.join(spans, ROW_KEY, "left").withColumn("__cut", _without_spans(kind, bool(words)))


def remove_repeats(docs: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """Cut all repeated spans out of every whole text of ``docs`` (doc_id, text;
    more columns are ignored).

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept, the remaining bytes.  Repeats are judged on the texts as
    given, so every copy goes.  A null text is empty.  With ``words``, passages of so
    many words count, not ``length``."""
    texts = in_buckets(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return _cut(texts, length, words, "binary").select("doc_id", "__cut.*")


def drop_repeats(docs: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """``docs`` with all their columns and rows, repeated spans cut out of
    ``text``; characters cut in half go too.  n_chars, where present, follows."""
    cut, changed = _cut(in_buckets(docs), length, words, "string"), F.col("__cut.n_removed") > 0
    new = {"text": F.when(changed, F.col("__cut.kept")).otherwise(F.col("text")),
           "n_chars": F.when(changed, F.length("__cut.kept")).otherwise(F.col("n_chars"))
           if "n_chars" in docs.columns else None}
    return cut.select(*(new[c].alias(c) if c in new else f"`{c}`" for c in docs.columns))
