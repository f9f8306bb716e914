"""Near-duplicate documents by SimHash fingerprints and covering tables.

A covering family of bit masks finds every pair of fingerprints within the
radius: each bit position gets a random non-zero code of r + 1 bits, and mask
``v`` keeps the positions whose code has odd overlap with ``v``.  Any r
positions leave some ``v`` that overlaps all their codes evenly, so two
fingerprints that differ only there agree on everything that mask keeps.
"""

from __future__ import annotations

import functools
import random
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import ROW_KEY, row_key, stored, text_bytes
from sluice.llm.components import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64
ALL_BITS = (1 << BITS) - 1
# Buckets with more fingerprints are split again by masks over the bits that
# their key leaves open.
BUCKET = 16384
# Shingles hashed at once, which bounds the memory a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text: a bit is set if over half the hashes of its
    word shingles have it; zero for a text without words."""
    import numpy as np
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    span = min(shingle_words, len(words))
    firsts, lasts = starts[:len(words) - span + 1].tolist(), (ends[span - 1:] - 1).tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(firsts), BLOCK):
        pairs = zip(firsts[at:at + BLOCK], lasts[at:at + BLOCK])
        hashes = np.array([xxh64_intdigest(joined[i:j], 42) for i, j in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(firsts)).tolist())


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """One row per document: doc_id, the row key, and its fingerprint as a long."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            prints = [signed(fingerprint(t, shingle_words)) for t in text_bytes(batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(prints, pa.int64())],
                names=["doc_id", *ROW_KEY, "fingerprint"])

    source = docs.select(F.col("doc_id").cast("long"), *row_key(), F.col("text").cast("string"))
    return source.mapInArrow(
        run, f"doc_id long, {ROW_KEY[0]} long, {ROW_KEY[1]} long, fingerprint long")


def covering_masks(radius: int, open_bits: int = ALL_BITS, seed: int = 1) -> list[int]:
    """Masks over ``open_bits`` such that two values that differ in at most
    ``radius`` of those bits agree on all bits of at least one mask."""
    rng = random.Random(seed)
    places = [i for i in range(BITS) if open_bits >> i & 1]
    codes = list(range(1, 1 << (radius + 1)))
    given: dict[int, int] = {}
    while len(given) < len(places):  # codes dealt evenly, in random order
        rng.shuffle(codes)
        given.update(zip(places[len(given):], codes))
    return [sum(1 << i for i, code in given.items() if (code & v).bit_count() % 2)
            for v in range(1, 1 << (radius + 1))]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values of
    ``prints`` which differ in at most ``radius`` bits.

    A bucket links each member to the first member that it reaches inside the
    bucket, so a large group of near copies gives as many links as members,
    not pairs.  A bucket over BUCKET members is dealt out again by masks over
    the bits that its key leaves open, which ends when those bits are few.
    """
    masks = F.array(*[F.lit(signed(m)) for m in covering_masks(radius)])
    dealt = (prints.select("fingerprint").distinct()
             .select("fingerprint", F.explode(masks).alias("kept")))
    found = []
    while True:
        bucket = F.col("fingerprint").bitwiseAND(F.col("kept"))
        out = stored(dealt.withColumn("bucket", bucket).repartition("kept", "bucket")
                     .sortWithinPartitions("kept", "bucket", "fingerprint")
                     .mapInArrow(_bucket_linker(radius), "a long, b long, kept long"), "near-links")
        found.append(out.where("kept is null").select("a", "b"))
        dealt = out.where("kept is not null").select(F.col("a").alias("fingerprint"), "kept")
        if dealt.isEmpty():
            return functools.reduce(DataFrame.unionByName, found)


def _bucket_linker(radius: int):
    """Reads (fingerprint, kept, bucket) rows in bucket order and gives links
    (a, b, null), or (fingerprint, null, mask) rows for oversized buckets."""
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        def rows(a, b, kept):
            return pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(kept, pa.int64())],
                names=["a", "b", "kept"])

        def split(values, kept):
            masks = [signed((kept & ALL_BITS) | m)
                     for m in covering_masks(radius, ALL_BITS & ~kept, seed=2)]
            for mask in masks:
                yield rows(values, [None] * len(values), np.full(len(values), mask))

        def finish(values, keys):
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            starts = np.concatenate([[0], edges])
            sizes = np.diff(np.concatenate([starts, [len(values)]]))
            pairs = starts[sizes == 2]
            a, b = values[pairs + 1], values[pairs]
            close = np.bitwise_count((a ^ b).view(np.uint64)) <= radius
            found = [(a[close], b[close])]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                found += _reached(values[start:start + size], radius)
            a, b = (np.concatenate(side) for side in zip(*found))
            return rows(a, b, [None] * len(a))

        held, held_keys, oversized = np.empty(0, np.int64), np.empty((0, 2), np.int64), None
        for batch in batches:
            values, kept, bucket = (np.asarray(c) for c in batch.columns)
            keys = np.stack([kept, bucket], axis=1)
            if oversized is not None:
                more = (keys == oversized).all(axis=1)
                yield from split(values[more], int(oversized[0]))
                values, keys = values[~more], keys[~more]
            if not len(values):
                continue
            oversized = None
            values, keys = np.concatenate([held, values]), np.concatenate([held_keys, keys])
            last = int((keys != keys[-1]).any(axis=1).sum())  # the last bucket may go on
            if last:
                yield finish(values[:last], keys[:last])
            held, held_keys = values[last:], keys[last:]
            if len(held) > BUCKET:
                oversized = held_keys[0]
                yield from split(held, int(oversized[0]))
                held, held_keys = held[:0], held_keys[:0]
        if len(held):
            yield finish(held, held_keys)

    return run


def _reached(values, radius: int) -> list:
    """Links from each value to the first one that reaches it by steps of at
    most ``radius`` bits; every value is compared only with those not reached."""
    import numpy as np

    found, left = [], values
    while len(left) > 1:
        first, left = left[0], left[1:]
        frontier = [np.array([first])]
        while frontier and len(left):
            step = frontier.pop()
            if len(step) > 64:
                frontier.append(step[64:])
                step = step[:64]
            apart = np.bitwise_count((step[:, None] ^ left[None, :]).view(np.uint64))
            near = (apart <= radius).any(axis=0)
            if near.any():
                hit, left = left[near], left[~near]
                found.append((hit, np.full(len(hit), first)))
                frontier.append(hit)
    return found


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most
    ``max_distance`` differing bits.

    Returns one row per row of ``docs`` (doc_id, text; more columns are
    ignored): doc_id, the row key, fingerprint (long) and component_id, the
    smallest doc_id of the group.  Null and wordless texts have fingerprint
    zero and are linked like any other; a null doc_id never names a group
    unless it has no other.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = stored(connected_components(near_links(prints, max_distance)), "groups")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    named = (least.join(groups, F.col("fingerprint") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "fingerprint"))
             .select("fingerprint", "component", "least"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = stored(named.join(ids, "component").select("fingerprint", "component_id"), "names")
    return prints.join(names, "fingerprint").select(
        "doc_id", *ROW_KEY, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4,
                         max_distance: int = 4) -> DataFrame:
    """Keep one document of each SimHash group, with all its columns: that of
    the smallest doc_id (among rows that share it, of the smallest text hash)."""
    groups = simhash_groups(docs, shingle_words, max_distance)
    best = (groups.groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), *ROW_KEY)).alias("best"))
            .select(*[f"best.{k}" for k in ROW_KEY]))
    kept = docs.select("*", *row_key()).join(best, ROW_KEY, "left_semi")
    return kept.dropDuplicates(ROW_KEY).select(*docs.columns)
