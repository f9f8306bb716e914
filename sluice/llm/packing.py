"""Packing tokenized documents into few sequences of fixed length.

The plan needs only the histogram of piece lengths.  Large lengths are dealt
into groups of equal cardinality and rounded up to the longest of their group;
configurations of these few sizes fill the sequences; the actual pieces then
take the places of the rounded ones, and small pieces go where they fit best.
All steps work on runs of equal sequences, so planning takes the same time for
a thousand documents as for a trillion.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sluice.llm.byte_tokens import ByteTokenizer
from sluice.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUPS = 512       # sizes left after rounding the large lengths up
SMALL = 4          # lengths up to capacity / SMALL are small
BROADCAST = 1_000_000  # rows of piece counts sent to all executors at most


def _groups(histogram: dict[int, int], large: list[int]) -> list[list[list[int]]]:
    """Deals pieces, longest first, into GROUPS groups of equal cardinality;
    a group is a list of [length, count]."""
    total = sum(histogram[n] for n in large)
    share = -(-total // GROUPS) if total else 1
    groups: list[list[list[int]]] = []
    room = 0
    for length in sorted(large, reverse=True):
        count = histogram[length]
        while count:
            if not room:
                groups.append([])
                room = share
            take = min(room, count)
            groups[-1].append([length, take])
            room, count = room - take, count - take
    return groups


def _configuration(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """Groups (with multiplicity) that hold the largest size left and fill the
    sequence best, no group taken more often than it has pieces."""
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    best: list[dict[int, int] | None] = [None] * (room + 1)
    best[0] = {}
    for i in range(first, len(sizes)):
        most = left[i] - (i == first)
        if most <= 0 or sizes[i] > room:
            continue
        for used in range(sizes[i], room + 1):
            below = best[used - sizes[i]]
            if best[used] is None and below is not None and below.get(i, 0) < most:
                best[used] = {**below, i: below.get(i, 0) + 1}
    chosen = dict(next(b for b in reversed(best) if b is not None))
    chosen[first] = chosen.get(first, 0) + 1
    return chosen


def plan_packing(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces of a length histogram.

    Returns (length, first rank, count, first sequence, offset) entries: the
    pieces of that length with ranks first .. first + count - 1 go to as many
    consecutive sequences, all at that offset.
    """
    places, ranks, sequences = [], defaultdict(int), 0
    gaps: dict[int, list[list[int]]] = defaultdict(list)  # free tokens -> [first sequence, count]

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        places.append((length, ranks[length], count, sequence, offset))
        ranks[length] += count

    groups = _groups(histogram, [n for n in histogram if n > capacity // SMALL])
    sizes = [g[0][0] for g in groups]
    left = [sum(n for _, n in g) for g in groups]
    while any(left):
        chosen = _configuration(sizes, left, capacity)
        times = min(left[i] // n for i, n in chosen.items())
        slots = [i for i, n in chosen.items() for _ in range(n)]
        for i in slots:
            left[i] -= times
        while times:  # runs of sequences whose actual lengths agree
            need: dict[tuple[int, int], int] = defaultdict(int)
            for i in slots:
                need[i, groups[i][0][0]] += 1
            run = min([times, *(groups[i][0][1] // n for (i, _), n in need.items())])
            run, used = max(run, 1), 0
            for i in slots:
                length = groups[i][0][0]
                groups[i][0][1] -= run
                if not groups[i][0][1]:
                    groups[i].pop(0)
                put(length, run, sequences, used)
                used += length
            gaps[capacity - used].append([sequences, run])
            sequences, times = sequences + run, times - run
    for length in sorted((n for n in histogram if n <= capacity // SMALL), reverse=True):
        count = histogram[length]
        while count:
            gap = min((g for g, runs in gaps.items() if g >= length and runs), default=None)
            if gap is None:
                fresh = -(-count // (capacity // length))
                gaps[capacity].append([sequences, fresh])
                sequences, gap = sequences + fresh, capacity
            start, run = gaps[gap].pop()
            take = min(run, count)
            put(length, take, start, capacity - gap)
            gaps[gap - length].append([start, take])
            if run > take:
                gaps[gap].append([start + take, run - take])
            count -= take
    return places


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every document, followed by ``end_id``, in pieces of at
    most ``capacity``; only longer documents are cut, and then the first piece
    takes what is left over.  (part, rank) numbers the pieces of a length."""
    def run(batches: Iterator) -> Iterator:
        import zlib

        import numpy as np
        import pyarrow as pa

        tokenizer = ByteTokenizer(tokenizer_json)
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            ids, ends = tokenizer.encode(batch.column(1))
            rows, cuts, pieces = [], [0], []
            for row, (start, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
                own = np.append(ids[start:end], np.uint32(end_id)).astype("<u4")
                at = 0
                for piece in range(-(-len(own) // capacity)):
                    upto = at + ((len(own) - at - 1) % capacity + 1)
                    length = upto - at
                    rows.append((row, piece, at, length, zlib.crc32(own[at:upto].tobytes()),
                                 part, seen[length]))
                    seen[length] += 1
                    cuts.append(cuts[-1] + length)
                    at = upto
                pieces.append(own)
            if not rows:
                continue
            row, *columns = (np.array(c, np.int64) for c in zip(*rows))
            flat = np.concatenate(pieces).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:]),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, part long, "
             "rank long, ids array<int>")


def _place(places: list[tuple[int, int, int, int, int]]):
    """Adds sequence_id and offset to pieces with length and number."""
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        table = np.array(sorted(places), np.int64).reshape(-1, 5)
        width = int(table[:, 1].max(initial=0)) + 1
        keys = table[:, 0].astype(object) * width + table[:, 1] if width > 1 << 50 \
            else table[:, 0] * width + table[:, 1]
        for batch in batches:
            length = np.asarray(batch.column("length"))
            number = np.asarray(batch.column("number"))
            starts = np.searchsorted(table[:, 0], length)
            found = np.searchsorted(keys, length * width + np.minimum(number, width - 1), "right") - 1
            found = np.maximum(found, starts)
            entry = table[found]
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "number"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(entry[:, 3] + number - entry[:, 1]), pa.array(entry[:, 4])],
                names=[*(n for n in batch.schema.names if n != "number"), "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 2,
                   capacity: int = 1024, with_ids: bool = True) -> DataFrame:
    """Pack all documents (doc_id, text; more columns are ignored) into
    sequences of at most ``capacity`` tokens.

    ``tokenizer_json`` is the content of a byte-level BPE file.  Returns one
    row per piece: doc_id, piece (from 0), start (tokens of the document before
    it), length, ids_crc32 (of the little-endian 32-bit ids), ids if
    ``with_ids``, sequence_id and offset.  A null or empty text is a single
    ``end_id``; repeated rows are packed once each.
    """
    pieces = token_pieces(docs, tokenizer_json, end_id, capacity)
    pieces = stored(pieces if with_ids else pieces.drop("ids"), "pieces")
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"]
                 for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    if counts.count() <= BROADCAST:
        bases = F.broadcast(bases)
    numbered = pieces.join(bases, ["length", "part"]).withColumn("number", F.col("base") + F.col("rank"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    numbered = numbered.select(*columns, "number")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.drop("number").schema)
    return numbered.mapInArrow(_place(plan_packing(histogram, capacity)),
                               f"{kinds}, sequence_id long, offset long")
