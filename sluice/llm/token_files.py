"""Token ids of a corpus in compressed binary files.

Short id arrays compress badly on their own.  One zstandard dictionary, trained
on a sample of serialized id arrays, is therefore shared by all documents, and
each document is compressed separately, so that it can be read without its
neighbours.

A file holds, in this order:

* MAGIC, then the 32 bytes of the dictionary's SHA-256
* one zstandard frame per document, its ids as little-endian unsigned integers
* the index, an Arrow IPC stream with one row per document: doc_id, n_tokens and
  end, the position after its frame
* the position of the index and the bytes of an id, as two 64-bit integers

A folder holds ``dictionary`` and ``manifest``, both Parquet, and the files that
the manifest names.  Tasks that are run twice leave files that it does not name.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Iterator
from itertools import accumulate

from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.bpe import STEP, ForcedBoundaryBpe
from sluice.llm.common import slices
from sluice.sources.arrowfs import open_fs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC = b"SLUICE-TOKENS-1\n"
DICTIONARY = 1 << 16      # bytes of the shared dictionary
SAMPLE = 2000             # documents that it is trained on
SAMPLE_CHARS = 4000       # characters of each of them
LEVEL = 3                 # of compression
MANIFEST = "part int, file string, docs long, tokens long, first_id long, last_id long"


def _id_bytes(tokenizer_json: str) -> int:
    """Bytes that hold every id of a vocabulary."""
    spec = json.loads(tokenizer_json)
    most = max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
    return 2 if most < 1 << 16 else 4


def train_dictionary(docs: DataFrame, tokenizer_json: str) -> bytes:
    """A dictionary for the id arrays of ``docs`` (doc_id, text).

    It only affects sizes, so it is trained on the starts of SAMPLE documents,
    those of the smallest hashed ids.  Tables too small for training give their
    id arrays themselves; an empty one gives an empty dictionary."""
    width = _id_bytes(tokenizer_json)

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        bpe = ForcedBoundaryBpe(tokenizer_json)
        for batch in batches:
            ids, ends = bpe.encode(batch.column(0))
            parts = np.split(ids.astype(f"<u{width}"), ends[:-1]) if len(ends) else []
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary())], names=["ids"])

    import zstandard

    chosen = (docs.select(F.substring("text", 1, SAMPLE_CHARS).alias("text"), F.xxhash64("doc_id").alias("__at"))
              .orderBy("__at").limit(SAMPLE).select("text"))
    samples = [bytes(r["ids"]) for r in chosen.mapInArrow(run, "ids binary").collect() if r["ids"]]
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:
        joined = b"".join(samples)[-DICTIONARY:]
        return joined if len(joined) >= 8 else b""


def _coder(kind: str, dictionary: bytes):
    """A zstandard compressor or decompressor with the shared dictionary."""
    import zstandard

    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if kind == "compress":
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
    return zstandard.ZstdDecompressor(dict_data=shared)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 1,
                      files: int | None = None) -> None:
    """Encode every whole text of ``docs`` (doc_id, text; more columns are ignored),
    append ``end_id`` and write the ids to ``folder``, which must be new, in
    ascending order of doc_id.

    ``tokenizer_json`` is the content of the vocabulary file.  A null or empty text
    is ``end_id`` alone.  Rows without doc_id come first; rows that share one are in
    the order of their text's hash.  ``files`` defaults to the number of input splits."""
    spark, width = docs.sparkSession, _id_bytes(tokenizer_json)
    folder = folder.rstrip("/")
    dictionary = train_dictionary(docs, tokenizer_json)
    digest = hashlib.sha256(dictionary).digest()

    def run(batches: Iterator) -> Iterator:
        import uuid

        import numpy as np
        import pyarrow as pa

        bpe, coder = ForcedBoundaryBpe(tokenizer_json), _coder("compress", dictionary)
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:05d}-{uuid.uuid4().hex[:12]}.bin"
        store, path = open_fs(f"{folder}/files/{name}")
        store.create_dir(path.rpartition("/")[0], recursive=True)
        at, index = len(MAGIC) + len(digest), []
        with store.open_output_stream(path, compression=None) as out:
            out.write(MAGIC + digest)
            for batch in batches:
                for piece in slices(batch, 1, STEP):
                    ids, ends = bpe.encode(piece.column(1))
                    ids = np.insert(ids, ends, end_id).astype(f"<u{width}")
                    cuts = [0, *(ends + np.arange(1, len(ends) + 1)).tolist()]
                    frames = [coder.compress(ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
                    out.write(b"".join(frames))
                    marks = at + np.cumsum([len(f) for f in frames])
                    at = int(marks[-1])
                    index.append(pa.RecordBatch.from_arrays(
                        [piece.column(0), pa.array(np.diff(cuts)), pa.array(marks)],
                        names=["doc_id", "n_tokens", "end"]))
            if index:
                table = pa.Table.from_batches(index)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema) as writer:
                    writer.write_table(table)
                out.write(sink.getvalue())
            out.write(np.array([at, width], "<i8").tobytes())
        if index:
            ids = table["doc_id"]
            row = {"part": part, "file": name, "docs": len(table), "tokens": int(np.sum(table["n_tokens"])),
                   "first_id": ids[0].as_py(), "last_id": ids[-1].as_py()}
            kinds = [pa.int32(), pa.string(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

    order = ["doc_id", "__hash"]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.xxhash64("text").alias("__hash"))
    sorted_texts = texts.repartitionByRange(
        files or max(1, docs.rdd.getNumPartitions()), *order).sortWithinPartitions(*order)
    sorted_texts.select("doc_id", "text").mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    spark.createDataFrame([(digest, dictionary)], "sha256 binary, dictionary binary").coalesce(1).write.parquet(
        f"{folder}/dictionary")


def _open_file(path: str, dictionary: bytes):
    """An open token file, its index as an Arrow table, and the bytes of an id."""
    import numpy as np
    import pyarrow as pa

    store, inner = open_fs(path)
    file = store.open_input_file(inner)
    if file.read_at(len(MAGIC) + 32, 0) != MAGIC + hashlib.sha256(dictionary).digest():
        raise ValueError(f"{path} is no token file for this dictionary")
    at, width = np.frombuffer(file.read_at(16, file.size() - 16), "<i8").tolist()
    return file, pa.ipc.open_stream(file.read_at(file.size() - 16 - at, at)).read_all(), width


def _read_ids(path: str, dictionary: bytes, wanted: int | None = None) -> Iterator:
    """Record batches (doc_id, n_tokens, ids) of a token file, ids as little-endian
    unsigned 32-bit integers; with ``wanted`` only the documents of that id."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    file, index, width = _open_file(path, dictionary)
    ends = index["end"].to_numpy()
    starts = np.concatenate([[len(MAGIC) + 32], ends[:-1]])
    coder = _coder("decompress", dictionary)
    rows = np.arange(len(index))
    if wanted is not None:
        rows = np.flatnonzero(pc.fill_null(pc.equal(index["doc_id"], wanted), False).to_numpy())
    # Frames that follow each other are read together, about STEP ids at a time.
    steps = np.cumsum(index["n_tokens"].to_numpy()[rows]) // STEP
    jumps = np.diff(steps).astype(bool) | (np.diff(rows) > 1)
    with file:
        for own in np.split(rows, np.flatnonzero(jumps) + 1) if len(rows) else []:
            first = int(starts[own[0]])
            data = file.read_at(int(ends[own[-1]]) - first, first)
            ids = [np.frombuffer(coder.decompress(data[a:b]), f"<u{width}").astype("<u4").tobytes()
                   for a, b in zip((starts[own] - first).tolist(), (ends[own] - first).tolist())]
            part = index.slice(int(own[0]), len(own)).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].chunk(0), part["n_tokens"].chunk(0), pa.array(ids, pa.binary())],
                names=["doc_id", "n_tokens", "ids"])


def _dictionary(spark: SparkSession, folder: str) -> bytes:
    return bytes(spark.read.parquet(f"{folder}/dictionary").head()["dictionary"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit integers)."""
    folder = folder.rstrip("/")
    dictionary = _dictionary(spark, folder)
    files = spark.read.parquet(f"{folder}/manifest").orderBy("part").select("file", "tokens").collect()
    before = accumulate((f["tokens"] for f in files), initial=0)
    rows = [(f"{folder}/files/{f['file']}", start) for f, start in zip(files, before)]

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                for part in _read_ids(path, dictionary):
                    upto = start + np.cumsum(part.column(1))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(upto - part.column(1).to_numpy()), *part.columns[1:]],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    start = int(upto[-1])

    paths = spark.createDataFrame(rows, "path string, start long")
    return paths.repartition(max(1, len(rows)), "path").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[list[int]]:
    """The ids of each document of that id.  Reads the indexes of the files whose
    range of ids holds it, and of their content only its own bytes."""
    import numpy as np

    folder = folder.rstrip("/")
    files = spark.read.parquet(f"{folder}/manifest").where(
        (F.coalesce("first_id", F.lit(doc_id)) <= doc_id) & (F.col("last_id") >= doc_id)).orderBy("part").collect()
    dictionary = _dictionary(spark, folder)
    return [np.frombuffer(ids, "<u4").tolist() for f in files
            for part in _read_ids(f"{folder}/files/{f['file']}", dictionary, doc_id)
            for ids in part.column("ids").to_pylist()]
