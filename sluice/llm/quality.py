"""Document quality from word statistics and lines shared across documents.

A line that stands in many different documents of one host is boilerplate.
Lines are normalised and hashed, distinct documents are counted per host, and
lines above the limits are removed; a document that loses most of its words
that way is rejected, as is one that fails the word rules.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import ROW_KEY, row_key, stored, text_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
NOT_CODE_POINTS = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character
ZERO_DIGITS = bytes.maketrans(b"123456789", b"000000000")
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def normal_line(line: bytes) -> bytes:
    """A line as it is compared: lower case, single spaces, digits alike."""
    return b" ".join(line.lower().split()).translate(ZERO_DIGITS)


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows of ``window`` words that the text has twice or more."""
    import numpy as np

    if len(words) <= window:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.array([codes.setdefault(w, len(codes)) for w in words], np.int64)
    keys = ids
    for step in range(1, window):  # keys stay below len(words), so none overflows
        _, keys = np.unique(keys[:-1] * len(codes) + ids[step:], return_inverse=True)
    again = np.bincount(keys)[keys] > 1
    covered = np.zeros(len(words), bool)
    for step in range(window):
        covered[step:step + len(again)] |= again
    return int(covered.sum())


def word_stats(text: bytes, lines: list[bytes]) -> tuple[int, ...]:
    """The STATS of one text."""
    words = text.split()
    filled = [line for line in lines if line.strip()]
    return (len(words), len(text.translate(None, SPACES + NOT_CODE_POINTS)),
            len(text) - len(text.translate(None, SYMBOLS)), len(filled) - len(set(filled)),
            repeated_words(words))


def _line_table(docs: DataFrame) -> DataFrame:
    """Per document: its STATS, a hash of the set of its lines as they are, and for
    each of its normal lines the hash and the words over all occurrences."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from xxhash import xxh64_intdigest

        for batch in batches:
            stats, wholes, hashes, counts, offsets = [], [], [], [], [0]
            for text in text_bytes(batch.column(4)):
                lines = text.split(b"\n")
                stats.append(word_stats(text, lines))
                words: dict[bytes, int] = {}
                for line in map(normal_line, lines):
                    if line:
                        words[line] = words.get(line, 0) + line.count(b" ") + 1
                wholes.append(xxh64_intdigest(b"\n".join(sorted({line.strip() for line in lines}))) >> 1)
                hashes += [xxh64_intdigest(line) >> 1 for line in words]
                counts += words.values()
                offsets.append(len(hashes))
            lines = pa.StructArray.from_arrays(
                [pa.array(hashes, pa.int64()), pa.array(counts, pa.int64())], names=["line", "words"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *(pa.array(c, pa.int64()) for c in (zip(*stats) if stats else [[]] * 5)),
                 pa.array(wholes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines)],
                names=["doc_id", *ROW_KEY, "host", *STATS, "whole", "lines"])

    kinds = ", ".join(f"{name} long" for name in ["doc_id", *ROW_KEY, "host", *STATS, "whole"])
    return docs.select(F.col("doc_id").cast("long"), *row_key(),
                       F.xxhash64(F.col("source").cast("string")), F.col("text").cast("string")).mapInArrow(
        run, f"{kinds}, lines array<struct<line long, words long>>")


def judge_documents(docs: DataFrame, min_documents: int = 10, max_share: float = 0.005,
                    max_removed: float = 0.5, min_words: int = 50,
                    max_repeated: float = 0.5) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text, source; more columns are
    ignored).

    A line is boilerplate of a host (``source``) if more than ``min_documents``
    and more than ``max_share`` of the host's documents have it.  For both numbers,
    documents count as different only if their sets of lines differ, so copies of one
    document never make its lines boilerplate and never hide that of others.  Returns one row per row of
    ``docs``: doc_id, the row key, the word statistics, base_failed (under
    ``min_words`` words, or more than ``max_repeated`` of them in repeated
    windows), removed_words, removed_lines (hashes) and kept, which is false if
    base_failed or if over ``max_removed`` of the words are boilerplate.  A null
    text has no words; documents without a source share one host.
    """
    table = stored(_line_table(docs).withColumn("row", F.monotonically_increasing_id()), "lines")
    lines = table.select("row", "host", "whole", F.explode("lines").alias("l")).select("row", "host", "whole", "l.*")
    limits = table.select("host", "whole").distinct().groupBy("host").agg(
        F.greatest(F.lit(min_documents), F.count("*") * max_share).alias("most"))
    common = (lines.groupBy("host", "line", "whole").agg(F.lit(1).alias("one"))
              .groupBy("host", "line").agg(F.count("*").alias("documents"))
              .where(F.col("documents") > min_documents)
              .join(limits, "host").where("documents > most").select("host", "line"))
    removed = lines.join(common, ["host", "line"]).groupBy("row").agg(
        F.sum("words").alias("removed_words"), F.collect_list("line").alias("removed_lines"))
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (table.drop("lines", "host", "whole").join(removed, "row", "left").drop("row")
            .withColumn("removed_words", F.coalesce("removed_words", F.lit(0).cast("long")))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (
                F.col("removed_words") <= max_removed * F.col("n_words"))))


def clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that ``judge_documents`` keeps, without their boilerplate
    lines; n_chars, where present, follows the text."""
    verdicts = (judge_documents(docs, **limits).where("kept")
                .select(*ROW_KEY, "removed_lines").dropDuplicates(ROW_KEY))
    kept = docs.select("*", *row_key()).join(verdicts, ROW_KEY)

    @F.pandas_udf("string")
    def without(texts, removed):
        from xxhash import xxh64_intdigest

        def clean(text, hashes):
            if text is None or hashes is None:
                return text
            gone = set(hashes)
            return "\n".join(line for line in text.split("\n") if (
                xxh64_intdigest(normal_line(line.encode())) >> 1) not in gone)

        return texts.combine(removed, clean)

    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(
        without("text", "removed_lines"))
    changed = kept.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(
            F.col("removed_lines").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return changed.select(*docs.columns)
