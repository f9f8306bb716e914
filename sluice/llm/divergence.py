"""How far the word use of a corpus' sources differs.

Texts are not split into terms document by document.  Their chunks between white
space are counted first, each distinct chunk is split once, and its terms take its place
in the counts.

Counts of chunks bound how many documents hold a term: at least as many as hold its
most common chunk, source by source, at most as many as all its chunks together.
Only for terms whose bounds enclose the limit are documents counted again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import stored, text_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What becomes of each byte: terms are runs of ASCII letters, in lower case, and of all
# characters beyond ASCII; line feeds stay, everything else is a space.
LETTERS = bytes(b if b > 127 or b == 10 or chr(b).isalpha() else 32 for b in range(256)).lower()
SCALE = 1_000_000_000  # shares are whole numbers of this part
HELD = 500_000         # distinct chunks counted in a task before they are passed on
BITS = 1 << 26         # of the filter for terms that are counted again
CELLS = 1 << 21        # shares compared in one step
BROADCAST = 100_000    # rows of a table sent to all executors at most


def _chunk_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, chunk, n, docs``: occurrences of every chunk and documents
    that hold it."""
    def run(batches: Iterator) -> Iterator:
        from collections import Counter

        import pyarrow as pa

        def rows():
            for (lang, source), counts in held.items():
                chunks = list(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(chunks), pa.string()), pa.array([source] * len(chunks), pa.string()),
                     pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64()),
                     pa.array(list(map(within[lang, source].__getitem__, chunks)), pa.int64())],
                    names=["lang", "source", "chunk", "n", "docs"])

        held, within = {}, {}
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                          text_bytes(batch.column(2))):
                own = text.split()
                held.setdefault((lang, source), Counter()).update(own)
                within.setdefault((lang, source), Counter()).update(set(own))
            if sum(map(len, held.values())) > HELD:
                yield from rows()
                held, within = {}, {}
        yield from rows()

    found = docs.mapInArrow(run, "lang string, source string, chunk string, n long, docs long")
    # Dealt by chunk first: the tasks have merged what they can.
    return found.repartition("chunk").groupBy("lang", "source", "chunk").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _chunk_terms(chunks: DataFrame) -> DataFrame:
    """Chunk counts with the chunk's terms in its place, one row each.  The counts of a
    chunk follow each other, so that it is split once for all of them."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            coded = batch.column(2).dictionary_encode()
            joined = b"\n".join(text_bytes(coded.dictionary))
            terms = [chunk.split() for chunk in joined.translate(LETTERS).split(b"\n")]
            lists = pa.array(terms, pa.list_(pa.binary())).take(coded.indices)
            rows = pc.list_parent_indices(lists)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), lists.flatten().cast(pa.string()),
                 batch.column(3).take(rows), batch.column(4).take(rows)],
                names=["lang", "source", "term", "n", "docs"])

    return chunks.sortWithinPartitions("chunk").mapInArrow(
        run, "lang string, source string, term string, n long, docs long")


def _bit(lang, term) -> Column:
    """The place of a language's term in the filter."""
    return F.crc32(F.concat(lang, F.lit("\0"), term)) % BITS


def _count_again(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, term, docs`` for all ``terms`` (lang, term) and some others: the exact
    number of documents.  A filter of fixed size keeps most others out."""
    places = terms.select((_bit("lang", F.col("term")) + 1).alias("bit"))
    blocks = places.groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    bits = bytearray(BITS // 8)
    for block in blocks:
        at = (block["block"] - 1) * 4096
        bits[at:at + 4096] = block["bits"]
    wanted = docs.sparkSession.sparkContext.broadcast(bytes(bits))

    def run(batches: Iterator) -> Iterator:
        from collections import Counter
        from zlib import crc32

        import pyarrow as pa

        def rows():
            for lang, counts in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()),
                     pa.array(list(counts.values()), pa.int64())], names=["lang", "term", "docs"])

        filled, held = wanted.value, {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(2))):
                start = crc32(lang.encode() + b"\0")
                own = [(term, crc32(term, start) % BITS) for term in set(text.translate(LETTERS).split())]
                held.setdefault(lang, Counter()).update(
                    [term for term, bit in own if filled[bit >> 3] >> (bit & 7) & 1])
            if sum(map(len, held.values())) > HELD:
                yield from rows()
                held = {}
        yield from rows()

    found = docs.mapInArrow(run, "lang string, term string, docs long")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, source, term, n``: occurrences of every term that at least ``min_docs``
    documents of its language hold.  ``docs`` has lang, source and text."""
    counts = stored(_chunk_terms(_chunk_counts(docs)).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.max("docs").alias("least"), F.sum("docs").alias("most")), "term-counts")
    bounds = stored(counts.groupBy("lang", "term").agg(
        F.sum("least").alias("least"), F.sum("most").alias("most")).where(F.col("most") >= min_docs), "term-bounds")
    open_terms = bounds.where(F.col("least") < min_docs).select("lang", "term")
    again = _count_again(docs, open_terms).where(F.col("docs") >= min_docs).select("lang", "term")
    kept = bounds.where(F.col("least") >= min_docs).select("lang", "term").unionByName(
        again.join(open_terms, ["lang", "term"]))
    return counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"])


def _share(n: str, total: str, terms: str, added: int) -> Column:
    """A term's share of a group when each of its terms gets ``added`` occurrences more."""
    return F.expr(f"1 + (cast({n} + {added} as decimal(25,0)) * {SCALE}) div ({total} + {added} * {terms})")


def _distances(key, frame):
    """Summed differences of shares between all sources of a language, over one block
    of its terms.  Rows without a term hold a source's share of terms it lacks."""
    import numpy as np
    import pandas as pd

    without = frame["term"].isna()
    sources, lacking = frame["source"][without].to_numpy(), frame["share"][without].to_numpy()
    given = frame[~without]
    place, terms = pd.factorize(given["term"])
    shares = np.repeat(lacking[:, None], len(terms), axis=1)
    shares[pd.Index(sources).get_indexer(given["source"]), place] = given["share"]
    apart = np.stack([np.abs(shares - own).sum(axis=1) for own in shares])
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": key[0], "source": sources[one], "item": sources[other], "value": apart[one, other]})


def audit_sources(docs: DataFrame, min_docs: int = 30, added: int = 5, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source
    favours.

    ``docs`` has lang, source and text, null being empty; more columns are ignored and
    every row is a document.  Only terms in at least ``min_docs`` documents of a
    language count there.  A group is a source within a language; shares are whole
    parts of SCALE, with ``added`` occurrences more for each term.

    Returns lang, source, part, item, value and rank.  In part ``pair``, item is every
    other source of the language and value the sum of differences of shares over all
    terms.  In part ``term``, item is a term of the source and value how far its share
    is over that in the language; only the ``top`` ranks are kept.  Ranks start from 1
    for each group and part, the largest value first, then the smallest item."""
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(term_counts(docs, min_docs), "kept-terms")
    totals = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n")), "language-terms")
    langs = totals.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct()
    groups = (groups.join(langs, "lang", "left")
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(groups.groupBy("lang").agg(F.count("*").alias("sources")), "lang").na.fill(0))
    groups = stored(groups.withColumn("blocks", F.ceil(F.col("terms") * F.col("sources") / CELLS) + 1), "groups")
    if groups.count() <= BROADCAST:
        groups = F.broadcast(groups)

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms", added))
    lead = shares.join(totals, ["lang", "term"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - _share("lang_n", "lang_total", "terms", added)).alias("value")).where("value > 0")

    lacking = groups.where("sources > 1").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
        F.lit(None).cast("string").alias("term"),
        F.when(F.col("terms") > 0, _share("0", "total", "terms", added)).otherwise(0).alias("share"))
    blocks = lacking.unionByName(shares.where("sources > 1").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "share"))
    pairs = (blocks.groupBy("lang", "block").applyInPandas(
                _distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        lead.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
