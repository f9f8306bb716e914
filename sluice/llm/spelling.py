"""Spelling variants: words of a corpus that differ by one letter.

The vocabulary stands as a trie in a table of edges.  States (word, position, node,
edits) start at the root and move down one level per join.  A state without an edit
follows its own word; where another edge leaves its node it can also change, add or
leave out the letter at hand.  A state with an edit goes on only while the rest
agrees, and gives a neighbour where word and path end together.

Edges carry several letters where no word branches off, so the number of levels is
that of branchings on a path, not of letters.  Two words first differ where one
branches off the other, and one edit that joins them can always be placed there.

Near the root all words share few nodes, and each has many edges.  A word
therefore takes edits in its second half only, and a second trie, that of the
reversed words, finds the edits in the first half.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import slices, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LETTERS = "[A-Za-zÀ-ÿ]+"
STEP = 1 << 22         # bytes of text searched for words at once
HELD = 200_000         # distinct words counted in a task before they are passed on
SHALLOW = 2            # letters before a node that very many words may pass
BROADCAST = 100_000    # rows of a table sent to all executors at most


def count_words(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """``word, n`` for all words of the whole texts of ``docs`` (text; more columns
    are ignored): maximal runs of ``letters``, with A-Z in lower case.  A null or
    empty text has none; repeated rows count again."""
    def run(batches: Iterator) -> Iterator:
        import re
        from collections import Counter

        import pyarrow as pa

        def rows():
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                names=["word", "n"])

        find, counts = re.compile(letters).findall, Counter()
        for batch in batches:
            for part in slices(batch, 0, STEP):
                for text in part.column(0).to_pylist():
                    # Of bytes, only A-Z have a lower case.
                    counts.update(find((text or "").encode().lower().decode()))
                if len(counts) > HELD:
                    yield rows()
                    counts.clear()
        if counts:
            yield rows()

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _node(letters: str) -> int:
    """The name of the trie node that these letters lead to."""
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(letters.encode()) - (1 << 63)


def _trie(words: DataFrame) -> DataFrame:
    """The edges of the trie of all distinct ``word``: level (edges above it),
    parent, label, child, and ends, the word that ends at the child, if any."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from xxhash import xxh3_64

        kinds = [pa.string(), pa.int32(), pa.int64(), pa.string()]
        for batch in batches:
            for part in slices(batch, 0, 1 << 16):
                out = []
                for word in part.column(0).to_pylist():
                    state = xxh3_64()
                    for at, letter in enumerate([*word, None]):
                        out.append((word, at, state.intdigest() - (1 << 63), letter))
                        state.update((letter or "").encode())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 names=["word", "at", "node", "letter"])

    steps = stored(words.select("word").mapInArrow(run, "word string, at int, node long, letter string"),
                   "trie-steps")
    # Only the root, ends of words and places where words part become nodes.
    nodes = stored(steps.groupBy("node").agg(
        F.min("at").alias("at"), F.min("letter").alias("least"), F.max("letter").alias("most"),
        F.max(F.col("letter").isNull()).alias("ends")).where("ends or at = 0 or least <> most")
        .select("node", "at", "ends"), "trie-nodes")
    top = nodes.where(F.col("at") <= SHALLOW)
    if top.count() <= BROADCAST:
        top = F.broadcast(top)
    steps = steps.drop("letter")
    passed = steps.where(F.col("at") <= SHALLOW).join(top.drop("at"), "node").unionByName(
        steps.where(F.col("at") > SHALLOW).join(nodes.where(F.col("at") > SHALLOW).drop("at"), "node"))
    path = passed.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("at", "node", "ends"))).alias("path"))
    edges = path.select("word", "path", F.explode(F.sequence(F.lit(0), F.size("path") - 2)).alias("level")).select(
        "word", "level", F.get("path", F.col("level")).alias("a"), F.get("path", F.col("level") + 1).alias("b"))
    return edges.select(
        "level", F.col("a.node").alias("parent"), F.col("b.node").alias("child"),
        F.substring("word", F.col("a.at") + 1, F.col("b.at") - F.col("a.at")).alias("label"),
        F.when(F.col("b.ends"), F.substring("word", F.lit(1), F.col("b.at"))).alias("ends")).distinct()


def _ahead(skip: int, length: Column) -> Column:
    """Letters of a state's word after ``skip`` more letters."""
    return F.substring("word", F.col("at") + (1 + skip), length)


def _moves(may_edit: Column) -> Column:
    """The ways of a state (word, at, edits) over an edge (label): an array of new
    positions and edits."""
    size = F.length("label")
    same = _ahead(0, size) == F.col("label")
    other = may_edit & ~(_ahead(0, F.lit(1)) == F.substring("label", 1, 1))
    tail, more = F.substring("label", F.lit(2), size), F.col("at") < F.length("word")

    def to(when: Column, moved: Column, edits) -> Column:
        return F.when(when, F.struct((F.col("at") + moved).cast("int").alias("at"),
                                     F.lit(edits).cast("int").alias("edits") if isinstance(edits, int)
                                     else edits.alias("edits")))

    return F.array_compact(F.array(
        to(same, size, F.col("edits")),
        to(other & more & (_ahead(1, size - 1) == tail), size, 1),       # a letter is changed,
        to(other & (_ahead(0, size - 1) == tail), size - 1, 1),          # added
        to(other & more & (_ahead(1, size) == F.col("label")), size + 1, 1)))  # or left out


def _one_edit(words: DataFrame, spared: Column) -> DataFrame:
    """``word, near`` for each other word that one edit after the first ``spared``
    letters of a word gives."""
    edges = stored(_trie(words), "trie-edges")
    levels = {r["level"]: r["n"] for r in edges.groupBy("level").agg(F.count("*").alias("n")).collect()}
    states = words.select("word", F.lit(0).alias("at"), F.lit(0).alias("edits"), F.lit(_node("")).alias("node"))
    found = words.select("word", F.col("word").alias("near")).where(F.lit(False))
    may_edit = (F.col("edits") == 0) & (F.col("at") >= spared)
    for level in range(len(levels)):
        here = edges.where(F.col("level") == level).select(F.col("parent").alias("node"), "label", "child", "ends")
        if levels[level] <= BROADCAST:
            here = F.broadcast(here)
        # Without an edit only one edge fits, the one with the word's next letter.
        fits = may_edit | (_ahead(0, F.lit(1)) == F.substring("label", 1, 1))
        moved = states.join(here, "node").where(fits).select(
            "word", "child", "ends", F.explode(_moves(may_edit)).alias("to"))
        states = stored(moved.select("word", "to.at", "to.edits", F.col("child").alias("node"), "ends"), "trie-states")
        left = F.length("word") - F.col("at")
        # A word without its last letter ends on the word's own path.
        found = found.unionByName(states.where(
            F.col("ends").isNotNull() & (F.col("edits") + left == 1)).select("word", F.col("ends").alias("near")))
        states = states.drop("ends")
    return found


def near_words(words: DataFrame) -> DataFrame:
    """``word, near`` for all ordered pairs of distinct, non-empty ``word`` that
    differ by exactly one added, left out or changed letter."""
    half = F.floor(F.length("word") / 2)
    backward = _one_edit(words.select(F.reverse("word").alias("word")), F.length("word") - half)
    pairs = _one_edit(words.select("word"), half).unionByName(
        backward.select(F.reverse("word").alias("word"), F.reverse("near").alias("near")))
    # The distance rules out that hashes of different nodes agree.
    return pairs.distinct().where(F.levenshtein("word", "near") == 1)


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: the last form that following them leads to.
    Each round doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(ahead, "root", "left"), "forms")
        links = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.where("next is not null").isEmpty():
            return links


def group_variants(words: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of every word that has ``min_letters`` and ``min_count``.

    ``words`` has word (distinct) and n.  Returns word; form, the most frequent word
    that differs from it by one letter (ties: the smallest), if it is at least
    ``ratio`` times as frequent, else null; root, where following the forms ends, the
    word itself if it has none; n; n_near, how many words differ from it by one
    letter; form_n, the form's n or null.  Null words are left out."""
    words = stored(words.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n"),
                   "vocabulary")
    sized = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = sized.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(
        (-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "variants")
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
