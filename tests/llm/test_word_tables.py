"""Token files, source divergence and spelling variants against brute force, on small
rows made up for the test, with null and empty texts, repeated rows and clashing
columns."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm import divergence, spelling, token_files
from sluice.llm.queries import tokenizer_file
from sluice.session import fresh_dir


@pytest.mark.parametrize("step", [token_files.STEP, 50])
def test_token_files_round_trip(spark, monkeypatch, step):
    monkeypatch.setattr(token_files, "STEP", step)  # 50 writes and reads nearly every document by itself
    spec = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    rows = [(i * 7 % 50, f"river {i} runs to the sea, and number {i * i} sails" * (i % 4)) for i in range(50)]
    rows += [(60, None), (61, ""), (-5, "first"), (None, "no id"), (62, "long " * 300_000), (63, "a<|endoftext|>b")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, start long, ids string")
    folder = fresh_dir(spark, "tokens")
    token_files.write_token_files(docs.repartition(3), folder, spec, end_id=1, files=4)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    at = 0
    for r, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, at, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        at += len(ids)
    assert token_files.read_document(spark, folder, -5) == [library.encode("first", add_special_tokens=False).ids + [1]]
    assert token_files.read_document(spark, folder, 1000) == []
    empty = fresh_dir(spark, "tokens")
    token_files.write_token_files(docs.limit(0), empty, spec)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_divergence_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    words = ["River", "river,", "sea", "SEA!", "no-one", "été", "Été", "x1y", "12", "a b", "lamp", "…", "Lamp;lamp"]
    rows = [(" ".join(rng.choice(words[i % 3:], 6)) + "\tend\n", ["en", "fr"][i % 2], ["a", "b", None][i % 5 % 3])
            for i in range(90)]
    rows += [rows[0], (None, "en", "silent"), ("", None, None), ("rare", "de", "a"), ("rare", "de", "b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n long")
    found, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
        held[lang or ""].update(set(terms))
        found[lang or "", source or ""].update(terms)
    want = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 20]
        own = {s: c for (of, s), c in found.items() if of == lang}

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        shares, whole = {s: share(c) for s, c in own.items()}, share(sum(own.values(), Counter()))
        for s in own:
            pairs = [(sum(abs(shares[s][t] - shares[o][t]) for t in kept), o) for o in own if o != s]
            lead = [(shares[s][t] - whole[t], t) for t in kept if own[s][t] and shares[s][t] > whole[t]]
            for part, rows_, top in (("pair", pairs, 99), ("term", lead, 3)):
                ranked = sorted(rows_, key=lambda r: (-r[0], r[1].encode()))[:top]
                want |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    rows = divergence.audit_sources(docs, min_docs=20, top=3).collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_spelling_variants_match_brute_force(spark):
    rng = np.random.default_rng(9)
    words = {"".join(rng.choice(list("abé"), n)) for n in rng.integers(4, 9, 250)} | {"z" * 400, "z" * 401, "y" + "z" * 399}
    sizes = {w: int(n) for w, n in zip(sorted(words), rng.choice([1, 4, 5, 30, 200, 1100], len(words)))}
    table = spark.createDataFrame([(w, n, "x") for w, n in sizes.items()] + [(None, 9, "x")],
                                  "word string, n long, form string")
    kept = {w: n for w, n in sizes.items() if len(w) >= 5 and n >= 4}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    around = {w: [v for v in kept if near(w, v)] for w in kept}
    form = {}
    for w, own in around.items():
        best = min(own, key=lambda v: (-kept[v], v), default=None)
        form[w] = best if best and kept[best] >= 5 * kept[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n, len(around[w]), kept.get(form[w])) for w, n in kept.items()}
    got = spelling.group_variants(table, min_letters=5, min_count=4).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert sum(bool(f) and bool(form[f]) for f in form.values()) > 3  # some forms have a form themselves
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_words_are_counted_as_written(spark):
    docs = spark.createDataFrame([("Été été ÉTÉ don't x×y", 1), ("Été", 1), (None, 1), ("", 1)], "text string, n long")
    counts = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert counts == {"Été": 2, "été": 1, "ÉtÉ": 1, "don": 1, "t": 1, "x×y": 1}
