"""Secrets in texts: credential patterns, and strings that look random.

Long strings of letters and digits are tested for randomness over the alphabet
of their likely encoding: how evenly they use its symbols, how often they change
between runs of letters, capitals and digits, and whether neighbours are
unrelated.  What counts is how rarely a name or code of that length, put together
from words and numbers, looks as random.  Among the strings of one text the share of
false reports is controlled, so a text's spans do not depend on other texts.
All expressions are built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = ["password", "passwd", "secret", "token", "apikey", "api_key"]  # lower case, as ASSIGN has them
KINDS = ["assign", "access", "hex", "random"]
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS, HEX = r"AKIA[A-Z0-9]{16,}", r"[0-9a-f]{24,}"
# At least 20 letters and digits, also of base64, among them a letter and a digit.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
             r"[A-Za-z0-9+/_-]{20,}+={0,2}")
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Encodings, narrowest first: the letters that a string may have.
ENCODINGS = [DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + UPPER,
             DIGITS + LOWER, UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/-_"]
# Names put together from words and numbers, of any length n: the share of equal ones
# among all pairs of their symbols, its spread, and their changes of run over n.
EQUAL_PAIRS, EQUAL_SPREAD, RUN_CHANGES = 0.06, 0.02, 0.1
RUN_CHANGE = r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"
SEPARATORS = r"[+/_=-]"
LEAST_SYMBOLS = 16  # without separators; shorter strings tell too little
SERIES = 0.001  # neighbours that random strings have less often are a series, as in abcdef


def _matches(text: Column, likely: Column, pattern: str, value_group: int = 0,
             least: int = 0) -> Column:
    """Array of (start, end, value) of all matches, in code points; those with
    a value shorter than ``least`` are passed over.  ``likely`` is a cheap test
    that every text with a match passes."""
    found = F.zip_with(
        F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                   lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"))),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)),
        lambda x, value: F.struct(x["gap"].alias("gap"), x["size"].alias("size"), value.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + x["size"]
        hit = F.array(F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.concat(
            state["found"], hit)).otherwise(state["found"]).alias("found"))

    return F.when(likely & F.regexp_like(text, F.lit(pattern)), F.aggregate(
        F.filter(found, lambda x: x["size"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])).otherwise(none)


def _tail(z: Column) -> Column:
    """Probability of a normal value above ``z``."""
    size = F.greatest(F.lit(-12.0), F.least(z, F.lit(12.0)))
    return 1 / (1 + F.exp(1.5976 * size + 0.07056 * F.pow(size, 3)))


def _alphabet(text: Column) -> Column:
    """The letters of the narrowest encoding that ``text`` may have."""
    return F.coalesce(*[F.when(F.length(F.translate(text, a, "")) == 0, F.lit(a))
                        for a in ENCODINGS], F.lit(ENCODINGS[-1]))


def _ordinary(text: Column, alphabet: Column) -> Column:
    """Probability that a name or code of the length of ``text`` looks as random."""
    k, n = F.length(alphabet).cast("double"), F.greatest(F.length(text), F.lit(2)).cast("double")
    # The chi-squared statistic of even use is k / n * squares - n.  Its only part that
    # varies at one length is the number of equal pairs, which needs no alphabet size.
    squares = F.aggregate(F.split(alphabet, ""), F.lit(0.0), lambda total, c: total + F.when(
        c == "", 0.0).otherwise(F.pow(n - F.length(F.replace(text, c, F.lit(""))), F.lit(2))))
    even = (EQUAL_PAIRS - (squares - n) / (n * (n - 1))) / EQUAL_SPREAD
    # The root of a count has a spread of one half, whatever its mean.
    runs = 2 * (F.sqrt(F.regexp_count(text, F.lit(RUN_CHANGE)).cast("double")) - F.sqrt(RUN_CHANGES * n))
    places = F.transform(F.slice(F.split(text, ""), 1, F.length(text)),
                         lambda c: F.instr(alphabet, c) - (k + 1) / 2)
    products = F.zip_with(places, F.slice(places, 2, F.length(text)), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
    serial = F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / (F.sqrt(n) * (k * k - 1) / 12)
    return F.when((F.length(text) < LEAST_SYMBOLS) | (2 * _tail(F.abs(serial)) < SERIES), 1.0).otherwise(
        _tail((even + runs) / F.sqrt(F.lit(2.0))))


def find_secrets(docs: DataFrame, columns: list[str], false_rate: float = 0.01) -> DataFrame:
    """Find secrets in every whole ``text`` of ``docs``.

    Returns ``columns`` of each row and ``__spans``: an array of (start, kind,
    end), ordered, in code points with the end exclusive.  ``kind`` counts
    KINDS from 0.  Kinds are assignments to a name such as password, access
    keys, long hexadecimal strings, and other strings that look random and
    touch none of these.  A null or empty text has no spans.

    ``false_rate`` bounds the expected share of ordinary strings among the random
    ones reported in a text: its strings are ordered by how rarely a name looks as
    random, and reported up to the last one below the rate times its rank over
    their number.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lower = F.lower(text)
    named = reduce(Column.__or__, [F.contains(lower, F.lit(word)) for word in WORDS])
    spans = [_matches(text, named, ASSIGN, value_group=2, least=6),
             _matches(text, F.contains(text, F.lit("AKIA")), ACCESS),
             _matches(text, F.lit(True), HEX)]
    kinds = [_of_kind(x, kind) for kind, x in enumerate(spans)]
    scanned = docs.select(
        *columns, F.array_sort(F.concat(*kinds)).alias("__base"),
        _matches(text, F.regexp_like(text, F.lit("[0-9]")), CANDIDATE).alias("__codes"))
    free = F.filter("__codes", lambda x: ~F.exists(
        "__base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    # One step each, as a lambda's expressions are computed again wherever they are used.
    plain = F.transform(free, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), F.regexp_replace(x["value"], SEPARATORS, "").alias("text")))
    encoded = F.transform(plain, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["text"].alias("text"), _alphabet(x["text"]).alias("alphabet")))
    tested = scanned.select(*columns, "__base", F.transform(encoded, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"),
        _ordinary(x["text"], x["alphabet"]).alias("p"))).alias("__tested"))
    share = false_rate / F.greatest(F.size("__tested"), F.lit(1))
    limit = F.array_max(F.transform(F.array_sort(F.col("__tested.p")), lambda p, rank: F.when(
        p <= share * (rank + 1), p).otherwise(-1.0)))
    limited = tested.select(*columns, "__base", "__tested", limit.alias("__limit"))
    more = _of_kind(F.filter("__tested", lambda x: x["p"] <= F.col("__limit")), KINDS.index("random"))
    return limited.select(*columns, F.array_sort(F.concat("__base", more)).alias("__spans"))


def _of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def count_kind(kind: str) -> Column:
    """Number of ``__spans`` of one kind."""
    return F.size(F.filter("__spans", lambda x: x["kind"] == KINDS.index(kind))).cast("long")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", names[x["kind"]], x["start"], x["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; overlapping
    ones by a single mask.  n_chars, where present, follows the text."""
    found = find_secrets(docs, docs.columns)

    def step(state: Column, x: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, x["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], x["end"]).alias("at"),
            F.when(x["start"] < state["at"], state["out"])
            .otherwise(F.concat(state["out"], gap, F.lit(mask))).alias("out"))

    masked = F.aggregate("__spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.length("text"))))
    hit = F.size("__spans") > 0
    changed = found.withColumn("text", F.when(hit, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(hit, F.length("text")).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)
