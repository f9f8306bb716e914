"""String expressions for lines and tokens.

Splitting follows the rule of a regex split with no limit: leading and inner
empty tokens stay, trailing empty tokens are dropped, an empty string gives
one empty token and a string made only of delimiters gives none.  Spark's
``split`` keeps trailing empties, so they are trimmed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter patterns used by the word counts.
SPACE = " "
COLON = ":"
# Single whitespace characters: space, tab, line feed, vertical tab,
# form feed, carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"
WHITESPACE_CHARS = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text, delimiter: str = SPACE) -> Column:
    """Tokens of ``text`` split at each ``delimiter`` (WHITESPACE or one plain
    character), trailing empty tokens removed.  Null stays
    null."""
    t = _col(text)
    trimmed = F.rtrim(t, F.lit(WHITESPACE_CHARS if delimiter == WHITESPACE else delimiter))
    return (F.when(t.isNull(), F.lit(None))
            .when(t == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, delimiter, -1)))


def first_token(text) -> Column:
    """Text before the first space; the whole text when there is none."""
    return F.substring_index(_col(text), " ", 1)


def strip_cr(text) -> Column:
    """Remove one trailing carriage return."""
    t = _col(text)
    return F.when(F.endswith(t, F.lit("\r")), F.substr(t, F.lit(1), F.length(t) - 1)).otherwise(t)


def split_field(text, index: int, delimiter: str = ",") -> Column:
    """Field ``index`` (0-based) of a delimiter split with trailing empty
    fields removed; null when there are fewer fields.  Quotes are ignored."""
    return F.get(split_tokens(text, delimiter), index)


def java_string_hash(text) -> Column:
    """The 31-multiplier hash over UTF-16 code units in signed 32-bit
    arithmetic: h = 31*h + u, starting at 0.

    Each code unit is four hex digits of the UTF-16BE encoding; the fold is
    done modulo 2^32 in 64-bit integers and mapped back to the signed range.
    """
    t = _col(text)
    hexed = F.hex(F.encode(t, "UTF-16BE"))
    units = F.transform(
        F.sequence(F.lit(0), (F.length(hexed) / 4).cast("int") - 1),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("long"))
    folded = F.aggregate(units, F.lit(0).cast("long"),
                         lambda acc, u: F.pmod(acc * 31 + u, F.lit(4294967296)))
    folded = F.when(F.length(hexed) == 0, F.lit(0).cast("long")).otherwise(folded)
    return F.when(t.isNull(), F.lit(None)).otherwise(
        F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded).cast("int"))


def normalize_path(path) -> Column:
    """Strip the local file scheme: ``file://`` when a ``/`` follows it, else
    a leading ``file:``.  ``file:///a``, ``file:/a`` and ``/a`` all give
    ``/a``; other schemes and bare paths are unchanged; case matters."""
    return F.regexp_replace(_col(path), "^file:(?://(?=/))?", "")


def base_name(path) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def drop_gz_suffix(name) -> Column:
    """Remove a final ``.gz`` in any case."""
    n = _col(name)
    return F.when(is_gzip_name(n), F.substr(n, F.lit(1), F.length(n) - 3)).otherwise(n)


def is_gzip_name(path) -> Column:
    return F.lower(_col(path)).endswith(".gz")


def render_pair(word, count) -> Column:
    """``(word,count)`` text form of a pair."""
    return F.concat(F.lit("("), _col(word), F.lit(","), _col(count).cast("string"), F.lit(")"))


def csv_fields(line) -> Column:
    """Fields of one CSV line as in ``csv_texts``, but empty fields are null."""
    return F.transform(csv_texts(line), lambda f: F.when(f != "", f))


def csv_texts(line) -> Column:
    """Fields of one CSV line: split at commas outside double quotes; a
    quoted part loses its quotes and a doubled quote inside it is one quote;
    text after the closing quote is kept verbatim.  A quote that is never closed
    is plain text.

    Works on the pieces between quotes, in time linear in the line.  A line
    holds no line feed, so that character can stand for commas and quotes."""
    def mark(pieces):
        return F.array_join(F.transform(pieces, lambda piece, i: F.when(
            (i % 2 == 0) | (i == F.size(pieces) - 1), F.replace(piece, F.lit(","), F.lit("\n")))
            .otherwise(piece)), '"')

    # As the one element of an array the pieces are computed once.
    marked = F.get(F.transform(F.array(F.split(_col(line), '"', -1)), mark), 0)
    raw = F.split(marked, "\n", -1)

    def value(f):
        inner = F.replace(F.substr(f, F.lit(2)), F.lit('""'), F.lit("\n"))
        close = F.instr(inner, '"')
        unquoted = F.concat(
            F.replace(F.substr(inner, F.lit(1), close - 1), F.lit("\n"), F.lit('"')),
            F.replace(F.substr(inner, close + 1), F.lit("\n"), F.lit('""')))
        return F.when(f.startswith('"') & (close > 0), unquoted).otherwise(f)
    # Most lines have no quotes, and are only split.
    return F.when(~F.contains(_col(line), F.lit('"')), F.split(_col(line), ",", -1)).otherwise(F.transform(raw, value))


def fit_fields(fields, count) -> Column:
    """The first ``count`` fields, with null for those that are missing.

    ``fields`` stands outside any lambda: inside one, Spark would parse the line again
    for every field."""
    missing = F.array_repeat(F.lit(None).cast("string"), _col(count))
    return F.slice(F.concat(_col(fields), missing), F.lit(1), _col(count))
