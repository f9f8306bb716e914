"""Decoding, encoding and rendering of JSON notifications, as column
expressions.

A payload is accepted only when it is exactly one JSON object whose keys all
belong to the notification's fields.  Each field is parsed as a VARIANT, so
its JSON type is known: text fields take strings as given and numbers as
their text, flags take ``true``/``false`` or their quoted forms, and a value
of any other type rejects the payload.  A repeated key keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of the five-field notification, in record order.
NOTICE_FIELDS = ["taskId", "fileName", "skipHeader", "hdfsLocation", "skipProcessing"]
# Field names of the four-field legacy notification.
LEGACY_FIELDS = ["taskId", "fileName", "skipHeader", "hdfsLocation"]
FLAG_FIELDS = {"skipHeader", "skipProcessing"}

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def payload_text(value) -> Column:
    """A binary payload as UTF-8 text, invalid bytes replaced by U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _text_field(v: Column, payload: Column, name: str):
    """(value, ok) for a field holding text: strings as given, numbers and
    booleans as their JSON text, null or absent as null.

    A number is taken from the payload as written there (``1.50``, ``1e2``),
    after the last mention of its key; inside a string value the key's quotes
    would be escaped."""
    kind = _kind(v)
    ok = v.isNull() | ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    text = F.variant_get(v, "$", "string")
    written = F.regexp_extract_all(
        payload, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    return F.when(kind.rlike(_NUMBER_TYPE), F.coalesce(
        F.try_element_at(written, F.lit(-1)), text)).otherwise(text), ok


def _flag_field(v: Column):
    """(value, ok) for a flag: true/"true" -> true, false/"false"/null/absent
    -> false, anything else rejects."""
    kind = _kind(v)
    text = F.variant_get(v, "$", "string")
    is_bool = (kind == "BOOLEAN") | ((kind == "STRING") & text.isin("true", "false"))
    ok = v.isNull() | (kind == "VOID") | is_bool
    return F.when(is_bool, text == "true").otherwise(F.lit(False)), ok


def _long_field(v: Column):
    """(value, ok) for a legacy task id: a JSON integer or a string of an
    optional minus and digits, within the long range; null/absent -> 0."""
    kind = _kind(v)
    text = F.variant_get(v, "$", "string")
    number = F.try_cast(text, "long") if hasattr(F, "try_cast") else text.try_cast("long")
    as_int = kind.isin(*_INTEGER_TYPES)
    as_str = (kind == "STRING") & text.rlike("^-?[0-9]+$")
    ok = v.isNull() | (kind == "VOID") | ((as_int | as_str) & number.isNotNull())
    return F.when(v.isNull() | (kind == "VOID"), F.lit(0).cast("long")).otherwise(number), ok


def decode(payload: Column, legacy: bool = False) -> Column:
    """A struct ``(ok boolean, <fields>)`` for a payload text column.

    ``ok`` is false for anything the decoder must reject: null, blank,
    malformed or truncated JSON, a non-object, trailing content, an unknown
    key, or a field value of the wrong type.
    """
    fields = LEGACY_FIELDS if legacy else NOTICE_FIELDS
    schema = ", ".join(f"`{f}` variant" for f in fields) + ", `_corrupt` string"
    parsed = F.from_json(payload, schema, _JSON_OPTIONS)
    keys = F.json_object_keys(payload)
    allowed = F.array(*[F.lit(f) for f in fields])
    # Wrapping the payload in brackets makes any content after the object
    # invalid or a second array element, so exactly one value must be there.
    single = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    ok = (payload.isNotNull() & (F.trim(payload) != "") & parsed.isNotNull()
          & parsed["_corrupt"].isNull() & keys.isNotNull() & single
          & F.forall(keys, lambda k: F.array_contains(allowed, k)))
    values = []
    for f in fields:
        v = parsed[f]
        if f in FLAG_FIELDS:
            val, good = _flag_field(v)
        elif legacy and f == "taskId":
            val, good = _long_field(v)
        else:
            val, good = _text_field(v, payload, f)
        ok = ok & F.coalesce(good, F.lit(False))
        values.append(val.alias(f))
    return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), *values)


def encode(cols: list | None = None) -> Column:
    """JSON object text of the five fields, nulls written as null."""
    cols = cols or NOTICE_FIELDS
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def render(cols: list) -> Column:
    """Colon-joined text form of a record; null as ``null``, booleans as
    true/false, no escaping."""
    return F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])
