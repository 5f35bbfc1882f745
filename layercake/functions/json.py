"""Classifying raw response bodies and reading records out of them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layercake.functions.text import col_of

# JSON values a landed document may hold that count as "no data": {}, [], null,
# "", false and the number zero in any spelling, with any white space around.
FALSY_JSON = r'^\s*(\{\s*\}|\[\s*\]|null|""|false|-?0+(\.0*)?([eE][+-]?[0-9]+)?)\s*$'


def json_value(body: Column | str) -> Column:
    """The first JSON value of the body as a VARIANT, or NULL; ``is_valid_json`` judges the whole body."""
    return F.try_parse_json(col_of(body))


_END = "#end#"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(body: Column | str) -> Column:
    """True when the whole body is one JSON value; an object may name a key twice.

    The reader stops after the first value, so the body is read as the first element
    of an array, which text after the value would break or lengthen.
    """
    wrapped = F.concat(F.lit("["), col_of(body), F.lit(f',"{_END}"]'))
    return F.coalesce(F.get(F.from_json(wrapped, "array<string>", _STRICT), F.lit(1)) == _END, F.lit(False))


def is_falsy_json(body: Column | str) -> Column:
    """True for a body (known to be valid JSON) that is empty or false-like.

    Decided from the text, so the body is parsed only once, by the validity check.
    """
    return col_of(body).rlike(FALSY_JSON)


def is_usable_json(body: Column | str) -> Column:
    """Valid JSON that is not falsy; NULL or invalid bodies give False."""
    return F.coalesce(~is_falsy_json(body) & is_valid_json(body), F.lit(False))


def body_class(body: Column | str) -> Column:
    """'missing' (NULL or ''), 'corrupt' (not JSON), 'empty' (falsy JSON) or 'ready'."""
    body = col_of(body)
    return (
        F.when(body.isNull() | (body == F.lit("")), F.lit("missing"))
        .when(~is_valid_json(body), F.lit("corrupt"))
        .when(is_falsy_json(body), F.lit("empty"))
        .otherwise(F.lit("ready"))
    )


def results_array(body: Column | str) -> Column:
    """The ``results`` array of a page as compact JSON texts, member order kept.

    NULL when the body is not a JSON object holding a ``results`` array.
    """
    return F.from_json(col_of(body), "results array<string>").getField("results")


def compact_json(body: Column | str) -> Column:
    """One-line form of a JSON value with object members in their original order.

    Objects and arrays are re-serialised by the JSON reader (which keeps member
    order); scalars take their canonical text. NULL for invalid JSON.
    """
    body = col_of(body)
    nested = body.rlike(r"^\s*[\[{]")
    wrapped = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "v string").getField("v")
    return F.when(~is_valid_json(body), F.lit(None).cast("string")).when(nested, wrapped) \
        .otherwise(F.to_json(json_value(body)))


def has_key(record: Column | str, key: str) -> Column:
    """True when the JSON object text has the top-level key (whatever its value)."""
    return F.array_contains(F.json_object_keys(col_of(record)), F.lit(key))


def json_field_kind(record: Column | str, key: str) -> Column:
    """Variant type name of a top-level field ('BIGINT', 'STRING', 'VOID' for null, ...)."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(col_of(record)), f"$.{key}", "variant"))
