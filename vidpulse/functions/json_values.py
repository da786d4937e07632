"""Reading raw JSON text with the engine's value rules.

Text is parsed once into Spark's VARIANT type, which keeps each value's JSON
type.  That lets the rules below tell a number from a string holding digits,
which a plain schema-driven JSON reader cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_OBJECT_TEXT = r"^\s*\{"
_END_MARK = "end of body"


def parse_object(text: Column) -> Column:
    """VARIANT of a JSON object, or null when the text is not one.

    Empty, truncated, HTML or array text gives null, as does an object with a
    repeated key or with anything but white space after it.
    """
    # The parser ignores what follows a value, so a mark after it shows that it was read to its end.
    values = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))
    whole = F.try_variant_get(values, "$[1]", "string") == _END_MARK
    return F.when(text.rlike(_OBJECT_TEXT) & whole, F.try_variant_get(values, "$[0]", "variant"))


def field(obj: Column, name: str) -> Column:
    """The VARIANT value of one top-level field; SQL null when the field is absent."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def has_any_field(obj: Column, names) -> Column:
    """True when the object holds at least one of the fields, even with a null value."""
    present = [field(obj, n).isNotNull() for n in names]
    out = present[0]
    for p in present[1:]:
        out = out | p
    return obj.isNotNull() & out


def whole_number(value: Column) -> Column:
    """A JSON number with no fractional part, as bigint.

    ``6000`` and ``6000.0`` both give 6000; ``2.5``, text, booleans, nulls and
    anything else give null, as does a number outside the bigint range.
    """
    kind = F.schema_of_variant(value)
    as_long = F.try_variant_get(value, "$", "bigint")
    as_double = F.try_variant_get(value, "$", "double")
    return (
        F.when(kind.isin(*_INTEGER_TYPES), as_long)
        .when(kind.rlike(r"^DECIMAL\(\d+,0\)$"), as_long)
        .when((kind == "DOUBLE") & (as_double % 1 == 0), as_double.try_cast("bigint"))
    )


def number(value: Column) -> Column:
    """Any JSON number as double; text, booleans, nulls and containers give null."""
    kind = F.schema_of_variant(value)
    is_number = kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def array_field(obj: Column, name: str) -> Column:
    """A top-level array field as array<variant>; null when missing or not an array."""
    return F.try_variant_get(obj, f"$.{name}", "array<variant>")


def whole_number_array(obj: Column, name: str) -> Column:
    """A top-level array field as array<bigint> under the whole-number rule, element by element.

    Null when the field is missing or not an array.  The array's type is
    inspected once: when every element is an integer (or null) the array is
    cast in one step, otherwise each element goes through ``whole_number``.
    """
    value = field(obj, name)
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.isin("ARRAY<BIGINT>", "ARRAY<VOID>"), F.try_variant_get(value, "$", "array<bigint>"))
        .when(kind.startswith("ARRAY<"), F.transform(F.try_variant_get(value, "$", "array<variant>"), whole_number))
    )


def array_length(obj: Column, name: str) -> Column:
    """Length of a top-level array field; null when it is missing, null or not an array."""
    values = array_field(obj, name)
    return F.when(values.isNotNull(), F.size(values))


# Strings, numbers and what lies between them; together they make up a JSON text.
_TOKENS = r'"(?:[^"\\]++|\\.)*+"|[-0-9.E]+|[^"0-9-]+'
# How a number that was written with an exponent comes back from the parser.
_FROM_EXPONENT = r"^-?[0-9].*(\.0$|E)"


def _plain_number(text: Column) -> Column:
    """A number with an exponent or a zero fraction in plain digits; as it is if they would be too many."""
    small = text.try_cast("double").between(-1, 1)
    digits = F.when(small, text.try_cast("decimal(38,37)").cast("string")).otherwise(text.try_cast("decimal(38,18)").cast("string"))
    exact = digits.try_cast("double") == text.try_cast("double")
    zero = F.when(text.try_cast("double") == 0, F.lit("0"))
    return F.coalesce(zero, F.when(exact, F.regexp_replace(digits, r"\.?0+$", "")), text)


def canonical_text(obj: Column) -> Column:
    """The object's JSON text with sorted keys, no white space, and one form for equal numbers.

    6000, 6000.0 and 6e3 are all written as 6000, and 1e-05 as 0.00001.
    """
    text = F.to_json(obj)
    tokens = F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0))
    plain = F.transform(tokens, lambda token: F.when(token.rlike(_FROM_EXPONENT), _plain_number(token)).otherwise(token))
    return F.when(text.rlike(r"[0-9](\.0|\.?[0-9]*E-?[0-9]+)[,}\]]"), F.array_join(plain, "")).otherwise(text)


def canonical_digest(obj: Column) -> Column:
    """SHA-256 of the object's canonical JSON text.

    Payloads that differ only in key order, spacing or the way a number is written get
    the same digest, while a null field and a missing one do not.  Comparing digests
    keeps state small.
    """
    return F.sha2(canonical_text(obj), 256)
