"""Typed conversion of JSON values, extracted as text, into table column types.

Every loader extracts each JSON value as its text first and converts it here, so the rules are the
same for the event log and the song catalog:

* a missing key, a JSON null or an empty string gives NULL;
* integer columns take an integer, a whole-valued number or a string holding one, within the range
  of the column type; anything else is a bad value;
* double columns take a number or a numeric string;
* string columns take a JSON string, or a number or boolean as it is written in the source; an
  object or array is a bad value.

Each converter returns ``(value, ok)`` where ``ok`` is false exactly when the input is present but
does not convert.  Keeping the flag separate lets a load quarantine a row instead of failing or
silently nulling it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("int", "bigint")

# Options under which ``from_json`` takes standard JSON only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_SHORT_EXPONENT = r"^-?[0-9]\.[0-9]{1,14}E(?:[0-9]|1[0-4])$"


def _present(raw: Column) -> Column:
    return raw.isNotNull() & (raw != F.lit(""))


def _is_whole(number: Column) -> Column:
    """Whether a decimal text has no fraction, judged by its digits so that no rounding hides one."""
    digits = F.regexp_replace(F.regexp_replace(number, "[eE].*", ""), "[^0-9]", "")
    significant = F.regexp_replace(digits, "0+$", "")
    places = F.length(F.regexp_extract(number, r"\.([0-9]*)", 1))
    exponent = F.coalesce(F.regexp_extract(number, "[eE]([+-]?[0-9]+)", 1).try_cast("int"), F.lit(0))
    return (significant == "") | (places + F.length(significant) - F.length(digits) <= exponent)


def numeric_value(raw: Column, sql_type: str) -> Column:
    """The number that a JSON text holds in the column type, NULL where it does not convert."""
    if sql_type == "double":
        return F.when(raw.rlike(_NUMBER), raw.try_cast("double"))
    if sql_type not in INTEGER_TYPES:
        raise ValueError(f"unsupported numeric type {sql_type!r}")
    # Plain integers convert directly.  So do those written with an exponent, as a double tells numbers of up to 15
    # digits apart.  Only the others are worth a look at their digits.  A cast that fails costs far more than one that
    # succeeds, as Spark raises an exception inside it, so texts with an exponent and empty ones are not tried at all.
    plain = F.when((raw != "") & ~raw.contains("E"), raw.try_cast(sql_type))
    short = F.when(raw.rlike(_SHORT_EXPONENT), raw.try_cast("double"))
    whole = F.when(short == F.floor(short), short.try_cast(sql_type))
    other = F.when(raw.rlike(_NUMBER) & _is_whole(raw), raw.try_cast("decimal(38,18)").try_cast(sql_type))
    return F.coalesce(plain, whole, other)


def converts(raw: Column, number: Column) -> Column:
    """False where a numeric column's text is present but gave no number."""
    return ~_present(raw) | number.isNotNull()


def needs_type(text: Column) -> Column:
    """Whether a text may stand for a number, an object or an array instead of a JSON string."""
    return F.ascii(text).isin([ord(c) for c in "-0123456789[{"])


def source_token(source: Column, key: str, text: Column, typed: Column, any_case: bool = False) -> Column:
    """How the value of ``key`` starts in the JSON source, if it is a number, an object or an array.

    The JSON reader gives numbers in a form of its own and objects as text, so ``typed`` holds the same value read as a
    variant, which tells its type.  NULL for every other kind of value, and where ``typed`` is NULL.  A number's
    text is found by its key and its value; if a nested key of the same name holds an equal number written otherwise,
    the first of the two forms is taken.
    """
    kind = F.schema_of_variant(typed)
    pattern = rf'{"(?i)" if any_case else ""}"{re.escape(key)}"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    same = F.filter(F.regexp_extract_all(source, F.lit(pattern), 1), lambda n: n.try_cast("double") == text.try_cast("double"))
    return F.when(typed.isNotNull() & needs_type(text), F.when(kind.startswith("OBJECT"), "{").when(kind.startswith("ARRAY"), "[")
                  .when(~kind.isin("STRING", "BOOLEAN", "VOID"), F.coalesce(F.try_element_at(same, F.lit(1)), text)))


def to_string(text: Column, token: Column) -> tuple[Column, Column]:
    """Strings as given, numbers as written in the source; objects and arrays are bad."""
    return F.when(token.rlike("^[-0-9]"), token).otherwise(text), ~F.coalesce(token.isin("{", "["), F.lit(False))


def over_byte_limit(value: Column, max_bytes: int | None) -> Column:
    """True when a string is longer than its limit in UTF-8 bytes."""
    if max_bytes is None:
        return F.lit(False)
    return F.coalesce(F.octet_length(value) > F.lit(max_bytes), F.lit(False))


def is_blank(text: Column) -> Column:
    """Empty or white space only."""
    return ~text.startswith("{") & text.rlike(r"^\s*$")


def is_single_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one JSON object, with optional white space around it.

    ``parsed`` says whether a value could be read from the start of the text.  Nothing can follow it where the
    text's first closing brace is its end, as in most lines.  Elsewhere trailing content is caught by counting the
    values of the text wrapped as an array; a text that closes the array itself gives the same count with a
    further value behind it.
    """
    ends_at_brace = text.startswith("{") & (F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1)

    def values(end: str) -> Column:
        return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(end))), F.lit(0))

    one_value = text.rlike(r"^\s*\{") & (values("]") == 1) & (~text.contains("]") | (values(",0]") == 2))
    return F.coalesce(parsed, F.lit(False)) & (ends_at_brace | one_value)


def fence(df):
    """Stop filters on the computed columns of ``df`` from being pushed below their computation.

    Catalyst pushes a filter through deterministic projections by inlining the projected
    expressions, so a filter on a parse status would re-run the whole parse inside the filter
    (before any repartition, and once per reference).  A filter on the output of a ``Generate``
    stays above it, so wrapping each row in a one-element array and inlining it keeps the
    expensive columns computed exactly once per row.  The outer form is used because the optimiser
    infers a non-empty-array filter below an inner generator, which would inline the row again.
    """
    return df.select(F.inline_outer(F.array(F.struct(*[F.col(c) for c in df.columns]))))
