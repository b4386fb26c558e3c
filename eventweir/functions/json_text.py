"""Validate and inspect JSON strings in the JVM without building a parse tree."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    isnull,
    lit,
    ltrim,
    octet_length,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    when,
)

from eventweir.functions.columns import ColumnOrName, digest

# By default, Spark parses JSON leniently and limits token sizes.
UNLIMITED_SIZE_OPTIONS = dict.fromkeys(
    ("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)
)
# Spark's key length limit is not configurable: 50,000 UTF-16 code units, so at least this many characters.
MAX_KEY_LENGTH = 25_000
_STRICT_OPTIONS = {
    **UNLIMITED_SIZE_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_WHITE_SPACE = " \t\r\n"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def is_event(text: ColumnOrName) -> Column:
    """Check whether a message starts with a complete, strictly valid JSON object. Never returns null."""
    starts_with_brace = ltrim(text, lit(_WHITE_SPACE)).startswith("{")
    is_valid = isnull(
        from_json(_blank_long_keys(text), "broken string", _STRICT_OPTIONS)["broken"]
    )
    return coalesce(starts_with_brace & is_valid, lit(False))


def extract_members(event_json: Column, names: Iterable[str]) -> Column:
    """Extract the named top-level members into a struct of strings. Non-string values keep their JSON text."""
    schema = ", ".join(f"{name} string" for name in names)
    return from_json(
        _blank_long_keys(quote_fractions(event_json)), schema, UNLIMITED_SIZE_OPTIONS
    )


def is_string_member(event_json: Column, name: str) -> Column:
    """Check whether a top-level member is a JSON string."""
    member = from_json(
        _blank_long_keys(event_json), f"{name} variant", UNLIMITED_SIZE_OPTIONS
    )[name]
    return schema_of_variant(member) == "STRING"


def rejection_reason(text: ColumnOrName) -> Column:
    """Classify a rejected message as ``empty``, ``not_object`` (valid JSON of another type) or ``malformed``."""
    is_empty = coalesce(ltrim(text, lit(_WHITE_SPACE)), lit("")) == ""
    # The parser ignores trailing content after an object, so validate the text in two wrappers. Only a single
    # complete value is valid both as the sole element of an array and as the sole value of an object.
    is_valid_element = is_event(concat(lit('{"v":['), text, lit("]}")))
    is_valid_member = is_event(concat(lit('{"v":'), text, lit("}")))
    return (
        when(is_empty, "empty")
        .when(is_valid_element & is_valid_member, "not_object")
        .otherwise("malformed")
    )


def count_leaves(pruned_json: ColumnOrName) -> Column:
    """Count the string, number and boolean values in compact JSON that contains no nulls."""
    # Continue from the previous match: skip brackets, commas and keys, then match one value.
    leaf_pattern = (
        rf"\G(?:[\[\]{{}},]|{_STRING_PATTERN}:)*+(?:{_STRING_PATTERN}|[^,\]}}]++)"
    )
    return regexp_count(pruned_json, lit(leaf_pattern)).cast("bigint")


def content_digest(event_json: Column) -> Column:
    """Hash an event's content so that equal JSON values share a digest, treating ``1`` and ``1.0`` as equal."""
    zero_fraction = r"\.0(?=[,\]}])"
    # Strip a trailing ``.0`` from numbers and the sign from ``-0.0``, leaving strings unchanged.
    canonical_json = regexp_replace(
        event_json, rf"({_STRING_PATTERN})|-(?=0{zero_fraction})|{zero_fraction}", "$1"
    )
    # Scanning past strings is slow, so only run the regex when a cheap substring check finds a candidate.
    may_change = (
        event_json.contains(".0,")
        | event_json.contains(".0]")
        | event_json.contains(".0}")
    )
    return digest(when(may_change, canonical_json).otherwise(event_json))


def quote_fractions(event_json: Column) -> Column:
    """Quote decimal numbers if ``from_json`` might reformat one (e.g. as ``1.0E10``) when reading it as a string."""
    needs_quoting = event_json.rlike(r"\.(?:000|[0-9]{9}|(?<=[0-9]{8}\.))")
    # Continue from the previous match: group 1 skips strings, punctuation and integers; group 2 captures a decimal.
    decimal_pattern = rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++|-?[0-9]++(?!\.))*+)(-?[0-9]++\.[-+0-9eE]++)'
    return when(
        needs_quoting, regexp_replace(event_json, decimal_pattern, '$1"$2"')
    ).otherwise(event_json)


def _blank_long_keys(text: ColumnOrName) -> Column:
    """Replace valid keys that are too long for Spark with empty keys, without affecting JSON validity."""
    json_char = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
    # Continue from the previous match: group 1 skips everything except long keys. Matching stops at a malformed key.
    skip_pattern = rf'[^"]++|"[^"\\]{{0,{MAX_KEY_LENGTH}}}+"|{_STRING_PATTERN}(?!\s*:)|"{json_char}{{0,{MAX_KEY_LENGTH}}}+"'
    sanitized = regexp_replace(
        text, rf'\G((?:{skip_pattern})*+)"{json_char}*+"', '$1""'
    )
    return coalesce(when(octet_length(text) > MAX_KEY_LENGTH, sanitized), text)
