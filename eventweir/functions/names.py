"""Derive column names from JSON keys, and table names from event sources and types."""

import re
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    translate,
    when,
)

from eventweir.functions.columns import ColumnOrName

FALLBACK_TABLE = "fallback_table"
MISSING_SOURCE = "without_source"

# Word boundaries within a key, and characters that are invalid in a column name.
WORD_BOUNDARY_PATTERN = (
    r"(?<=[A-Z])(?=[A-Z][a-z])|(?<=[a-z0-9])(?=[A-Z])|[- \t\n\x0b\f\r]"
)
INVALID_COLUMN_CHAR_PATTERN = "^[0-9]|[^A-Za-z0-9_]"


def to_snake_case(key: Column) -> Column:
    """Convert e.g. ``userID`` to ``user_id``. Only ASCII letters change case; keys starting with ``_`` are unchanged."""
    snake_name = translate(
        regexp_replace(key, WORD_BOUNDARY_PATTERN, "_"),
        ascii_uppercase,
        ascii_lowercase,
    )
    return when(key.startswith("_"), key).otherwise(snake_name)


def to_pascal_case(snake_name: Column) -> Column:
    """Convert e.g. ``user_id`` to ``UserId``. Names starting with ``_`` are unchanged."""

    def capitalize(word: Column) -> Column:
        initial = translate(substring(word, 1, 1), ascii_lowercase, ascii_uppercase)
        return concat(initial, substr(word, lit(2)))

    pascal_name = array_join(transform(split(snake_name, "_"), capitalize), "")
    return when(snake_name.startswith("_"), snake_name).otherwise(pascal_name)


def sanitize_column_name(name: Column) -> Column:
    """Replace a leading digit and each character outside ``A-Za-z0-9_`` with ``_``. An empty name becomes ``_``."""
    return when(name == "", "_").otherwise(
        regexp_replace(name, INVALID_COLUMN_CHAR_PATTERN, "_")
    )


def sanitize_table_name_part(text: ColumnOrName) -> Column:
    """Lowercase an event source or type, replacing each run of characters outside ``A-Za-z0-9_`` with one ``_``."""
    return lower(regexp_replace(text, r"\W+", "_"))


def table_name(
    source_part: Column, type_part: Column, fallback_table: str = FALLBACK_TABLE
) -> Column:
    """Build ``<source>_<type>`` from sanitized name parts, or use the fallback table if there is no usable type."""
    event_table = concat_ws("_", coalesce(source_part, lit(MISSING_SOURCE)), type_part)
    return when(type_part != fallback_table, event_table).otherwise(fallback_table)


def may_route_to(payload: Column, table: str) -> Column:
    """Build a cheap prefilter for an event table's raw payloads, allowing false positives but no false negatives.

    The payload must contain every word of the table name, unless it encodes letters as Unicode escapes. Only an
    object-valued source or type can introduce words absent from the payload, and it leaves an extra ``_`` in the name.
    """
    words = set(re.findall("[a-z]+", table.removeprefix(MISSING_SOURCE)))
    if not words or "" in table.split("_"):
        return lit(True)
    has_words = reduce(
        and_,
        (payload.rlike(f"(?i){word}") for word in sorted(words, key=len, reverse=True)),
    )
    return has_words | payload.contains(r"\u00")


def qualified_table_name(
    project: ColumnOrName, dataset: ColumnOrName, table: ColumnOrName
) -> Column:
    """Build ``project:dataset.table``, or ``dataset.table`` if the project is null."""
    return concat_ws(":", project, concat(dataset, lit("."), table))
