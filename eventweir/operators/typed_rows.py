"""Parse JSON events into typed, nested rows that match a table's schema."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from operator import attrgetter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    isnotnull,
    isnull,
    to_date,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from eventweir.functions import dates
from eventweir.functions.columns import quoted
from eventweir.functions.json_text import (
    UNLIMITED_SIZE_OPTIONS,
    MAX_KEY_LENGTH,
    quote_fractions,
)
from eventweir.functions.shapes import PROCESSING_TIME_FIELD
from eventweir.functions.trees import dump
from eventweir.operators.parsing import extract_message_rows
from eventweir.warehouse.schema import MAX_NESTING, RECORD, SCALAR_TYPES, Field
from eventweir.warehouse.tables import INGEST_DAY

# Events are validated upstream, so a parse failure is an error and must not be stored as nulls.
_JSON_READER_OPTIONS = {**UNLIMITED_SIZE_OPTIONS, "mode": "FAILFAST"}

# Internal column names that cannot collide with a table's columns.
_ARRIVAL, _UNREAD = "~arrived_at", "~unread"

# Long ``withField`` chains on wide or deeply nested structs take minutes to compile or overflow the stack.
_MAX_CHAINED_FIELD_UPDATES = 8


class TypedRowParser:
    """Parses ``event_json`` with a table's schema and adds the processing timestamp and ``ingest_day``.

    Spark's JSON reader rejects days past the end of the month and doesn't convert time zones, so dates are read as
    strings and converted afterwards. The same applies to datetimes, unless the events are already ``localized``.
    One parser is reused for all tables in a load to avoid rebuilding shared expressions.
    """

    def __init__(self, localized: bool):
        self._converters = {"DATE": dates.parse_date} | (
            {} if localized else {"DATETIME": dates.parse_datetime}
        )
        self._text = quote_fractions(col("event_json"))
        self._stamp = dates.truncate_timestamp(
            dates.to_local(quoted(_ARRIVAL)), timedelta(seconds=1)
        )
        self._day = to_date(quoted(_ARRIVAL))

    def rows(
        self, events: DataFrame, fields: Sequence[Field], *extra_exprs: str
    ) -> DataFrame:
        """Parse events that conform to ``fields`` into typed rows, followed by the SQL ``extra_exprs``."""
        event = from_json(
            self._text_for(fields),
            self._read_as(fields, _get_reader_key),
            _JSON_READER_OPTIONS,
        )
        renamed = event.cast(self._read_as(fields, attrgetter("column")))
        arrival_expr = f"arrived_at AS {quoted(_ARRIVAL)}"
        parsed = events.withColumn("event", renamed).selectExpr(
            "event.*", arrival_expr, *extra_exprs
        )

        updates = {
            f.column: self._converted(col(quoted(f.column)), f)
            for f in fields
            if self._has_dates(f)
        }
        for f in fields:
            if (
                f.name == PROCESSING_TIME_FIELD
                and f.type in ("DATETIME", "STRING")
                and not f.is_repeated
            ):
                updates[f.column] = (
                    self._stamp
                    if f.type == "DATETIME"
                    else dates.format_timestamp(self._stamp)
                )
        return parsed.withColumns(updates | {INGEST_DAY: self._day}).drop(_ARRIVAL)

    def can_read(self, fields: Sequence[Field]) -> Column:
        """Return a boolean column that is true for events that ``rows`` can parse."""
        schema = self._read_as(fields, _get_reader_key).add(_UNREAD, StringType())
        event = from_json(
            self._text_for(fields),
            schema,
            {**UNLIMITED_SIZE_OPTIONS, "columnNameOfCorruptRecord": _UNREAD},
        )
        return isnull(event[_UNREAD])

    def _text_for(self, fields: Sequence[Field]) -> Column:
        """Return the JSON to parse, rewriting it in Python only if the schema exceeds Spark's reader limits."""
        if not any(map(_exceeds_reader_limits, fields)):
            return self._text
        rewritten = extract_message_rows(
            "event_json",
            lambda event: [(dump(_rewrite_for_reader(event)),)],
            "text string",
        )
        return quote_fractions(rewritten[0]["text"])

    def _read_as(
        self, fields: Sequence[Field], get_name: Callable[[Field], str]
    ) -> StructType:
        schema = StructType()
        for f in fields:
            if f.type == RECORD:
                element_type = self._read_as(f.children, get_name)
            else:
                element_type = (
                    StringType() if f.type in self._converters else SCALAR_TYPES[f.type]
                )
            schema.add(
                get_name(f), ArrayType(element_type) if f.is_repeated else element_type
            )
        return schema

    def _has_dates(self, field: Field) -> bool:
        return field.type in self._converters or any(
            map(self._has_dates, field.children)
        )

    def _converted(self, value: Column, field: Field, depth: int = 1) -> Column:
        """Recursively convert the dates in a parsed value, leaving fields without dates unchanged."""

        def convert(element: Column) -> Column:
            if field.type != RECORD:
                return self._converters[field.type](element)
            date_fields = filter(self._has_dates, field.children)
            updates = {
                child.column: self._converted(element[child.column], child, depth + 1)
                for child in date_fields
            }
            return _replace_struct_fields(element, field, updates)

        if field.is_repeated:
            return transform(value, convert)
        # Each nested field repeats its parent expression, so periodically bind the parent to a lambda variable.
        return (
            convert(value)
            if depth % _MAX_CHAINED_FIELD_UPDATES
            else transform(array(value), convert)[0]
        )


def _exceeds_reader_limits(field: Field) -> bool:
    return (
        field.is_folded
        or len(field.key) > MAX_KEY_LENGTH
        or any(map(_exceeds_reader_limits, field.children))
    )


def _get_reader_key(field: Field) -> str:
    return _shorten_key(field.key)


def _shorten_key(key: str) -> str:
    return (
        key
        if len(key) <= MAX_KEY_LENGTH
        else "~" + hashlib.sha256(key.encode()).hexdigest()
    )


def _rewrite_for_reader(value: Any, depth: int = 0) -> Any:
    """Hash overlong keys and serialize objects nested deeper than ``MAX_NESTING`` as JSON strings."""
    if type(value) is list:
        return [_rewrite_for_reader(item, depth + 1) for item in value]
    if type(value) is not dict:
        return value
    if depth > MAX_NESTING:
        return dump(value)
    return {
        _shorten_key(key): _rewrite_for_reader(child, depth + 1)
        for key, child in value.items()
    }


def _replace_struct_fields(
    struct: Column, field: Field, updates: Mapping[str, Column]
) -> Column:
    """Replace struct fields, chaining ``withField`` for a few updates and rebuilding the struct otherwise."""
    if len(updates) > _MAX_CHAINED_FIELD_UPDATES:
        columns = [
            updates.get(child.column, struct[child.column]).alias(child.column)
            for child in field.children
        ]
        return when(isnotnull(struct), F.struct(*columns))
    for name, column in updates.items():
        struct = struct.withField(quoted(name), column)
    return struct
