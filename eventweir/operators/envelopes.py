"""Build and validate the message envelope that producers wrap their data in."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    replace,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from eventweir.functions import dates
from eventweir.operators.events import parse_events

# The envelope schema expected from producers: each field, in order, and its type.
EXPECTED_ENVELOPE = {
    "Id": "string",
    "Source": "string",
    "Type": "string",
    "SchemaVersion": "integer",
    "DataVersion": "integer",
    "Data": "object",
    "CreatedAt": "datetime",
}


def to_messages(
    df: DataFrame,
    source: str,
    event_id: Column,
    event_type: Column,
    created_at: Column,
    data: Column,
) -> DataFrame:
    """Convert each row of an application table to a message, given its id, type, UTC timestamp and data struct.

    Messages are sequenced by id, with the payload hash as a tiebreaker. ``arrived_at`` is the job's current time.
    """
    envelope = struct(
        event_id.cast("string").alias("id"),
        lit(source).alias("source"),
        event_type.alias("type"),
        concat(
            replace(dates.format_timestamp(created_at), lit(" "), lit("T")), lit("Z")
        ).alias("created_at"),
        data.alias("data"),
    )
    payload = to_json(envelope, {"ignoreNullFields": "false"})
    serialized = df.select(
        event_id.alias("id"), payload.alias("payload"), created_at.alias("created_at")
    )
    return serialized.select(
        struct("id", xxhash64("payload").alias("tie")).alias("seq"),
        "payload",
        coalesce("created_at", dates.now()).alias("event_time"),
        dates.now().alias("arrived_at"),
    )


def check_envelopes(messages: DataFrame) -> DataFrame:
    """Replace each event's ``payload`` with one typed column per envelope field, plus validation results.

    A field that is missing or has the wrong type is null, and is listed in ``missing_fields`` or
    ``mistyped_fields``. ``is_valid`` is true if both lists are empty.
    """
    events = parse_events(
        messages, envelope=tuple(EXPECTED_ENVELOPE), kind_only=["Data"]
    )
    presence_checks = {
        name: isnotnull(f"envelope.{name}") for name in EXPECTED_ENVELOPE
    }
    missing = [when(~is_present, name) for name, is_present in presence_checks.items()]
    mistyped = [
        when(is_present & isnull(name), name)
        for name, is_present in presence_checks.items()
    ]
    return (
        events.withColumns(
            {
                name: _typed_member(name, field_type)
                for name, field_type in EXPECTED_ENVELOPE.items()
            }
        )
        .withColumn("missing_fields", array_compact(array(missing)))
        .withColumn("mistyped_fields", array_compact(array(mistyped)))
        .withColumn("is_valid", size("missing_fields") + size("mistyped_fields") == 0)
        .drop("envelope", "old_stamp")
    )


def _typed_member(name: str, expected_type: str) -> Column:
    actual_type = col(f"envelope.{name}.kind")
    text = col(f"envelope.{name}.text")
    if expected_type == "datetime":
        return when(dates.is_datetime(text), text.try_cast("timestamp_ntz"))
    return when(
        actual_type == expected_type,
        text.try_cast("bigint") if expected_type == "integer" else text,
    )
