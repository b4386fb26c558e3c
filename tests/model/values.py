"""Reference implementation for parsing, normalizing and inspecting a single JSON value."""

import calendar
import json
import re
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from functools import cache
from zoneinfo import ZoneInfo

LOCAL_TIMEZONE = ZoneInfo("America/Sao_Paulo")
FALLBACK_TABLE = "fallback_table"


def _reject_constant(name):
    raise ValueError(name)


def _deduplicate_keys(pairs):
    members = {}
    for key, value in pairs:
        members.pop(key, None)
        members[key] = value
    return members


JSON_DECODER = json.JSONDecoder(
    object_pairs_hook=_deduplicate_keys, parse_constant=_reject_constant
)


def parse_payload(payload):
    try:
        value, _ = JSON_DECODER.raw_decode((payload or "").lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_rejection_reason(payload):
    if not (payload or "").strip(" \t\r\n"):
        return "empty"
    try:
        JSON_DECODER.decode(payload)
    except ValueError:
        return "malformed"
    return "not_object"


@cache
def name_steps(key):
    """Return the key in snake_case, in PascalCase and as a valid column name."""
    snake = key
    if not key.startswith("_"):
        snake = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", snake)
        snake = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", snake)
        snake = "".join(
            "_" if c in "- \t\n\r\f\v" else c.lower() if c.isascii() else c
            for c in snake
        )
    pascal = snake
    if not snake.startswith("_"):
        words = [word for word in snake.split("_") if word]
        pascal = "".join(
            (word[0].upper() if word[0].isascii() else word[0]) + word[1:]
            for word in words
        )
    sanitized = [
        c if c.isascii() and (c.isalpha() or (c.isdigit() and i)) else "_"
        for i, c in enumerate(pascal)
    ]
    return snake, pascal, "".join(sanitized) or "_"


def clean(key):
    return name_steps(key)[2]


def to_date(text):
    match = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", text, re.ASCII)
    if not match:
        return None
    year, month, day = map(int, match.groups())
    if year < 1 or not 1 <= month <= 12 or not 1 <= day <= 31:
        return None
    return date(year, month, min(day, calendar.monthrange(year, month)[1]))


def to_local(text):
    zoned_match = re.fullmatch(
        r"(.{10})T(\d\d):(\d\d):(\d\d)(\.\d{1,9})?(Z|[+-]\d\d:\d\d)", text, re.ASCII
    )
    match = zoned_match or re.fullmatch(
        r"(.{10}) (\d\d):(\d\d):(\d\d)(\.\d{3,6})?()", text, re.ASCII
    )
    if not match or not (day := to_date(match[1])):
        return None
    hour = int(match[2])
    minute = int(match[3])
    second = int(match[4])
    is_midnight = (hour, minute, second) == (24, 0, 0) and not float(match[5] or 0)
    if not is_midnight and (hour > 23 or minute > 59 or second > 59):
        return None
    zone = UTC if match[6] == "Z" else LOCAL_TIMEZONE
    if len(match[6]) > 1:
        offset = timedelta(hours=int(match[6][1:3]), minutes=int(match[6][4:]))
        if int(match[6][4:]) > 59 or offset > timedelta(hours=18):
            return None
        zone = timezone(-offset if match[6][0] == "-" else offset)
    naive_dt = datetime(day.year, day.month, day.day) + timedelta(
        hours=hour, minutes=minute, seconds=second
    )
    return (
        naive_dt.replace(tzinfo=zone)
        .astimezone(UTC)
        .astimezone(LOCAL_TIMEZONE)
        .replace(tzinfo=None)
    )


def string_type(text):
    return "DATETIME" if to_local(text) else "DATE" if to_date(text) else "STRING"


def format_local_timestamp(utc):
    return str(
        utc.replace(tzinfo=UTC, microsecond=0)
        .astimezone(LOCAL_TIMEZONE)
        .replace(tzinfo=None)
    )


def is_empty(value):
    return value is None or value == [] or value == {}


def prune(value, normalize=False):
    if isinstance(value, list):
        return [
            item
            for item in (prune(item, normalize) for item in value)
            if not is_empty(item)
        ]
    if isinstance(value, dict):
        members = [
            (clean(key) if normalize else key, prune(member, normalize))
            for key, member in value.items()
        ]
        return {key: member for key, member in members if not is_empty(member)}
    if normalize and isinstance(value, str):
        return str(to_local(value) or value)
    return value


def normalize_payload(payload, normalize_fields=True):
    tree = parse_payload(payload)
    if tree is None:
        return None
    return {
        name: value
        for name, value in prune(tree, normalize_fields).items()
        if name != "ProcessingTime"
    }


def get_json_type(value):
    if value is None:
        return "null"
    return {
        bool: "boolean",
        int: "number",
        float: "number",
        str: "string",
        list: "array",
        dict: "object",
    }[type(value)]


def is_long(value):
    return type(value) is int and -(2**63) <= value < 2**63


def text_of(value):
    """Format a scalar as a string. Return None for nulls, arrays and objects."""
    if isinstance(value, list | dict) or value is None:
        return None
    if isinstance(value, float):
        digits = format(Decimal(repr(value)), "f")
        return digits if "." in digits else digits + ".0"
    return value if isinstance(value, str) else json.dumps(value)


def format_key(value):
    if isinstance(value, list | dict):
        return json.dumps(
            value, separators=(",", ":"), ensure_ascii=False, sort_keys=True
        )
    return text_of(value)


def dedup_key(event):
    return format_key(event["Id"]) if "Id" in event else "NoId"


def by_value(value):
    """Return a canonical, hashable representation for comparing JSON values."""
    if isinstance(value, dict):
        return "object", tuple(
            sorted((key, by_value(member)) for key, member in value.items())
        )
    if isinstance(value, list):
        return "array", tuple(map(by_value, value))
    return get_json_type(value), (
        Decimal(repr(value)) if get_json_type(value) == "number" else value
    )


def get_destination_table(event):
    def get_name_part(name, default):
        return re.sub(
            "[^A-Za-z0-9_]+", "_", format_key(event.get(name, default))
        ).lower()

    event_type = get_name_part("Type", FALLBACK_TABLE)
    return (
        FALLBACK_TABLE
        if event_type == FALLBACK_TABLE
        else f"{get_name_part('Source', 'without_source')}_{event_type}"
    )


def nodes(value, path="", key=None):
    """Yield (path, nearest key, value) for every nested node. Paths include array indices."""
    children = []
    if isinstance(value, dict):
        children = [
            (f"{path}.{name}".lstrip("."), name, member)
            for name, member in value.items()
        ]
    elif isinstance(value, list):
        children = [(f"{path}[{i}]", key, item) for i, item in enumerate(value)]
    for child in children:
        yield child
        yield from nodes(child[2], child[0], child[1])


def get_leaf_values(value):
    return [
        (path, leaf)
        for path, _, leaf in nodes(value)
        if leaf is not None and not isinstance(leaf, list | dict)
    ]


def field_path(path):
    return re.sub(r"\[\d+\]", "", path)


def depth(value):
    if not isinstance(value, list | dict):
        return 0
    return 1 + max(
        map(depth, value.values() if isinstance(value, dict) else value), default=0
    )
