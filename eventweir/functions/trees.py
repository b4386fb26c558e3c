"""Decode a JSON message and traverse its tree. This is the only Python code that runs per message.

Spark's native JSON types are unsuitable here. Structs need a schema up front, and VARIANT loses the key order
needed to resolve name collisions and rounds numbers of more than 38 digits. The traversal only normalizes and
describes a single message; all operations across messages or against tables are left to Spark.
"""

import json
import math
import re
import sys
from calendar import monthrange
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from typing import Any
from zoneinfo import ZoneInfo

from eventweir.functions.dates import DATE_PATTERN, DATETIME_PATTERN, LOCAL_ZONE
from eventweir.functions.names import INVALID_COLUMN_CHAR_PATTERN, WORD_BOUNDARY_PATTERN

Tree = dict[str, Any]


@dataclass(frozen=True)
class RawNumber:
    """A number preserved as its original text because a double cannot represent it."""

    text: str


# Schema outline entries have the format "<path> PART_BREAK <type> PART_BREAK <IN_ARRAY or empty>".
ENTRY_BREAK = "\x1e"
PART_BREAK = "\x1f"
IN_ARRAY = "*"
# Percent-encode reserved characters in unsanitized keys so that field paths are unambiguous.
PATH_ESCAPES = {
    character: f"%{ord(character):02X}"
    for character in ("%", ".", ENTRY_BREAK, PART_BREAK)
}

JSON_KINDS = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "number",
    RawNumber: "number",
    str: "string",
    list: "array",
    dict: "object",
}
CONTAINERS = frozenset((dict, list))

_ZONE = ZoneInfo(LOCAL_ZONE)
_PATH_ESCAPE_TABLE = str.maketrans(PATH_ESCAPES)
_is_date = re.compile(DATE_PATTERN).fullmatch
_is_datetime = re.compile(DATETIME_PATTERN).fullmatch
# Matches any string escape sequence; group 1 captures an unpaired surrogate.
_ESCAPE = re.compile(
    r"\\u[dD][89abAB]..\\u[dD][c-fC-F]..|(\\u[dD][89a-fA-F][0-9a-fA-F]{2})|\\."
)
# A cheap check for scientific notation, and a tokenizer that skips strings and captures such numbers in group 1.
_EXPONENT = re.compile(r"e[+-][0-9]{2,3}[,\]}]")
_STRING_OR_NUMBER = re.compile(r'"(?:[^"\\]|\\.)*+"|([0-9.]++e[+-][0-9]+)|[0-9.]+')
_ENCODER = json.JSONEncoder(
    ensure_ascii=False, check_circular=False, separators=(",", ":"), sort_keys=True
)


def make_decoder(exact: bool = False) -> Callable[[str], Tree | None]:
    """Build a strict decoder with no depth limit that returns a string's leading JSON object, or None if invalid.

    Decimals are parsed as doubles, or as ``RawNumber`` if they would overflow or, with ``exact``, lose precision.
    """
    sys.set_int_max_str_digits(0)

    def parse_float(text: str) -> float | RawNumber:
        value = float(text)
        return (
            RawNumber(text)
            if math.isinf(value) or (exact and _loses_precision(value, text))
            else value
        )

    # ``int`` rejects NaN and Infinity, which are not valid in strict JSON.
    hooks = {
        "object_pairs_hook": _deduplicate_keys,
        "parse_constant": int,
        "parse_float": parse_float,
    }
    c_decoder = json.JSONDecoder(**hooks)
    py_decoder = json.JSONDecoder(**hooks)
    # Unlike the C scanner, the Python scanner and the traversals below keep frames on the heap, allowing deep nesting.
    py_decoder.scan_once = json.scanner.py_make_scanner(py_decoder)

    def decode(text: str) -> Tree | None:
        text = text.lstrip(" \t\r\n")
        if not text.startswith("{"):
            return None
        if "\\u" in text:
            # Replace unpaired surrogates, which cannot be encoded as UTF-8.
            text = _ESCAPE.sub(
                lambda escape: "\\ufffd" if escape[1] else escape[0], text
            )
        if (n_frames := 1000 + 2 * len(text)) > sys.getrecursionlimit():
            sys.setrecursionlimit(n_frames)
        try:
            try:
                return c_decoder.raw_decode(text)[0]
            except RecursionError:
                return py_decoder.raw_decode(text)[0]
        except ValueError:
            return None

    return decode


def _loses_precision(value: float, text: str) -> bool:
    if value == 0:
        return re.match("[-0.]*[1-9]", text) is not None
    return Decimal(repr(value)) != Decimal(text)


def _deduplicate_keys(pairs: list[tuple[str, Any]]) -> Tree:
    """Deduplicate object keys, keeping the value and position of the last occurrence."""
    members = dict(pairs)
    if len(members) == len(pairs):
        return members
    return {key: members[key] for key in reversed(dict(reversed(pairs)))}


class _NormalizedNameCache(dict):
    """Python equivalent of the key normalization in ``functions.names``, memoized because keys repeat."""

    CAPACITY = 100_000

    def __missing__(self, key: str) -> str:
        # Convert case on bytes so that only ASCII letters are affected.
        name = key
        if not name.startswith("_"):
            name = re.sub(WORD_BOUNDARY_PATTERN, "_", name).encode().lower().decode()
        if not name.startswith("_"):
            name = "".join(
                word.encode().capitalize().decode() for word in name.split("_")
            )
        if len(self) >= self.CAPACITY:
            self.clear()
        return self.setdefault(
            key, re.sub(INVALID_COLUMN_CHAR_PATTERN, "_", name) or "_"
        )


NORMALIZED_NAMES = _NormalizedNameCache()


def localize(text: str) -> str:
    """Convert a datetime to local ``yyyy-MM-dd HH:mm:ss`` like ``dates.parse_datetime``; leave other strings as is."""
    if not _is_datetime(text):
        return text
    try:
        timestamp = _parse_datetime(text)
        if timestamp.tzinfo is None:
            timestamp = datetime.combine(timestamp, timestamp.time(), _ZONE).astimezone(
                UTC
            )
        return timestamp.astimezone(_ZONE).isoformat(" ")[:19]
    except OverflowError:
        return _localize_out_of_range(text)


def _localize_out_of_range(text: str) -> str:
    """Localize a sentinel datetime whose UTC time is outside the years 1-9999, clamping the result to that range."""
    if not text.startswith("9999"):
        return "0001-01-01 00:00:00"
    prior_year_local = min(localize("9998" + text[4:]), "9998-12-31 23:59:59")
    return "9999" + prior_year_local[4:]


def _parse_datetime(text: str) -> datetime:
    """Parse an ISO datetime, clamping the day to the end of the month and accepting hour 24."""
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        year, month, day, hour = (
            int(text[:4]),
            int(text[5:7]),
            int(text[8:10]),
            int(text[11:13]),
        )
        day = min(day, monthrange(year, month)[1])
        return datetime.fromisoformat(f"{text[:8]}{day:02d} 00{text[13:]}") + timedelta(
            hours=hour
        )


def prune(value: Any, normalize: bool = False) -> Any:
    """Recursively remove nulls and empty containers, returning None if nothing remains.

    With ``normalize``, also normalize keys and convert datetimes to local time. If keys collide, keep the last value.
    """
    value_type = type(value)
    if value_type is str:
        return localize(value) if normalize and ":" in value else value
    if value_type is dict:
        members = {}
        for key, member in value.items():
            if (pruned := prune(member, normalize)) is not None:
                members[NORMALIZED_NAMES[key] if normalize else key] = pruned
        return members or None
    if value_type is list:
        return [
            pruned for item in value if (pruned := prune(item, normalize)) is not None
        ] or None
    return value


def dump(container: Tree | list) -> str:
    """Serialize to canonical JSON (compact, sorted keys, no exponents), so that equal trees produce equal text."""
    try:
        text = _ENCODER.encode(container)
    except (TypeError, RecursionError):
        return "".join(_serialize_fallback(container, []))
    if _EXPONENT.search(text):
        return _STRING_OR_NUMBER.sub(
            lambda token: _expand_exponent(token[1]) if token[1] else token[0], text
        )
    return text


def _serialize_fallback(value: Any, parts: list[str]) -> list[str]:
    """Append JSON to ``parts`` for a value the C encoder cannot handle due to a ``RawNumber`` or deep nesting."""
    value_type = type(value)
    if value_type not in CONTAINERS:
        parts.append(
            _ENCODER.encode(value)
            if value_type is str or value is None
            else describe_value(value)[1]
        )
        return parts
    parts.append("{" if value_type is dict else "[")
    for index, item in enumerate(sorted(value) if value_type is dict else value):
        parts.append(
            ("," if index else "")
            + (f"{_ENCODER.encode(item)}:" if value_type is dict else "")
        )
        _serialize_fallback(value[item] if value_type is dict else item, parts)
    parts.append("}" if value_type is dict else "]")
    return parts


def _expand_exponent(number: str) -> str:
    if "e" not in number and "." in number:
        return number
    digits = format(Decimal(number), "f")
    return digits if "." in digits else digits + ".0"


def describe_value(value: Any) -> tuple[str, str]:
    """Return a value's JSON type (integer is distinct from number) and text (strings as is, other values as JSON)."""
    value_type = type(value)
    if value_type is str:
        return "string", value
    if value_type is float:
        return "number", _expand_exponent(repr(value))
    if value_type is RawNumber:
        return "number", value.text
    return JSON_KINDS[value_type], (
        str(value).lower() if value_type is int or value_type is bool else dump(value)
    )


def depth(container: Tree | list) -> int:
    """Return the maximum nesting depth of objects and arrays. A flat container has depth 1."""
    children = container.values() if type(container) is dict else container
    return 1 + max(
        [depth(child) for child in children if type(child) in CONTAINERS], default=0
    )


def n_leaves(container: Tree | list) -> int:
    """Count the scalar values, including nulls, at any depth."""
    children = container.values() if type(container) is dict else container
    return sum(
        [n_leaves(child) if type(child) in CONTAINERS else 1 for child in children]
    )


def has_values(value: Any) -> bool:
    """Check whether a value is or contains a non-null scalar, i.e. whether anything would remain after pruning."""
    if type(value) not in CONTAINERS:
        return value is not None
    for child in value.values() if type(value) is dict else value:
        if has_values(child):
            return True
    return False


def nodes(tree: Tree, positions: bool = True) -> list[tuple[str, str, Any]]:
    """List every node as (path, nearest key, value), with paths like ``Data.Lines[0].Total`` or ``Data.Lines.Total``."""
    all_nodes = [(key, key, value) for key, value in tree.items()]
    for path, key, value in all_nodes:
        if type(value) is dict:
            all_nodes += [
                (f"{path}.{name}", name, member) for name, member in value.items()
            ]
        elif type(value) is list:
            all_nodes += [
                (f"{path}[{index}]" if positions else path, key, item)
                for index, item in enumerate(value)
            ]
    return all_nodes


def outline(event: Tree) -> str:
    """Encode a pruned event's field paths and types as a sorted schema outline, parsed by ``functions.shapes``."""
    entries = set()
    objects = [("", event)]
    for prefix, members in objects:
        for key, value in members.items():
            name = key if key.isalnum() else key.translate(_PATH_ESCAPE_TABLE)
            if type(value) is list:
                entries.update(
                    f"{prefix}{name}{PART_BREAK}{item_type}{PART_BREAK}{IN_ARRAY}"
                    for item_type in _infer_element_types(value)
                )
                objects += [
                    (f"{prefix}{name}.", item) for item in value if type(item) is dict
                ]
            else:
                entries.add(
                    f"{prefix}{name}{PART_BREAK}{_infer_type(value)}{PART_BREAK}"
                )
                if type(value) is dict:
                    objects.append((f"{prefix}{name}.", value))
    return ENTRY_BREAK.join(sorted(entries))


def _infer_element_types(array: list) -> set[str]:
    item_types = set(map(_infer_type, array))
    return (
        {"STRING"}
        if len(item_types) > 1 and item_types <= {"STRING", "DATE", "DATETIME"}
        else item_types
    )


def _infer_type(value: Any) -> str:
    value_type = type(value)
    if value_type is str:
        if value[4:5] != "-":
            return "STRING"
        return (
            "DATETIME"
            if _is_datetime(value)
            else "DATE" if _is_date(value) else "STRING"
        )
    if value_type is int:
        return (
            "INTEGER"
            if -(2**63) <= value < 2**63
            else "NUMERIC" if abs(value) < 10**29 else "HUGE"
        )
    if value_type is float:
        return "NUMERIC" if abs(value) < 1e29 else "HUGE"
    return (
        "BOOLEAN"
        if value_type is bool
        else (
            "RECORD"
            if value_type is dict
            else "ARRAY" if value_type is list else "HUGE"
        )
    )
