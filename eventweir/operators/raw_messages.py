"""Explode raw messages into rows of members, keys, strings, and the data that normalization would lose.

Each row-generating operator replaces ``payload`` and preserves the other columns. Non-event messages produce no rows.
"""

from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    isnull,
    json_object_keys,
    when,
)

from eventweir.functions.columns import evaluate_once
from eventweir.functions.trees import (
    NORMALIZED_NAMES,
    CONTAINERS,
    JSON_KINDS,
    Tree,
    describe_value,
    dump,
    n_leaves,
    nodes,
    prune,
)
from eventweir.operators.parsing import explode_messages, extract_message_rows


def top_level_members(messages: DataFrame) -> DataFrame:
    """Return the ``raw_key``, ``json_kind`` and ``member_text`` of every top-level member.

    ``member_text`` is an empty string for JSON nulls, and null for arrays and objects.
    """

    def extract_members(tree: Tree) -> list[tuple]:
        return [
            (
                (key, JSON_KINDS[type(value)], None)
                if type(value) in CONTAINERS
                else (key, *describe_value(value))
            )
            for key, value in tree.items()
        ]

    json_kind = col("json_kind")
    return explode_messages(
        messages,
        extract_members,
        "raw_key string, json_kind string, member_text string",
    ).withColumns(
        {
            "json_kind": when(json_kind == "integer", "number").otherwise(json_kind),
            "member_text": when(json_kind == "null", "").otherwise(col("member_text")),
        }
    )


def with_key_count(events: DataFrame) -> DataFrame:
    """Add ``n_keys``, the number of distinct top-level keys, to messages that are known to be events."""
    counted = events.withColumn(
        "n_keys", evaluate_once(array_size(array_distinct(json_object_keys("payload"))))
    )
    # Spark's parser returns null for very long tokens and deeply nested events. Only those fall back to Python.
    unparsed_payload = when(isnull("n_keys"), col("payload"))
    fallback_count = extract_message_rows(
        unparsed_payload, lambda tree: [(len(tree),)], "n_keys bigint"
    )[0]["n_keys"]
    return counted.withColumn("n_keys", coalesce("n_keys", fallback_count))


def distinct_keys(messages: DataFrame) -> DataFrame:
    """Return one row per message and distinct ``raw_key``, at any nesting depth."""

    def extract_keys(tree: Tree) -> list[tuple]:
        return list({(key,) for _, key, _ in nodes(tree)})

    return explode_messages(messages, extract_keys, "raw_key string")


def string_values(messages: DataFrame) -> DataFrame:
    """Return every string value at any depth as ``raw_text``, with the ``raw_key`` of its nearest enclosing member."""

    def extract_strings(tree: Tree) -> list[tuple]:
        return [(key, value) for _, key, value in nodes(tree) if type(value) is str]

    return explode_messages(
        messages, extract_strings, "raw_key string, raw_text string"
    )


def colliding_keys(messages: DataFrame) -> DataFrame:
    """Return one row for each group of keys in an object that normalize to the same name.

    Each row has the normalized ``field_path``, the raw ``keys``, and ``n_values``: the values left after pruning.
    """

    def find_collisions(tree: Tree) -> list[tuple]:
        collisions, queue = [], [("", tree)]
        for prefix, container in queue:
            if type(container) is list:
                queue += [
                    (prefix, item) for item in container if type(item) in CONTAINERS
                ]
                continue
            keys_by_name = defaultdict(list)
            for key, member in container.items():
                keys_by_name[NORMALIZED_NAMES[key]].append(key)
                if type(member) in CONTAINERS:
                    queue.append((f"{prefix}{NORMALIZED_NAMES[key]}.", member))
            for name, keys in keys_by_name.items():
                if len(keys) > 1:
                    collisions.append(
                        (
                            prefix + name,
                            keys,
                            sum(prune(container[key]) is not None for key in keys),
                        )
                    )
        return collisions

    return explode_messages(
        messages,
        find_collisions,
        "field_path string, keys array<string>, n_values bigint",
    )


def prune_messages(messages: DataFrame) -> DataFrame:
    """Return each event as ``pruned_json``, with ``n_leaves`` remaining and ``n_nulls`` and ``n_containers`` removed."""

    def count_json_kinds(tree: Tree) -> Counter:
        return Counter(JSON_KINDS[type(value)] for _, _, value in nodes(tree))

    def build_pruned_row(tree: Tree) -> list[tuple]:
        pruned = prune(tree) or {}
        removed = count_json_kinds(tree) - count_json_kinds(pruned)
        return [
            (
                dump(pruned),
                n_leaves(pruned),
                removed["null"],
                removed["array"] + removed["object"],
            )
        ]

    row_schema = (
        "pruned_json string, n_leaves bigint, n_nulls bigint, n_containers bigint"
    )
    return explode_messages(messages, build_pruned_row, row_schema, exact=True)
