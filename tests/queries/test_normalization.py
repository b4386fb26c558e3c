from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from eventweir.queries import normalization
from tests.model import loads, values
from tests.rows import assert_rows_equal


def get_input_strings(tables):
    """Return (nearest key, value) for every string value in the input payloads."""
    nodes = [node for _, tree in tables.trees() for node in values.nodes(tree)]
    return [(key, value) for _, key, value in nodes if isinstance(value, str)]


def test_clean_field_names(spark, tables):
    counts = Counter(
        key
        for _, tree in tables.trees()
        for key in {key for _, key, _ in values.nodes(tree)}
    )
    expected = [(key, *values.name_steps(key), n) for key, n in counts.items()]
    assert_rows_equal(normalization.clean_field_names(spark, tables.path), expected)


def test_key_collisions(spark, tables):
    def find_collisions(value, prefix):
        if isinstance(value, list):
            for item in value:
                yield from find_collisions(item, prefix)
        elif isinstance(value, dict):
            for name, keys in loads.groups(value, values.clean):
                if len(keys) > 1:
                    n_values = sum(
                        not values.is_empty(values.prune(value[key])) for key in keys
                    )
                    yield prefix + name, keys, max(n_values - 1, 0)
                for key in keys:
                    yield from find_collisions(value[key], f"{prefix}{name}.")

    expected = []
    for record, tree in tables.trees():
        for path, collisions in loads.groups(
            find_collisions(tree, ""), lambda collision: collision[0]
        ):
            all_keys = sorted({key for _, keys, _ in collisions for key in keys})
            expected.append(
                (
                    record.record_id,
                    path,
                    len(collisions),
                    all_keys,
                    sum(n_overwritten for *_, n_overwritten in collisions),
                )
            )
    assert_rows_equal(normalization.key_collisions(spark, tables.path), expected)


def test_localize_datetimes(spark, tables):
    counts = Counter(text for _, text in get_input_strings(tables))
    expected = [
        (text, str(local_time), n)
        for text, n in counts.items()
        if (local_time := values.to_local(text))
    ]
    assert_rows_equal(normalization.localize_datetimes(spark, tables.path), expected)


def test_classify_strings(spark, tables):
    expected = []
    for group_key, pairs in loads.groups(
        get_input_strings(tables), lambda pair: (pair[0], values.string_type(pair[1]))
    ):
        texts = [text for _, text in pairs]
        expected.append(
            (*group_key, len(texts), len(set(texts)), min(texts), max(texts))
        )
    assert_rows_equal(normalization.classify_strings(spark, tables.path), expected)


def test_epoch_to_local(spark, tables):
    def epoch_to_local_string(seconds):
        try:
            local_time = values.format_local_timestamp(
                datetime(1970, 1, 1) + timedelta(seconds=seconds)
            )
        except OverflowError:
            return None
        return local_time if local_time >= "1900" else None

    expected = [
        (m.seq, path, value, epoch_to_local_string(value))
        for m in loads.filter_events(tables.kafka())
        for path, value in values.get_leaf_values(m.event)
        if path.endswith("Epoch") and values.is_long(value)
    ]
    assert_rows_equal(normalization.epoch_to_local(spark, tables.path), expected)


def test_prune_empty_values(spark, tables):
    expected = []
    for record, tree in tables.trees():
        pruned = values.prune(tree)
        before, after = (
            Counter(values.get_json_type(value) for *_, value in values.nodes(root))
            for root in (tree, pruned)
        )
        removed = before - after
        counts = (
            len(values.get_leaf_values(pruned)),
            removed["null"],
            removed["array"] + removed["object"],
        )
        expected.append((record.record_id, values.by_value(pruned), *counts))
    assert_rows_equal(normalization.prune_empty_values(spark, tables.path), expected)


def test_normalize_events(spark, tables):
    expected = [
        (
            m.seq,
            m.content,
            sorted(m.event),
            len(values.get_leaf_values(m.event)),
            values.depth(m.event),
        )
        for m in loads.filter_events(tables.kafka())
    ]
    assert_rows_equal(normalization.normalize_events(spark, tables.path), expected)


def test_flatten_events(spark, tables):
    def to_typed_columns(value):
        if values.get_json_type(value) == "number":
            return (
                "number",
                None,
                float(Decimal(value)),
                value if values.is_long(value) else None,
            )
        return values.get_json_type(value), values.text_of(value), None, None

    events = loads.filter_events(tables.kafka())
    expected = [
        (m.seq, path, *to_typed_columns(value))
        for m in events
        for path, value in values.get_leaf_values(m.event)
    ]
    assert_rows_equal(normalization.flatten_events(spark, tables.path), expected)


def test_stamp_processing_time(spark, tables):
    expected = [
        (
            r.record_id,
            values.format_local_timestamp(r.landed_at),
            r.landed_at.date(),
            "ProcessingTime" in values.prune(tree, True),
        )
        for r, tree in tables.trees()
    ]
    assert_rows_equal(normalization.stamp_processing_time(spark, tables.path), expected)


def test_validate_envelopes(spark, tables):
    def read_string(value):
        return value if isinstance(value, str) else None

    def read_long(value):
        return value if values.is_long(value) else None

    readers = {
        "Id": read_string,
        "Source": read_string,
        "Type": read_string,
        "SchemaVersion": read_long,
        "DataVersion": read_long,
        "Data": lambda value: value if isinstance(value, dict) else None,
        "CreatedAt": lambda value: values.to_local(read_string(value) or ""),
    }
    expected = []
    for m in loads.filter_events(tables.kafka()):
        envelope = {name: read(m.event.get(name)) for name, read in readers.items()}
        missing = [name for name in readers if name not in m.event]
        mistyped = [
            name for name in readers if name in m.event and envelope[name] is None
        ]
        scalars = [value for name, value in envelope.items() if name != "Data"]
        expected.append(
            (m.seq, *scalars, missing, mistyped, not missing and not mistyped)
        )
    assert_rows_equal(normalization.validate_envelopes(spark, tables.path), expected)
