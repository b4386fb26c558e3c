"""Tests for JSON processing in Python and on the JVM. All malformed inputs are synthetic."""

import json
import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from eventweir.functions import json_text, trees
from eventweir.operators.events import parse_events
from eventweir.operators.raw_messages import prune_messages, with_key_count
from tests.awkward import DATE_STRINGS, INVALID_PAYLOADS, EDGE_CASE_KEYS, RAW_EVENTS
from tests.model import values
from tests.rows import assert_rows_equal, evaluate_expressions, create_messages_df

scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
    | st.sampled_from([*DATE_STRINGS, "1e+22,", "Infinity"])
)
keys = st.sampled_from(EDGE_CASE_KEYS) | st.text("aAb_", max_size=3)
json_values = st.recursive(
    scalars,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(keys, children, max_size=4),
)
objects = st.dictionaries(keys, json_values, max_size=5)


@given(objects, st.booleans())
def test_pruning_and_normalization_match_model(tree, normalize):
    assert (trees.prune(tree, normalize) or {}) == values.prune(tree, normalize)


@given(objects)
def test_pruning_is_idempotent(tree):
    assert trees.prune(trees.prune(tree)) == trees.prune(tree)


@given(objects)
def test_serialization_round_trips_and_ignores_key_order(tree):
    text = trees.dump(tree)
    assert values.by_value(json.loads(text)) == values.by_value(tree)
    assert trees.dump(dict(reversed(tree.items()))) == text


def test_numbers_are_serialized_without_exponents():
    assert (
        trees.dump([1e22, -1.5e-7, "1e+22,"])
        == '[10000000000000000000000.0,-0.00000015,"1e+22,"]'
    )
    assert [trees.describe_value(number)[1] for number in (1.50, 1e3, -1e-5, -7)] == [
        "1.5",
        "1000.0",
        "-0.00001",
        "-7",
    ]


def test_jvm_and_python_parsers_agree_on_event_validity(spark):
    rng = random.Random(3)
    base_payload = r' {"a":[1,-2.5e3,true,null],"b":{"c":"x\né"}} '
    mutated_payloads = []
    for _ in range(4000):
        position = rng.randrange(len(base_payload))
        mutated_payloads.append(
            base_payload[:position]
            + rng.choice(["", *"{}[],:\"\\0-+.eE \t'/"])
            + base_payload[position + rng.randint(0, 2) :]
        )
    payloads = [*INVALID_PAYLOADS, *RAW_EVENTS, *mutated_payloads]

    decode = trees.make_decoder()
    assert [decode(text or "") for text in payloads] == [
        values.parse_payload(text) for text in payloads
    ]
    status_col = when(json_text.is_event("text"), "event").otherwise(
        json_text.rejection_reason("text")
    )
    expected = [
        (
            "event"
            if values.parse_payload(text) is not None
            else values.get_rejection_reason(text)
        )
        for text in payloads
    ]
    assert evaluate_expressions(spark, payloads, status_col) == expected


def test_both_parsers_handle_deep_nesting_and_long_keys(spark):
    long_key = "k" * 60_000
    events = ['{"a":' + "[" * n + "1" + "]" * n + "}" for n in (2000, 30_000)]
    events.append(f'{{"{long_key}":"x","{long_key}2":"{long_key}"}}')
    malformed = [events[1][:-2] + "}", f'{{"{long_key}\\x":1}}', f'{{"{long_key}":}}']
    decode = trees.make_decoder()
    expected_validity = [True] * 3 + [False] * 3
    assert (
        evaluate_expressions(spark, events + malformed, json_text.is_event("text"))
        == expected_validity
    )
    assert [
        decode(text) is not None for text in events + malformed
    ] == expected_validity
    assert [trees.dump(trees.prune(decode(text))) for text in events] == events
    assert_rows_equal(
        with_key_count(create_messages_df(spark, events)).select("seq", "n_keys"),
        enumerate([1, 1, 2]),
    )


def test_preserves_numbers_beyond_double_precision_and_range(spark):
    text = '{"a":12345678901234567.891,"b":[1.5e400,-1e-400,0.1]}'
    assert prune_messages(create_messages_df(spark, [text])).first().pruned_json == text
    assert trees.dump(trees.make_decoder()('{"a":-2.5E+999}')) == '{"a":-2.5E+999}'


def test_invalid_utf8_and_unpaired_surrogates_are_replaced(spark):
    payloads = [(b'{"a":"\xff"}',), (rb'{"a":"\ud83d"}',)]
    messages_df = spark.createDataFrame(payloads, "bytes binary").selectExpr(
        "string(bytes) AS payload"
    )
    assert [
        row.event_json for row in parse_events(messages_df, "event_json").collect()
    ] == 2 * ['{"A":"�"}']


def test_digest_equality_matches_value_equality(spark):
    sample_values = [
        1,
        1.0,
        "1",
        "1.0",
        10,
        10.0,
        1.05,
        0,
        -0.0,
        True,
        [1.0],
        [1],
        "1.0,",
        "1,",
        1e22,
        10**22,
    ]
    payloads = [trees.dump({"a": value}) for value in sample_values]
    digests = evaluate_expressions(
        spark, payloads, json_text.content_digest(col("text"))
    )
    canonical_values = [values.by_value(value) for value in sample_values]
    assert [digests.index(digest) for digest in digests] == [
        canonical_values.index(value) for value in canonical_values
    ]


def test_leaf_count_ignores_json_delimiters_inside_strings(spark):
    events = [{}, {"a": ""}, {'":': ['",', {"b": [[False], -1.5]}], "c\\": "\\"}]
    counts = evaluate_expressions(
        spark, map(trees.dump, events), json_text.count_leaves("text")
    )
    assert counts == [trees.n_leaves(event) for event in events] == [0, 1, 4]
