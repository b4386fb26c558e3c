import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from eventweir.functions import names
from eventweir.functions.trees import NORMALIZED_NAMES
from eventweir.operators.events import parse_events, route
from tests.awkward import EDGE_CASE_KEYS, RAW_EVENTS
from tests.model import values
from tests.rows import evaluate_expressions, create_messages_df

KEY_CHARACTERS = "abXY01_- .\té"


@pytest.mark.parametrize(
    ("key", "name"),
    [
        ("userID", "UserId"),
        ("VAT", "Vat"),
        ("a__b", "AB"),
        ("1st", "_st"),
        ("a.b", "A_b"),
        ("_rev", "_rev"),
        ("", "_"),
    ],
)
def test_normalizes_keys_to_column_names(key, name):
    assert NORMALIZED_NAMES[key] == name


@given(st.text(KEY_CHARACTERS) | st.text())
def test_python_key_normalization_matches_model(key):
    assert NORMALIZED_NAMES[key] == values.clean(key)


def test_spark_key_normalization_matches_model(spark):
    rng = random.Random(2)
    keys = EDGE_CASE_KEYS + [
        "".join(rng.choices(KEY_CHARACTERS, k=rng.randint(1, 7))) for _ in range(3000)
    ]
    snake_case_col = names.to_snake_case(col("text"))
    steps = (
        snake_case_col,
        names.to_pascal_case(snake_case_col),
        names.sanitize_column_name(names.to_pascal_case(snake_case_col)),
    )
    assert evaluate_expressions(spark, keys, *steps) == [
        values.name_steps(key) for key in keys
    ]


def test_routing_by_source_and_type(spark):
    routes = [
        ({"source": "App.x", "TYPE": "a--WasSent"}, "app_x_a_wassent"),
        ({"type": "a-b", "source": None}, "without_source_a_b"),
        ({"source": "a", "type": ["b", 1]}, "a__b_1_"),
        ({"source": "", "type": 5}, "_5"),
        ({"source": "a", "type": "fallback_table"}, "a_fallback_table"),
        ({"source": "a", "type": "Lost Events"}, "lost_events"),
        ({"source": "a"}, "lost_events"),
    ]
    routed_df = route(
        parse_events(create_messages_df(spark, [event for event, _ in routes])),
        fallback_table="lost_events",
    )
    rows = routed_df.orderBy("seq").select("table_name", "is_untyped").collect()
    assert [tuple(row) for row in rows] == [
        (table, table == "lost_events") for _, table in routes
    ]


def test_qualified_table_name_omits_null_project(spark):
    qualified_name_col = names.qualified_table_name("text", lit("d"), lit("t"))
    assert evaluate_expressions(spark, ["p", "", None], qualified_name_col) == [
        "p:d.t",
        ":d.t",
        "d.t",
    ]


def test_routing_prefilter_has_no_false_negatives(spark):
    payloads = [
        *RAW_EVENTS,
        json.dumps({"source": "Billing", "type": "PAID"}).replace(
            "B", rf"\u{ord('B'):04x}"
        ),
        json.dumps({"type": "beat"}),
        json.dumps({"source": "s", "type": {"in_voice": True}}),
    ]
    tables = [
        values.get_destination_table(values.normalize_payload(payload))
        for payload in payloads
    ]
    target_tables = sorted(set(tables) - {values.FALLBACK_TABLE})
    prefilter_results = evaluate_expressions(
        spark,
        payloads,
        *(names.may_route_to(col("text"), table) for table in target_tables),
    )
    for table, flags in zip(tables, prefilter_results, strict=True):
        assert (
            table == values.FALLBACK_TABLE or flags[target_tables.index(table)]
        ), table
    assert (
        sum(flags[target_tables.index("billing_paid")] for flags in prefilter_results)
        == 2
    )
