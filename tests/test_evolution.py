"""Tests that parallel schema evolution matches processing events sequentially."""

import json
import random

import pytest

from eventweir.operators import schema_documents
from eventweir.operators.conformance import join_shape_columns, with_shape_id
from eventweir.operators.events import typed_events
from eventweir.operators.evolution import evolve_catalog
from eventweir.runtime import create_local_dataframe
from eventweir.warehouse.catalog import DECLARED_FIELDS_SCHEMA
from tests.model import loads
from tests.rows import assert_rows_equal, create_messages_df


def assert_schema_evolution_matches_model(spark, scratch, event_bodies):
    """Assert that added fields and schema conflicts match the sequential reference model.

    Return the events DataFrame, the evolution result, and the sequence numbers of conflicting events.
    """
    payloads = [
        json.dumps({"source": "s", "type": "t", **body}) for body in event_bodies
    ]
    model_messages = [
        loads.make_routed_message(seq, payload, None, None)
        for seq, payload in enumerate(payloads)
    ]
    expected_catalog = loads.ingest(model_messages, [], scope=())

    events_df = scratch.keep(
        with_shape_id(typed_events(create_messages_df(spark, payloads), "outline"))
    )
    evolution = evolve_catalog(
        events_df, create_local_dataframe(spark, [], DECLARED_FIELDS_SCHEMA), scratch
    )
    assert_rows_equal(evolution.additions.drop("added_at"), expected_catalog.rows())
    conflict_flags_df = join_shape_columns(
        events_df, evolution.shapes, "clashes"
    ).select("seq", "clashes")
    assert_rows_equal(
        conflict_flags_df, [(m.seq, m.outcome == "clash") for m in model_messages]
    )
    return events_df, evolution, [m.seq for m in model_messages if m.outcome == "clash"]


def test_conflicting_event_adds_no_fields(spark, scratch):
    overlapping_events = [{f"k{i}": 1, f"k{i + 1}": True} for i in range(6)]
    _, _, conflicting_seqs = assert_schema_evolution_matches_model(
        spark, scratch, overlapping_events
    )
    assert conflicting_seqs == [1, 3, 5]


def test_first_event_determines_field_type_mode_and_spelling(spark, scratch):
    first_event = {"text": "x", "n": 1.5, "user_id": 1, "list": [1], "record": {"a": 1}}
    compatible = [
        {"text": 1},
        {"text": "2018-01-01"},
        {"n": 1},
        {"record": {"b": "new"}},
    ]
    conflicting = [
        {"n": "1"},
        {"user_id": 1.5},
        {"userid": 1},
        {"list": 1},
        {"record": 1},
        {"text": {"a": 1}},
    ]
    events_df, evolution, conflicting_seqs = assert_schema_evolution_matches_model(
        spark, scratch, [first_event, *compatible, *conflicting]
    )
    assert conflicting_seqs == list(range(5, 11))
    assert not evolve_catalog(events_df, evolution.additions, scratch).has_grown


@pytest.mark.parametrize("seed", [1, 2])
def test_random_events_across_many_tables_match_model(spark, scratch, seed):
    rng = random.Random(seed)
    sample_values = [1, "x", True, [1], {"k": 1}, {"k": True}, [[1]]]
    event_bodies = [
        {"type": f"t{rng.randrange(30)}"}
        | {
            key: rng.choice(sample_values)
            for key in rng.sample([*"abcdefg", "ab", "a_b"], 2)
        }
        for _ in range(600)
    ]
    assert_schema_evolution_matches_model(spark, scratch, event_bodies)


def test_schema_document_round_trips_through_catalog(spark):
    def field(name, field_type, mode="NULLABLE", **kwargs):
        return {"name": name, "type": field_type, "mode": mode, **kwargs}

    nested_field = field(
        "In",
        "RECORD",
        "REPEATED",
        fields=[field("z", "DATE"), field("a", "BYTES", description='"}')],
    )
    document = {
        "fields": [
            field("b", "FLOAT", "REQUIRED"),
            field("A", "RECORD", fields=[nested_field], description=""),
        ]
    }
    parsed_df = schema_documents.parse_schema_documents(
        create_local_dataframe(spark, [(json.dumps(document),)], "schema_json string")
    )
    catalog_df = parsed_df.selectExpr(
        "'t' AS table_name", "0 AS version_no", "inline(fields)"
    )
    assert (
        json.loads(
            schema_documents.serialize_schema_documents(catalog_df).first().schema_json
        )
        == document
    )


def test_wide_schema_from_dynamic_keys_serializes_to_one_document(spark):
    catalog_df = spark.range(100_000).selectExpr(
        "'t' AS table_name",
        "concat('K', id div 2, if(id % 2 = 0, '', '.Value')) AS field_path",
        "if(id % 2 = 0, 'RECORD', 'STRING') AS field_type",
        "'NULLABLE' AS field_mode",
        "string(NULL) AS description",
        "1 AS version_no",
        "int(id) AS field_no",
    )
    fields = json.loads(
        schema_documents.serialize_schema_documents(catalog_df).first().schema_json
    )["fields"]
    value_field = {"name": "Value", "type": "STRING", "mode": "NULLABLE"}
    assert fields == [
        {"name": f"K{n}", "type": "RECORD", "mode": "NULLABLE", "fields": [value_field]}
        for n in range(50_000)
    ]
