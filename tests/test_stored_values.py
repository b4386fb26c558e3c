"""Tests for storing boundary values, using synthetic events."""

import json
import random

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from eventweir.functions.trees import dump
from eventweir.operators.stored_rows import to_json
from eventweir.plans.ingestion import LoadSettings, load_messages
from eventweir.warehouse.retry import RetryPolicy
from tests.contents import assert_event_tables
from tests.model import loads
from tests.rows import assert_rows_equal, create_messages_df, minute, collect_rows

NO_DEDUP_NO_RETRY_SETTINGS = LoadSettings(
    dedup_scope="none", retry=RetryPolicy(max_attempts=1)
)


def test_numbers_across_magnitudes_are_stored_exactly_as_strings_and_decimals(
    spark, dataset
):
    rng = random.Random(9)
    numbers = [
        f"{rng.uniform(-9, 9):.{rng.randrange(18)}f}e{rng.randint(-14, 27)}"
        for _ in range(500)
    ]
    payloads = [json.dumps({"source": "s", "type": "t", "text": "x"})]
    payloads += [
        f'{{"source":"s","type":"t","{key}":{number}}}'
        for number in numbers
        for key in ("text", "amount")
    ]
    model_messages = [
        loads.make_routed_message(seq, payload, minute(seq), minute(seq))
        for seq, payload in enumerate(payloads)
    ]

    load_messages(
        create_messages_df(spark, payloads), dataset, "load", NO_DEDUP_NO_RETRY_SETTINGS
    )
    assert_event_tables(
        dataset,
        loads.get_stored_rows(
            model_messages, loads.ingest(model_messages, [], scope=())
        ),
    )


def test_rows_round_trip_through_json_export(spark, dataset):
    data = {
        "user_id": 2**63 - 1,
        "n": 1e-9,
        "on": "2019-02-31",
        "items": [{"at": "2018-11-04T03:00:00Z"}, {"s": 'é"'}],
    }
    events = [
        {"source": "s", "type": "t", "data": data},
        {"source": "s", "type": "t", "flag": False},
    ]
    load_messages(
        create_messages_df(spark, events),
        dataset,
        "original",
        NO_DEDUP_NO_RETRY_SETTINGS,
    )
    table = dataset.table("s_t")

    columns = (
        monotonically_increasing_id(),
        to_json(table.fields),
        "ProcessingTime",
        "ProcessingTime",
    )
    exported_df = (
        table.read().select(*columns).toDF("seq", "payload", "event_time", "arrived_at")
    )
    load_messages(exported_df, dataset, "again", NO_DEDUP_NO_RETRY_SETTINGS)
    original_df, reloaded_df = (
        table.loads.read_loads(load_id).drop("ProcessingTime")
        for load_id in ("original", "again")
    )
    assert_rows_equal(reloaded_df, collect_rows(original_df))


def test_stores_deeply_nested_and_very_wide_events(spark, dataset):
    nested_data = "2019-02-31"
    for _ in range(40):
        nested_data = {"on": "2018-01-01", "in": nested_data}
    wide_data = {f"key{i}": [i, "text", "2018-01-01", True][i % 4] for i in range(2000)}
    events = [
        {"source": "s", "type": "deep", "data": nested_data},
        {"source": "s", "type": "wide", "data": wide_data},
    ]
    load_messages(
        create_messages_df(spark, events), dataset, "load", NO_DEDUP_NO_RETRY_SETTINGS
    )
    assert (
        str(dataset.table("s_deep").read().select("Data" + ".In" * 40).first()[0])
        == "2019-02-28"
    )
    stored_data = dataset.table("s_wide").read().first().Data
    assert (stored_data.Key1996, str(stored_data.Key1998)) == (1996, "2018-01-01")


@pytest.mark.parametrize(
    ("opening", "closing", "n_levels"), [('{"in":', "}", 160), ('[{"in":', "}]", 80)]
)
def test_values_beyond_spark_nesting_limit_are_stored_as_json(
    spark, dataset, opening, closing, n_levels
):
    def make_event(key, depth):
        return f'{{"source":"s","type":"t","{key}":{opening * depth}"2019-02-31"{closing * depth}}}'

    events = [
        make_event("a", n_levels),
        make_event("b", n_levels + 1),
        make_event("c", 2000),
        make_event("d", 1),
    ]
    ledger_df = load_messages(
        create_messages_df(spark, events), dataset, "load", NO_DEDUP_NO_RETRY_SETTINGS
    )
    assert_rows_equal(ledger_df.select("seq", "outcome"), enumerate(4 * ["reinserted"]))
    assert (
        dataset.catalog.fields()
        .filter("table_name = 's_t' AND field_path LIKE 'C%'")
        .count()
        == 2001
    )
    within_limit, *over_limit = (
        dataset.table("s_t")
        .read()
        .selectExpr(*(f"max(to_json({name}))" for name in "ABC"))
        .first()
    )
    assert "2019-02-28" in within_limit and all(
        "2019-02-31" in text for text in over_limit
    )
    assert [text.count("In") for text in over_limit] == [n_levels + 1, 2000]


def test_stores_min_and_max_sentinel_timestamps(spark, dataset):
    timestamps = {
        "0001-01-01T00:00:00Z": "0001-01-01 00:00:00",
        "9999-12-31 23:59:59.999": "9999-12-31 23:59:59",
        "9999-12-31T22:30:00-03:00": "9999-12-31 22:30:00",
        "9999-12-31T23:59:59Z": "9999-12-31 20:59:59",
        "9999-12-31T23:00:00-18:00": "9999-12-31 23:59:59",
    }
    load_messages(
        create_messages_df(
            spark, [{"source": "s", "type": "t", "at": list(timestamps)}]
        ),
        dataset,
        "load",
        NO_DEDUP_NO_RETRY_SETTINGS,
    )
    assert list(map(str, dataset.table("s_t").read().first().At)) == list(
        timestamps.values()
    )


def test_keys_exceeding_spark_reader_length_limit_are_stored_as_columns(spark, dataset):
    events = [
        {"source": "s", "type": "t", "k" * length: length}
        for length in (25_000, 60_000)
    ]
    ledger_df = load_messages(
        create_messages_df(spark, [*events, {"k" * 60_000: 1, "source": "s"}]),
        dataset,
        "load",
        NO_DEDUP_NO_RETRY_SETTINGS,
    )
    assert_rows_equal(
        ledger_df.select("seq", "outcome"),
        enumerate(["reinserted", "reinserted", "untyped"]),
    )
    stored_df = dataset.table("s_t").read().select("k" * 25_000, "k" * 60_000)
    assert_rows_equal(stored_df, [(25_000, None), (None, 60_000)])
    assert dataset.table("fallback_table").read().first().Source == "s"
