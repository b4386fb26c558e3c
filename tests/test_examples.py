"""Small, manually verified ingestion examples using synthetic events."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from eventweir.operators.conformance import with_fields
from eventweir.operators.events import parse_events
from eventweir.plans.ingestion import load_messages, verify_load
from eventweir.reports import schemas
from tests.contents import row_counts
from tests.rows import assert_rows_equal, create_messages_df

INVOICE_EVENT = {
    "id": "01CV7BGQ",
    "source": "billing",
    "type": "invoice-was-issued",
    "created_at": "2018-11-01T10:03:24Z",
    "data": {
        "accountID": 3219,
        "total": 831.91,
        "due-date": "2018-11-25",
        "notes": [],
        "lines": [{"product_id": 254}],
    },
}


def infer_event_schema(spark, event):
    return with_fields(
        parse_events(create_messages_df(spark, [event]), "outline")
    ).first()


def test_load_creates_table_and_stores_typed_values(spark, dataset):
    load_messages(create_messages_df(spark, [INVOICE_EVENT]), dataset, "first")
    row = dataset.table("billing_invoice_was_issued").read().first()
    assert (row.Id, row.CreatedAt) == ("01CV7BGQ", datetime(2018, 11, 1, 7, 3, 24))
    assert (row.ProcessingTime, row.ingest_day) == (
        datetime(2018, 11, 6, 10),
        date(2018, 11, 6),
    )
    assert row.Data.asDict(recursive=True) == {
        "AccountId": 3219,
        "DueDate": date(2018, 11, 25),
        "Lines": [{"ProductId": 254}],
        "Total": Decimal("831.91"),
    }


def test_schema_drift_dry_run_predicts_next_load(spark, dataset):
    load_messages(create_messages_df(spark, [INVOICE_EVENT]), dataset, "first")
    next_batch_df = create_messages_df(
        spark,
        [
            INVOICE_EVENT | {"data": {"total": "much"}},
            INVOICE_EVENT | {"data": {"lines": [{"gift": True}]}},
        ],
    )
    drift_df = schemas.detect_schema_drift(
        next_batch_df, dataset.catalog.fields()
    ).filter("status IN ('new', 'misfit')")
    assert_rows_equal(
        drift_df.select("field_path", "status"),
        [("Data.Total", "misfit"), ("Data.Lines.Gift", "new")],
    )

    assert_rows_equal(
        load_messages(next_batch_df, dataset, "second").select("seq", "outcome"),
        [(0, "clash"), (1, "reinserted")],
    )
    lines_df = (
        dataset.table("billing_invoice_was_issued")
        .read()
        .selectExpr("load_id", "inline(Data.Lines)")
    )
    assert_rows_equal(
        lines_df.select("load_id", "ProductId", "Gift"),
        [("first", 254, None), ("second", None, True)],
    )


def test_empty_load_completes_and_writes_no_rows(spark, dataset):
    assert load_messages(create_messages_df(spark, []), dataset, "empty").isEmpty()
    verify_load(dataset, "empty")
    assert dataset.ledger.has("empty") and not row_counts(dataset)


def test_infers_field_types_and_modes_from_values(spark):
    event = {
        "count": 1,
        "user_id": 1,
        "part_id": [1, 2],
        "huge_id": 2**63,
        "days": ["2018-01-01", "2019-02-31"],
        "times": ["2018-01-01 10:00:00", "2018-01-01T10:00:00+02:00"],
        "mixed": ["2018-01-01", "2018-01-01 10:00:00"],
        "items": [{"a": True}, {}, {"b": 1.5}],
    }
    assert [tuple(field) for field in infer_event_schema(spark, event).fields] == [
        ("Count", "NUMERIC", "NULLABLE"),
        ("Days", "DATE", "REPEATED"),
        ("HugeId", "NUMERIC", "NULLABLE"),
        ("Items", "RECORD", "REPEATED"),
        ("Items.A", "BOOLEAN", "NULLABLE"),
        ("Items.B", "NUMERIC", "NULLABLE"),
        ("Mixed", "STRING", "REPEATED"),
        ("PartId", "INTEGER", "REPEATED"),
        ("Times", "DATETIME", "REPEATED"),
        ("UserId", "INTEGER", "NULLABLE"),
    ]


@pytest.mark.parametrize(
    ("event", "flaw"),
    [
        ({"a": [1, "x"], "grid": [[1]]}, ("nested_array", "Grid")),
        ({"a": [1, "x"], "n": -1e29}, ("number_range", "N")),
        ({"items": [{"a": 1}, {"a": [1]}]}, ("mixed_types", "Items.A")),
        ({"grid": [[]], "a": [1, None]}, None),
    ],
)
def test_schema_inference_flags_unsupported_values(spark, event, flaw):
    assert infer_event_schema(spark, event).flaw == flaw
