"""Small test tables of edge-case rows. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventweir.sources.tables import SCHEMAS

# 30 minutes before midnight UTC; local daylight saving time starts at 03:00 UTC.
START = datetime(2018, 11, 3, 23, 30)
INVOICES = "billing_invoice_was_issued"

INVALID_PAYLOADS = [
    *(None, "", " \r\n\t"),
    *("null", "42", " true ", '"{}"', "[]", '[{"a":1}]'),
    *("[1] x", "1,2", "1]} x", "1}", "oops", "\ufeff{}", "\x0b{}"),
    *(
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":-Infinity}',
        '{"a":01}',
        '{"a":1.}',
        '{"a":"x\ty"}',
        '{"a":"\\x"}',
    ),
    *('{"a":[1,2', '{"a":1 /* c */}', '{"a":"b', "{a:1}", '1,"w":2'),
]

DATE_STRINGS = [
    *(
        "2018-05-03 10:00:00",
        "2018-12-03 10:00:00.333",
        "2018-05-03 10:00:00.3",
        "2018-05-03 10:00:00.1234567",
    ),
    *("2000-1-1 11:11", "2000-01-01", "2019-13-01", "2019-02-31", "0000-01-01"),
    *(
        "2019-02-31 10:00:00",
        "2020-02-30T10:00:00Z",
        "2017-01-18T00:00:00-02:00",
        "2017-05-08T03:00:00+03:00",
    ),
    *("2018-11-04 00:30:00", "2018-02-17 23:30:00", "2018-02-18T02:30:00Z"),
    *(
        "2018-05-03 24:00:00",
        "2018-12-31T24:00:00Z",
        "2018-05-03 24:00:01",
        "2018-05-03 24:00:00.001",
    ),
    *(
        "2018-05-03T10:00:00.123456789Z",
        "2018-05-03T10:00:00.1234567890Z",
        "2018-05-03T10:00:00",
    ),
    *(
        "2018-05-03T10:00:00+0300",
        "2018-05-03T10:00:00z",
        "2018-05-03T10:00:00+18:00",
        "2018-05-03T10:00:00-18:01",
    ),
    *(
        "2018-05-03T10:00:00-00:00",
        "2018-05-03 10:00:60",
        "2018-05-03 10:00:00\n",
        " 2018-05-03",
        "２018-05-03",
    ),
    *("1900-01-01T00:00:00Z", "0987-06-05 04:03:02", "2018-11-03 24:00:00"),
]

EDGE_CASE_KEYS = [
    *(
        "userID",
        "VAT",
        "event-name",
        "a__b",
        "1st",
        "a.b",
        "preço",
        "_rev",
        "-lead",
        "tail_",
        "",
        " ",
    ),
    *("HTTPStatusCode2xx", "ok🙂", 'it\'s "odd"`', "Éa b\tc", "x\u00a0y", "ǅ_ß", "İi"),
]


def _make_typed_event(event_type, fields_json):
    return f'{{"source":"s","type":"{event_type}",{fields_json}}}'


RAW_EVENTS = [
    "{}",
    ' \n{"type":"t","source":"s"} and more {"x":1}',
    '{"type":"t","type":null,"source":"s"}',
    '{"Type":"first","type":"second","TYPE":null,"source":"s"}',
    _make_typed_event(
        "dup",
        '"a_b":1,"aB":2,"a_b":3,"c":{"x_y":{"p_q":1,"pQ":2},"xY":[{"r_s":1,"rS":null},{"r_s":1,"RS":2}]}',
    ),
    r'{"source":"s","t\u0079pe":"escaped","opened_\u0065poch":1541300400,"k":"\ud83d\ude42 \\ud83d \"q\""}',
    '{"source":"a","type":["b",1]}',
    '{"source":{"x":1},"type":5,"id":[1,"a"],"created_at":{"a":1}}',
    '{"source":"","type":"","id":""}',
    '{"source":"s","type":"Fallback Table","id":1.50,"created_at":true}',
    '{"source":"[1]","id":"{}","created_at":[1]}',
    '{"source":1e-5,"id":' + "7" * 1200 + ',"created_at":12345678.5}',
    '{"source":"App.x","type":"a--WasSent"}',
    '{"source":"app x","type":"A wassent"}',
    '{"source":"s","type":"' + "long" * 100 + '"}',
    _make_typed_event(
        "num",
        '"a":1e3,"b":1.5E-7,"c":-0.0,"d":1e22,"e":123456789012345678901234567,"f":0.1234567895,"g":-0.0000000005',
    ),
    _make_typed_event(
        "num",
        '"big_id":18446744073709551617,"max_id":9223372036854775807,"whole_id":7.0',
    ),
    _make_typed_event("num", '"z":1e29,"grid":[[],[null]],"y":[1,"a"]'),
    _make_typed_event("num", '"z":' + "9" * 29),
    _make_typed_event("num", '"z":1' + "0" * 1200 + ',"a":{"b":[[1]]}'),
    _make_typed_event("arr", '"x_id":[1,2.5]'),
    _make_typed_event(
        "arr",
        '"x":[1,2.5],"d":["2018-01-01","2018-01-01 10:00:00"],"e":["2019-02-31",null]',
    ),
    _make_typed_event("arr", '"l":[{"a":"2018-01-01"},{"a":"x"}]'),
    _make_typed_event("arr", '"l":[{"a":[1]},{"a":1}],"k":[{"a":1},2]'),
    _make_typed_event(
        "arr",
        '"l":[{"m":[{"at":"2018-11-04T03:00:00Z"},{"on":["2019-02-30"]}]},{},{"m":[{"n":1}],"o":{"on":"2018-01-01"}}]',
    ),
    _make_typed_event("text", '"v":"x","w":["x"]'),
    _make_typed_event("text", '"v":1e10,"w":[1.0,2.5e-5,3]'),
    _make_typed_event("text", '"v":true,"w":["1.5",": 2.0,"]'),
    _make_typed_event("text", '"v":"2018-05-03T10:00:00Z"'),
    _make_typed_event("text", '"v":{"a":1}'),
    _make_typed_event(
        "names",
        '"ingest.day":"x","load.id":1,"arrived.at":"y","event":{"item":"2018-01-01"},"table":2',
    ),
    _make_typed_event("names", '"processingtime":"x"'),
    _make_typed_event("names", '"user_id":1,"userid":2'),
    _make_typed_event(
        "names", '"processing_time":{"a":1},"data":{"processing_time":"kept"}'
    ),
    _make_typed_event(
        "names",
        '"ProcessingTime":[null],"a_epoch":-2208988800,"b_epoch":1541300399000,"c_epoch":[1],"d_epoch":1.0,"EPOCH":0',
    ),
    _make_typed_event(
        "names",
        '"e_epoch":-9223372036854775808,"f_epoch":253402300799,"g_epoch":"5","schema_version":"1","data_version":1.0',
    ),
    _make_typed_event(
        "empty",
        '"a":[[],{},[{}],null],"b":{"c":{"d":null}},"e":[1,{},null],"f":"","g":0,"h":false,"i":"null [] {}"',
    ),
    _make_typed_event("large", '"text":"' + 'many \\"words\\" 1.0, ' * 8000 + '"'),
    _make_typed_event("deep", '"a":' + '{"b":[' * 12 + '"2018-01-01"' + "]}" * 12),
    '{"id":"7","source":"s","type":"same","n":1,"at":"2018-11-04T03:00:00Z"}',
    '{"At":"2018-11-04 01:00:00","N":1.0,"TYPE":"same","SOURCE":"s","ID":"7","x":null}',
    '{"id":7,"source":"s","type":"same","n":1,"at":"2018-11-04T03:00:00Z"}',
    '{"id":"NoId","source":"s","type":"same","n":"1"}',
]

# Column specs are path[:type[:mode]]; type defaults to STRING and mode to NULLABLE.
DECLARED_TABLES = {
    INVOICES: """
        Id Source Type SchemaVersion:NUMERIC DataVersion:NUMERIC CreatedAt:DATETIME Data:RECORD Data.AccountId:INTEGER
        Data.InvoiceId:INTEGER Data.Total:NUMERIC Data.Currency Data.DueDate:DATE Data.IssuedAt:DATETIME
        Data.Paid:BOOLEAN Data.Tags:STRING:REPEATED Data.Lines:RECORD:REPEATED Data.Lines.ProductId:INTEGER
        Data.Lines.Quantity:NUMERIC Data.Lines.UnitPrice:NUMERIC ProcessingTime:DATETIME""",
    "s_mix": "Id Source Type Data:RECORD Data.A:NUMERIC Hollow:RECORD ProcessingTime:DATETIME",
    "s_twins": "Id Source Type UserId:INTEGER Userid:BOOLEAN ProcessingTime:DATETIME",
    "s_unused": "Id ProcessingTime:DATETIME",
}

OFFSET_COMMITS = [
    (1, "event-loader", "billing.events", 0, 900_000, START),
    (2, "event-loader", "billing.events", 0, 500_001, START),
    (3, "event-loader", "billing.events", 1, 10**9, datetime(2999, 1, 1)),
    (4, "event-loader", "billing.events", 1, 0, START),
    (5, "Event-Loader", "document.events", 0, 10**9, START),
    (6, "event-loader", "gone.events", 0, 1, START),
]


def _make_mixed_events(rng, n):
    """Yield events, including duplicates, with conflicting types and spellings for a few field paths."""
    keys = ["a", "b", "c_id", "cid", "d", "e", "f", "g", "h"]
    values = [1, 2.5, "x", True, "2018-01-01", [1], ["x"], {"k": 1}, {"k": "x"}, None]
    for _ in range(n):
        data = {key: rng.choice(values) for key in rng.sample(keys, rng.randint(0, 3))}
        event_id = rng.choice(["1", "2", None, None])
        event_type = rng.choice(["mix", "new", "other"])
        for _ in range(rng.choice([1, 1, 2, 3])):
            yield json.dumps(
                {"id": event_id, "source": "s", "type": event_type, "data": data}
            )


def _make_invoice_events():
    lines = [{"product_id": 1, "quantity": 2}, {"unit_price": 1e-9}]
    base_data = {
        "account_id": 1,
        "total": 10.25,
        "currency": "BRL",
        "due_date": "2019-02-31",
        "lines": lines,
    }
    variants = [
        base_data,
        base_data | {"channel": "web", "tax": {"amount": 1.5}},
        base_data | {"total": "much"},
        {"currency": 986, "tags": ["a", "2018-01-01"]},
        None,
    ]
    envelope = {
        "source": "billing",
        "type": "invoice-was-issued",
        "created_at": "2018-11-04T02:59:59Z",
    }
    for event_id, data in product(("old-1", "new-1", "new-1", 7, "7", None), variants):
        yield json.dumps({"id": event_id, **envelope, "data": data})


def _make_payloads(rng):
    colliding_fields = {"user_id": 1, "userid": True}, {"USERID": 1}, {"user-i-d": 1}
    return [
        *INVALID_PAYLOADS,
        *RAW_EVENTS,
        json.dumps({"source": "s", "type": "dates", "all": DATE_STRINGS}),
        *(
            json.dumps({"source": "s", "type": "dates", "created_at": text})
            for text in DATE_STRINGS
        ),
        json.dumps(
            {"source": "s", "type": "keys", "data": dict.fromkeys(EDGE_CASE_KEYS, 1)}
        ),
        *(
            json.dumps({"source": "s", "type": "twins", **fields})
            for fields in colliding_fields
        ),
        *_make_invoice_events(),
        *_make_mixed_events(rng, 120),
    ]


def _random_timestamp(rng, minute):
    """Return a jittered timestamp, usually on a whole minute so that ties and exact 10- or 12-minute gaps occur."""
    minutes = minute + rng.choice([0, 0, 0, 1, -2, -11, -30])
    return START + timedelta(
        minutes=minutes, microseconds=rng.choice([0, 0, 0, 0, 1, 999_999])
    )


def _make_kafka_records(rng, payloads):
    for i, payload in enumerate(payloads):
        topic = rng.choice(["billing.events", "Billing.events", "document.events"])
        yield i + 1, topic, i % 2, 5000 * i, None, payload, _random_timestamp(
            rng, i // 2
        ), START + timedelta(seconds=40 * i)


def _make_deliveries(rng, payloads):
    messages = [
        (i, payload, _random_timestamp(rng, i // 2))
        for i, payload in enumerate(reversed(payloads))
        if payload is not None
    ]
    return messages + 3 * messages[::9]


def _make_failed_rows(rng):
    rows = [
        ("s_mix", text)
        for text in (
            "{}",
            "[]",
            "{",
            '{"ProcessingTime":5}',
            '{"Id":null,"Data":{"A":[[1]]}}',
        )
    ]
    rows.append(
        (
            "Odd/../Table",
            '{"Id":"x","Raw key":"2018-11-04T03:00:00Z","ProcessingTime":"then"}',
        )
    )
    rows.append(("", '{"Id":{"b":1,"a":2}}'))
    for _ in range(260):
        row = {
            "Id": rng.choice(["1", 1, "2", None, None, None]),
            "Data": {rng.choice("AABC"): rng.choice([1, 1.0, "1"])},
            "ProcessingTime": f"2018-11-03 21:{rng.randint(10, 59)}:00",
        }
        table_name = rng.choice(
            ["s_mix", "s_mix", "s_new", "twelve_chars", "thirteen_char"]
        )
        rows.append((table_name, json.dumps(dict(rng.sample(list(row.items()), 3)))))
    for i, (table_name, row_json) in enumerate(rows):
        yield 3 * i, table_name, row_json, _random_timestamp(rng, i), START + timedelta(
            minutes=i, seconds=20
        )


def _make_fallback_rows(rng):
    payloads = [
        *(None, "{", "{}", '{"Source":"s","Type":"mix","Data":{"A":1}}'),
        *(
            '{"Type":"mix","Source":"s","Data":{"A":1.0},"ProcessingTime":"x"}',
            '{"source":"s","type":"mix"}',
        ),
        *(
            '{"Source":"s","Type":"mix","Data":{"A":"x"}}',
            '{"Source":"s","Type":"gone"}',
        ),
    ]
    timestamps = [
        *(None, "2018-11-04 00:30:00", "2018-02-30 10:00:00", "2018-11-04 24:00:00"),
        *("2018-11-04 10:00:00.5", "2018-11-04", "2018-11-04 10:00:00\n"),
    ]
    sentinels = ["WithoutId", "WithoutSource", "WithoutType", "WithoutCreatedAt"]
    for _ in range(90):
        *envelope, created_at = (
            rng.choice([sentinel, None, "", "a", sentinel.lower()])
            for sentinel in sentinels
        )
        yield *envelope, rng.choice(payloads), created_at, rng.choice(timestamps)


def _make_declared_fields():
    specs = [
        (table_name, spec.split(":"))
        for table_name, columns in DECLARED_TABLES.items()
        for spec in columns.split()
    ]
    for i, (table_name, (path, *attrs)) in enumerate(specs):
        yield table_name, path, *attrs, *["STRING", "NULLABLE"][
            len(attrs) :
        ], i % 7 + 1, ("" if path == "Id" else None)


def _make_schema_documents(rng):
    def field(name, field_type="STRING", **attrs):
        return {"name": name, "type": field_type, **attrs}

    def record(name, *fields, **attrs):
        return field(name, "RECORD", **attrs, fields=list(fields))

    repeated_record = record("Z", field("Y", "BYTES", description="é"), mode="REPEATED")
    field_lists = [
        [
            record("Data", field("A", "NUMERIC", mode="REQUIRED"), repeated_record),
            field("New", "TIMESTAMP", mode=None, fields=None, extra=1),
            field("Id", description=""),
        ],
        [
            record("Id", record("Deep", field("Er"))),
            record("Hollow", field("B"), field("A")),
        ],
        [field("Data"), field("source")],
        *([], [1], "x", [field("a"), field("A")]),
        *([field(name)] for name in ("1a", "a\n", "a.b", "", True)),
        *(
            [field("a", "string")],
            [field("a", None)],
            [field("a", mode="")],
            [field("a", mode=1)],
        ),
        *(
            [field("a", description=1)],
            [field("a", "RECORD")],
            [record("a")],
            [field("a", fields=[])],
        ),
        *([field("a", fields=[field("b")])], [{"type": "STRING"}]),
    ]
    for _ in range(40):
        names = rng.sample("PQRSTUV", 2)
        field_lists.append(
            [
                field(rng.choice([name, name.lower()]), rng.choice(["STRING", "FLOAT"]))
                for name in names
            ]
        )
    raw_documents = [
        None,
        "",
        '{"fields":',
        "[]",
        "{}",
        '{"fields":[],"fields":[{"name":"a","type":"DATE"}]} x',
    ]
    return raw_documents + [json.dumps({"fields": fields}) for fields in field_lists]


def _make_schema_proposals(rng):
    for proposal_id, (schema_json, table_name) in enumerate(
        product(_make_schema_documents(rng), ("s_mix", "unknown"))
    ):
        yield proposal_id, table_name, schema_json, START + timedelta(
            days=rng.randint(0, 3)
        )


def _make_migration_requests(rng):
    schemas = [
        None,
        [],
        [None],
        [("a", "RECORD")],
        [("a", "STRING"), ("A", "DATE")],
        [("a b", "STRING")],
    ]
    schemas += [[(None, "DATE")], [("a", None)], [("a\n", "DATE")]]
    schemas += 4 * [
        [("Id", "STRING"), ("_n", "NUMERIC"), ("At", "DATETIME")],
        [("b", "BYTES")],
    ]
    table_ref_choices = (
        ["demo", "demo", None, ""],
        ["events", "Events"],
        ["s_mix", "fresh", " t"],
    )
    for request_id in range(80):
        table_ref = [rng.choice(choices) for choices in table_ref_choices]
        layout = (
            rng.random() < 0.7,
            rng.choice([None, "At"]),
            rng.choice([None, [], ["Id", "x"]]),
        )
        definition = rng.choice(schemas), rng.choice([None, "text"]), *layout
        yield request_id, *table_ref, *definition, START + timedelta(
            days=rng.randint(0, 2)
        )


def _make_invoice_history():
    created_at = datetime(2018, 11, 4, 0, 30, 0, 999_999)
    lines = [None, (None, None, None), (5, Decimal("0"), Decimal("-0.000000001"))]
    variants = [
        (
            424,
            1,
            Decimal("1234567.891"),
            "BRL",
            date(2018, 10, 1),
            created_at,
            False,
            ["a", None, ""],
            lines,
        ),
        (None, None, None, None, None, None, None, [], [None]),
        None,
    ]
    rows = [
        (event_id, "billing", "t", Decimal(1), None, event_time, data, START)
        for (event_id, event_time), data in product(
            (("old-1", created_at), (None, None), ("é", START)), variants
        )
    ]
    return [*rows, rows[0], (*[None] * 7, START)]


def _as_record(value, spark_type):
    if not isinstance(value, list | tuple):
        return value
    if isinstance(spark_type, StructType):
        return {
            f.name: _as_record(item, f.dataType)
            for f, item in zip(spark_type, value, strict=True)
        }
    return [_as_record(item, spark_type.elementType) for item in value]


def write_table(folder, name, rows):
    """Write tuples to Parquet using the named table's schema, and return the file path."""
    schema = StructType.fromDDL(SCHEMAS[name])
    path = f"{folder}/{name}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            [_as_record(row, schema) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )
    return path


def write_tables(folder, seed=7):
    rng = random.Random(seed)
    payloads = _make_payloads(rng)
    logs = {
        "kafka_records": list(_make_kafka_records(rng, payloads)),
        "pubsub_messages": _make_deliveries(rng, payloads),
        "failed_inserts": list(_make_failed_rows(rng)),
    }
    known_tables = [*DECLARED_TABLES, "s_bare"]
    tables = {
        "fallback_events": list(_make_fallback_rows(rng)),
        **{name: rng.sample(rows, len(rows)) for name, rows in logs.items()},
        "offset_commits": OFFSET_COMMITS,
        "invoice_history": _make_invoice_history(),
        "dest_fields": _make_declared_fields(),
        "dest_tables": [
            (name, "demo", "events", None, name != "s_unused", "Id", None, START)
            for name in known_tables
        ],
        "schema_proposals": _make_schema_proposals(rng),
        "migration_requests": _make_migration_requests(rng),
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
