import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, when

from eventweir.functions import dates, trees
from tests.awkward import DATE_STRINGS
from tests.model import values
from tests.rows import configured, evaluate_expressions

LOCAL_DATETIME_CASES = {
    "2016-06-09 08:15:00.250": "2016-06-09 08:15:00",
    "2016-12-20T09:00:00-02:00": "2016-12-20 09:00:00",
    "2016-06-09T01:00:00+05:30": "2016-06-08 16:30:00",
    "2016-06-09T12:00:00.999999999Z": "2016-06-09 09:00:00",
    "2018-11-04 00:30:00": "2018-11-04 01:30:00",
    "2018-02-17 23:30:00": "2018-02-17 23:30:00",
    "2019-02-31 10:00:00": "2019-02-28 10:00:00",
    "2016-12-31 24:00:00": "2017-01-01 00:00:00",
}


def to_local_datetime_string(text):
    return when(
        dates.is_datetime(text), dates.format_timestamp(dates.parse_datetime(text))
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kathmandu"])
def test_local_times_are_independent_of_session_timezone(spark, zone):
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_expressions(
            spark, LOCAL_DATETIME_CASES, to_local_datetime_string("text")
        ) == list(LOCAL_DATETIME_CASES.values())
        utc = col("text").cast("timestamp_ntz")
        columns = dates.processing_time(utc), dates.truncate_timestamp(
            utc, timedelta(hours=1)
        )
        assert evaluate_expressions(spark, ["2018-11-04 00:59:59.9"], *columns) == [
            ("2018-11-03 21:59:59", datetime(2018, 11, 4))
        ]


def test_spark_and_python_datetime_parsing_match_reference_model(spark):
    rng = random.Random(1)
    parts = (
        ["1913", "1985", "2017", "2018", "2019", "2040"],
        ["-00", "-02", "-10", "-11", "-12", "-13"],
        ["-00", "-04", "-15", "-17", "-18", "-29", "-31", "-32"],
        ["T", " "],
        [
            "00:00:00",
            "00:59:59",
            "02:00:00",
            "03:00:00",
            "23:30:00",
            "24:00:00",
            "24:00:01",
            "12:60:00",
        ],
        ["", "", ".0", ".000", ".123456", ".1234567", "."],
        ["", "", "Z", "-03:00", "+18:00", "+18:30"],
    )
    texts = DATE_STRINGS + ["".join(map(rng.choice, parts)) for _ in range(5000)]
    expected = [
        (
            values.string_type(text),
            str(local_time) if (local_time := values.to_local(text)) else None,
        )
        for text in texts
    ]
    assert (
        evaluate_expressions(
            spark,
            texts,
            dates.infer_string_type("text"),
            to_local_datetime_string("text"),
        )
        == expected
    )
    for text, (_, local_time) in zip(texts, expected, strict=True):
        assert (
            trees.localize(text)
            == trees.localize(trees.localize(text))
            == (local_time or text)
        )


def test_epoch_to_local_formats_seconds_within_supported_range(spark):
    cases = {
        "1541300399": "2018-11-03 23:59:59",
        "1541300400": "2018-11-04 01:00:00",
        "-1": "1969-12-31 20:59:59",
        "1541300400000": None,
        str(-(2**63)): None,
    }
    assert evaluate_expressions(
        spark, cases, dates.epoch_to_local(col("text").cast("bigint"))
    ) == list(cases.values())


def test_millis_between_floors_positive_and_negative_intervals(spark):
    times = [
        "2018-01-01 00:00:00.0019",
        "2017-12-31 23:59:59.9999",
        "2017-12-31 23:59:59.999",
    ]
    millis = dates.millis_between(
        dates.timestamp_literal(datetime(2018, 1, 1)), col("text").cast("timestamp_ntz")
    )
    assert evaluate_expressions(spark, times, millis) == [1, -1, -1]
