import json
from datetime import UTC, datetime

import pytest

from eventweir.operators.events import route
from eventweir.sources.files import read_message_files
from eventweir.sources.kafka import KafkaConnection, broker_records_to_messages
from eventweir.sources.replay import ReplaySource
from eventweir.streaming.jobs import StreamingJob
from eventweir.warehouse.folders import InputChangedError
from tests.rows import assert_rows_equal, create_messages_df


def test_kafka_settings_map_to_reader_options():
    connection = KafkaConnection.of(
        ["a", "b"], {"fetch.min.bytes": 1, "check.crcs": False, "client.rack": None}
    )
    assert connection.reader_options() == {
        "subscribe": "a,b",
        "kafka.fetch.min.bytes": "1",
        "kafka.check.crcs": "false",
        "kafka.client.rack": "",
    }
    assert KafkaConnection.of("a").topics == ("a",)


def test_unsupported_consumer_properties_are_translated_or_dropped():
    connection = KafkaConnection.of(
        "a", {"auto.offset.reset": "earliest", "enable.auto.commit": False}
    )
    assert connection.reader_options() == {
        "subscribe": "a",
        "startingOffsets": "earliest",
    }


@pytest.mark.parametrize(
    "settings",
    [(None,), (5,), ([],), (["a", 1],), ({"a": 1},), ("",), ("a", {"nested": {}})],
)
def test_rejects_invalid_kafka_settings(settings):
    with pytest.raises(ValueError):
        KafkaConnection.of(*settings)


def test_broker_record_conversion_drops_key_and_preserves_offset(spark):
    record = (b"key", "é".encode(), "t", 3, 7, datetime(2018, 11, 4, 3, tzinfo=UTC))
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = broker_records_to_messages(spark.createDataFrame([record], schema))
    assert messages_df.columns == ["seq", "payload", "event_time", "arrived_at"]
    assert_rows_equal(
        messages_df.select("seq.offset", "payload", "event_time"),
        [(7, "é", datetime(2018, 11, 4, 3))],
    )


def test_file_source_reads_one_message_per_line(spark, tmp_path):
    (tmp_path / "one.txt").write_text("{}\n\n{}\n")
    (tmp_path / "two.txt").write_text("{}")
    rows = read_message_files(spark, str(tmp_path)).collect()
    assert sorted(row.payload for row in rows) == ["", "{}", "{}", "{}"]
    assert len({row.seq for row in rows}) == 4


class BatchRecorder(StreamingJob):
    def __init__(self, checkpoint):
        super().__init__(checkpoint)
        self.batches = []

    def process(self, batch):
        self.batches.append(sorted(row.seq for row in batch.rows.collect()))


@pytest.mark.parametrize(
    ("order", "is_shuffled", "is_copied"),
    [("seq", False, False), ("seq", True, True), ("event_time", True, True)],
)
def test_replay_is_ordered_and_copies_input_only_if_not_range_partitioned(
    spark, folder, order, is_shuffled, is_copied
):
    messages_df = create_messages_df(spark, [{}] * 120)
    partitioned_df = (
        messages_df.repartition(5)
        if is_shuffled
        else messages_df.repartitionByRange(5, "seq")
    )
    partitioned_df.write.parquet(folder.path + "/log")
    job = BatchRecorder(folder / "job")
    for _ in range(2):
        job.run_to_end(
            ReplaySource(
                spark.read.parquet(folder.path + "/log"), order, folder, min_batches=6
            )
        )
    assert job.batches == [
        list(range(start, start + 20)) for start in range(0, 120, 20)
    ]
    assert (folder / "replay" / "ranges").exists() == is_copied


def test_replay_rejects_changed_input(spark, folder):
    for name in ("monday", "tuesday"):
        create_messages_df(spark, [{"day": name}]).write.parquet((folder / name).path)
    ReplaySource(spark.read.parquet((folder / "monday").path), "seq", folder)
    with pytest.raises(InputChangedError):
        ReplaySource(spark.read.parquet((folder / "tuesday").path), "seq", folder)
