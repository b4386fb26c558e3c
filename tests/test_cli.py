"""CLI tests that run in the shared Spark session with synthetic messages."""

import json
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamReader

from eventweir.cli import main
from eventweir.warehouse.dataset import Dataset
from eventweir.warehouse.folders import InputChangedError
from tests.awkward import START, write_table
from tests.contents import row_counts
from tests.rows import assert_rows_equal

BASE_PAYLOAD = json.dumps({"id": "1", "source": "s", "type": "t"})
EXTRA_FIELD_PAYLOAD = json.dumps({"id": "2", "source": "s", "type": "t", "extra": 1})


@pytest.fixture
def target(spark, tmp_path):
    """Return the options file argument for a migrated dataset that declares the table for ``BASE_PAYLOAD``."""
    options_file = tmp_path / "target.options"
    options_file.write_text(
        f"# The destination\n--warehouse {tmp_path}\n--dataset shop --fallback-table lost\n"
    )
    columns = [
        ("s_t", path, "STRING", "NULLABLE", field_no, None)
        for field_no, path in enumerate(("Id", "Source", "Type"), 1)
    ]
    main(
        [
            "migrate",
            f"@{options_file}",
            "--declare",
            write_table(tmp_path, "dest_fields", columns),
        ]
    )
    return f"@{options_file}"


@pytest.fixture
def shop(spark, tmp_path):
    return Dataset(spark, str(tmp_path), "shop", fallback_table="lost")


@pytest.fixture
def log(spark, tmp_path):
    messages = [
        ("a", BASE_PAYLOAD),
        ("a", BASE_PAYLOAD),
        ("a", "{}"),
        ("b", EXTRA_FIELD_PAYLOAD),
    ]
    records = [
        (i, topic, 0, i, None, payload, START, START)
        for i, (topic, payload) in enumerate(messages)
    ]
    return write_table(tmp_path, "kafka_records", records)


def test_backfill_is_idempotent(target, shop, log):
    for _ in range(2):
        main(
            [
                "backfill",
                target,
                "--input",
                log,
                "--load-id",
                "week-44",
                "--dedup-scope",
                "all",
            ]
        )
        assert row_counts(shop) == {"s_t": 2, "lost": 1}


def test_run_filters_by_topic_and_update_rejects_topic_change(target, shop, log):
    main(["run", target, "--input", log, "--topic", "a"])
    main(["update", target, "--input", log, "--topic", "a", "--session-gap", "5"])
    assert row_counts(shop) == {"s_t": 2, "lost": 1}
    with pytest.raises(InputChangedError):
        main(["update", target, "--input", log, "--topic", "b"])


def test_resume_writes_tables_visible_to_other_sessions(spark, target, log, tmp_path):
    commits = write_table(tmp_path, "offset_commits", [(1, "loader", "a", 0, 1, START)])
    main(
        [
            "resume",
            target,
            "--input",
            log,
            "--commits",
            commits,
            "--group",
            "loader",
            "--database",
            "resumed_shop",
        ]
    )
    assert_rows_equal(
        spark.newSession().table("resumed_shop.s_t").select("Id", "Extra"),
        [("1", None), ("2", 1)],
    )


def test_run_ingests_new_files_incrementally(target, shop, log, tmp_path):
    input_dir = tmp_path / "growing"
    input_dir.mkdir()
    for n_files in (1, 2):
        shutil.copy(log, input_dir / f"{n_files}.parquet")
        main(["run", target, "--follow", str(input_dir), "--topic", "a"])
        assert row_counts(shop) == {"s_t": 2 * n_files, "lost": n_files}


def test_run_with_kafka_source(spark, target, shop, tmp_path, monkeypatch):
    """Mock the brokers with Parquet files that have the columns of Spark's Kafka source."""
    payloads = [BASE_PAYLOAD, EXTRA_FIELD_PAYLOAD, EXTRA_FIELD_PAYLOAD, None]
    records = [
        (b"key", payload and payload.encode(), "a", 0, offset, START)
        for offset, payload in enumerate(payloads)
    ]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    spark.createDataFrame(records, schema).write.parquet(str(tmp_path / "brokers"))
    kafka_df = spark.readStream.schema(schema).parquet(str(tmp_path / "brokers"))
    monkeypatch.setattr(DataStreamReader, "load", lambda reader: kafka_df)

    main(["run", target, "--topic", "a", "--kafka", "bootstrap.servers=broker:9092"])
    outcomes = [
        (0, "stored", None),
        (1, "reinserted", None),
        (2, "duplicate", 1),
        (3, "rejected", None),
    ]
    assert_rows_equal(
        shop.ledger.read().selectExpr(
            "seq.offset", "outcome", "kept_id.offset AS kept"
        ),
        outcomes,
    )
    assert row_counts(shop) == {"s_t": 2}


def test_run_with_pubsub_subscription(target, shop, tmp_path):
    subscription_dir = tmp_path / "subscription"
    subscription_dir.mkdir()
    write_table(
        subscription_dir,
        "pubsub_messages",
        [
            (1, BASE_PAYLOAD, START),
            (1, BASE_PAYLOAD, START),
            (2, EXTRA_FIELD_PAYLOAD, START),
        ],
    )
    main(["run", target, "--subscription", str(subscription_dir)])
    assert row_counts(shop) == {"s_t": 2}


def test_load_files_and_recover_failed_inserts(target, shop, tmp_path):
    (tmp_path / "messages.txt").write_text(
        f"{BASE_PAYLOAD}\n{EXTRA_FIELD_PAYLOAD}\n{EXTRA_FIELD_PAYLOAD}\n"
    )
    main(
        [
            "load-files",
            target,
            "--input",
            str(tmp_path / "messages.txt"),
            "--load-id",
            "files",
        ]
    )
    assert row_counts(shop) == {"s_t": 1}
    main(
        [
            "recover",
            target,
            "--input",
            str(tmp_path / "shop/retry/load_id=files"),
            "--load-id",
            "retry",
        ]
    )
    assert row_counts(shop) == {"s_t": 2}


def test_deduplicate(spark, tmp_path):
    failed_inserts_dir = tmp_path / "refused"
    failed_inserts_dir.mkdir()
    rows = [
        (i, "s_t", '{"Id":"1"}', START + timedelta(minutes=minute), START)
        for i, minute in enumerate((0, 2, 5))
    ]
    write_table(failed_inserts_dir, "failed_inserts", rows)
    main(
        [
            "deduplicate",
            "--follow",
            str(failed_inserts_dir),
            "--output",
            str(tmp_path / "out"),
            "--session-gap",
            "3",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/emitted")).select("seq", "n_copies"),
        [(0, 2), (2, 1)],
    )


def test_report(spark, log, tmp_path):
    main(
        [
            "report",
            "message_log.parse_messages",
            "--tables",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_list_output_matches_query_docs(capsys):
    main(["list"])
    assert (
        capsys.readouterr().out
        == (Path(__file__).parent.parent / "docs/queries.md").read_text()
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["deploy"], "invalid choice: 'deploy'"),
        (["run", "--warehouse", "w"], "needs either --subscription"),
        (["report", "routing.nothing", "--tables", "t"], "there is no query"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
