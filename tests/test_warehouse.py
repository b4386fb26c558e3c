from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from eventweir.plans.ingestion import migrate
from eventweir.runtime import create_local_dataframe
from eventweir.warehouse import retry
from eventweir.warehouse.append_log import AppendLog
from eventweir.warehouse.catalog import DECLARED_FIELDS_SCHEMA
from eventweir.warehouse.dataset import Dataset, TableNotFoundError
from eventweir.warehouse.retry import RetryPolicy
from eventweir.warehouse.schema import (
    CatalogRow,
    Field,
    from_struct_type,
    flatten,
    build_field_tree,
    to_struct_type,
)
from eventweir.warehouse.scratch import ScratchSpace, get_checkpoint_folder
from eventweir.warehouse.tables import TableDefinition, column_or_null
from tests.rows import assert_rows_equal


def test_append_is_idempotent_per_load_id(spark, folder):
    log = AppendLog(folder, "id bigint")
    assert log.append(spark.range(2), "first") and log.append(spark.range(1), "second")
    assert not log.append(spark.range(5), "first")
    assert_rows_equal(log.read(), [(0, "first"), (1, "first"), (0, "second")])


def test_failed_append_leaves_no_partial_output(spark, folder):
    log = AppendLog(folder / "log", "id bigint")
    with pytest.raises(Exception, match="made-up fault"):
        log.append(
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('made-up fault'), id) AS id"
            ),
            "first",
        )
    assert not log.has("first") and log.folder.names() == []


def test_concurrent_publish_keeps_first_commit(folder):
    def write_with_conflict(staging_folder):
        (staging_folder / "author").write_text("slow")
        assert folder.publish(
            "result",
            lambda other_staging: (other_staging / "author").write_text("fast"),
        )

    assert folder.publish("result", write_with_conflict) is None
    assert (folder.names(), (folder / "result").names()) == (["result"], ["author"])
    assert (folder / "result" / "author").read_text() == "fast"


def test_redeclaring_column_preserves_original_type(spark, dataset):
    for load_id, columns in (
        ("first", {"A": "DATE"}),
        ("second", {"A": "STRING", "B": "STRING"}),
    ):
        rows = [
            ("t", path, field_type, "NULLABLE", 1, None)
            for path, field_type in columns.items()
        ]
        dataset.catalog.declare(
            create_local_dataframe(spark, rows, DECLARED_FIELDS_SCHEMA), load_id
        )
    assert dataset.table("t").fields == [Field("A", "DATE"), Field("B", "STRING")]


def test_append_rejects_path_traversal_in_load_id(spark, folder):
    with pytest.raises(ValueError, match="load id"):
        AppendLog(folder).append(spark.range(1), "../elsewhere")


def test_scratch_space_uses_checkpoint_folder_and_cleans_up_only_its_own_files(spark):
    other_df = ScratchSpace(spark).keep(spark.range(3))
    with ScratchSpace(spark) as scratch:
        scratch.keep(spark.range(1))
        assert scratch.folder.exists() and scratch.folder.path.startswith(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch.folder.exists() and other_df.count() == 3


def test_checkpoint_folder_is_required_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(fake_spark)


def test_schema_round_trips_through_catalog_rows(spark):
    schema = StructType.fromDDL(
        "b date COMMENT 'when', A array<struct<x: array<decimal(38,9)>, y: struct<z: binary>>>"
    )
    assert to_struct_type(build_field_tree(flatten(from_struct_type(schema)))) == schema


def test_case_insensitive_column_name_collisions_get_suffix():
    rows = [
        CatalogRow(path, "STRING", "NULLABLE", None, None)
        for path in ("Id", "ID", "Load_id")
    ]
    assert [field.column for field in build_field_tree(rows, reserved=["load_id"])] == [
        "Id",
        "ID~",
        "Load_id~",
    ]


def test_fallback_table_exists_only_after_migration(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    with pytest.raises(TableNotFoundError, match="migrate first"):
        dataset.table("fallback_table")
    migrate(Dataset(spark, str(tmp_path)))
    dataset.require_migrated("fallback_table")
    columns = ["Id", "Source", "Type", "MessagePayload", "CreatedAt", "ProcessingTime"]
    assert dataset.table("fallback_table").read().columns == [
        *columns,
        "ingest_day",
        "load_id",
    ]


def test_migration_adds_columns_but_rejects_type_and_partitioning_changes(
    spark, dataset
):
    fields = [Field("Day", "DATE"), Field("Name", "STRING")]
    dataset.migrate(
        TableDefinition(
            "t", fields, "first", is_partitioned=True, partition_field="Day"
        )
    )
    dataset.table("t").append(
        create_local_dataframe(
            spark, [(date(2018, 1, 2), "a")], "Day date, Name string"
        ),
        "rows",
    )
    dataset.migrate(
        TableDefinition("t", [*fields, Field("N", "INTEGER")], "second", True, "Day")
    )

    dataset.create_views()
    assert_rows_equal(
        spark.sql("SELECT Name, N FROM t WHERE day_day = '2018-01-02'"), [("a", None)]
    )
    assert (
        dataset.definitions.current()
        .filter("table_address = 'events.t'")
        .first()
        .description
        == "second"
    )
    with pytest.raises(ValueError, match="cannot change type"):
        dataset.migrate(
            TableDefinition("t", [Field("Name", "DATE")], None, True, "Day")
        )
    with pytest.raises(ValueError, match="partitioning cannot change"):
        dataset.migrate(TableDefinition("t", fields))


def test_clustering_is_ignored_without_partition_field(dataset):
    dataset.migrate(
        TableDefinition(
            "t", [Field("A", "STRING")], is_partitioned=True, clustering_fields=["A"]
        )
    )
    layout = dataset.table("t").layout
    assert (layout.day_columns, layout.clustering_fields) == (["ingest_day"], [])


def test_missing_field_or_mismatched_type_or_mode_reads_as_null(spark):
    df = spark.sql(
        "SELECT named_struct('A', 'x') AS One, array(named_struct('A', 'y')) AS Many"
    )
    requested_fields = [
        ("One.A", "STRING"),
        ("One.A", "DATE"),
        ("One.B", "STRING"),
        ("Many.A", "STRING"),
    ]
    result_df = df.select(
        *(
            column_or_null(from_struct_type(df.schema), *field)
            for field in requested_fields
        )
    )
    assert tuple(result_df.first()) == ("x", None, None, None)


@pytest.mark.parametrize(
    ("policy", "n_faults", "n_attempts", "waits"),
    [
        (RetryPolicy(), 0, 1, []),
        (RetryPolicy(4, 2, 3), 3, 4, [2, 6, 18]),
        (RetryPolicy(3, 5), 9, 3, [5, 5]),
    ],
)
def test_retry_backs_off_only_between_attempts(
    monkeypatch, caplog, policy, n_faults, n_attempts, waits
):
    sleep_durations = []
    pending_errors = [OSError("made-up fault")] * n_faults
    monkeypatch.setattr(retry, "time", SimpleNamespace(sleep=sleep_durations.append))

    def flaky_action():
        if pending_errors:
            raise pending_errors.pop()

    attempts = policy.run(flaky_action, "write")
    assert (attempts.made, sleep_durations) == (n_attempts, waits)
    assert (attempts.error is None) == (n_faults < policy.max_attempts)
    assert len(caplog.records) == min(n_faults, policy.max_attempts)


def test_filesystem_error_is_retried(spark, tmp_path):
    (tmp_path / "file").touch()
    attempts = RetryPolicy(2, 0).run(
        lambda: spark.range(1).write.parquet(str(tmp_path / "file" / "table")), "write"
    )
    assert attempts.made == 2 and attempts.error
