"""Shared fixtures. Query tests run on the edge-case tables from ``awkward`` and on ``sf0.001`` in ``TEST_DATA_DIR``.

Set ``TEST_TABLES=sf0.01,sf0.1`` to run them on other subdirectories of ``TEST_DATA_DIR`` instead.
"""

import os

import hypothesis
import pytest
from pyspark.sql import SparkSession

from eventweir.plans.ingestion import migrate
from eventweir.warehouse.dataset import Dataset
from eventweir.warehouse.folders import Folder
from eventweir.warehouse.scratch import ScratchSpace
from tests import awkward
from tests.model.tables import Tables

# Hypothesis examples compete with the JVM for resources, so timing checks are unreliable.
hypothesis.settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("untimed")


def sample_tables(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone has a DST transition within the test data, exposing any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .appName("eventweir tests")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_TABLES", "awkward,sf0.001").split(",")
)
def tables(request, spark, tmp_path_factory):
    if request.param != "awkward":
        return sample_tables(request.param)
    path = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(path)
    return Tables(path)


@pytest.fixture(scope="session")
def larger_tables():
    return sample_tables("sf0.01")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def dataset(spark, tmp_path):
    """Return a dataset containing only the fallback table."""
    migrated_dataset = Dataset(spark, str(tmp_path / "warehouse"))
    migrate(migrated_dataset)
    return migrated_dataset
