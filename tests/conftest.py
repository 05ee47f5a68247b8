"""Shared pytest fixtures for the SparkSession and test datasets."""

import os
from pathlib import Path

import pytest

from fitloom import settings
from fitloom.session import build_session
from tests.support.odd_tables import write_edge_case_tables, write_single_class_tables


def sample_folder(name: str) -> Path:
    """Return the path of a sample dataset, or skip the requesting test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Provide representative tables that are large enough for statistical checks."""
    return str(sample_folder("sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Provide small tables with edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(sample_folder("sf0.001"), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Provide the stored models, with all other tables empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_single_class_tables(sample_folder("sf0.001"), data_dir, row_count=0)
    return str(data_dir)


@pytest.fixture(scope="session")
def one_class_dir(tmp_path_factory) -> str:
    """Provide the stored models and 20 complete rows per table with no positive deposit, default or fraud labels."""
    data_dir = tmp_path_factory.mktemp("one-class")
    write_single_class_tables(sample_folder("sf0.001"), data_dir, row_count=20)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    configure(settings.BROADCAST_BYTES.name, 0)
    configure(settings.MERGE_BYTES.name, 0)
    configure(settings.ROWS_PER_TASK.name, 40)
    configure(settings.INLINE_VALUES.name, 4)
    configure(settings.DENSE_SLOTS.name, 8)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request):
    """Run a test against both the default and the large-table code paths."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
