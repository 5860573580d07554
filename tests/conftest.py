"""Shared fixtures for the test SparkSession and for overriding the library's limits."""

import pytest
from pyspark import cloudpickle

import tests
from codelore.session import LIMITS, get_session
from codelore.sources.tables import new_temp_table_name
from tests.odd_tables import write_edge_case_tables

# Pickle by value so that models defined in tests are available on the Python workers.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            # Allow two attempts per task so that tests can exercise task retries.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # UTC+05:30 exposes day and hour logic that depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def configure(spark):
    """Override Spark settings, or library limits by their short names, for one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            name = f"spark.codelore.{name}" if name in LIMITS else name
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force small inputs through the code paths for large, skewed tables."""
    configure(
        {
            "broadcastBytes": 0,
            "hotKeyRows": 2,
            "skewCheckBytes": 0,
            "tileBytes": 16_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def table(spark):
    return new_temp_table_name(spark, "chunks")


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "store")
