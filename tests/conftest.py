import os
from pathlib import Path

import pytest

from tallyworks.session import create_local_session
from tests.support.tables import Tables

pytest.register_assert_rewrite("tests.support.laws", "tests.support.expectations")

UNLOGGED_EVENTS = [
    *(
        f"SparkListener{event}"
        for event in (
            "JobStart",
            "StageSubmitted",
            "StageCompleted",
            "TaskStart",
            "TaskEnd",
        )
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def event_logs(tmp_path_factory):
    """Return the event log directory, where Spark records every executed plan."""
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(event_logs, tmp_path_factory):
    settings = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": event_logs.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "4",
        # A time zone with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_local_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    originals = {}

    def override_settings(settings):
        for name, value in settings.items():
            originals.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in originals.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data query plans by disabling automatic broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_tables():
    """Return the smallest generated dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Provide an empty directory for the test's own input tables."""
    return Tables(tmp_path_factory.mktemp("tables"))
