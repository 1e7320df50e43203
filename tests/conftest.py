import os
from pathlib import Path

import pytest

from fraudlens.frames import create_small_df
from fraudlens.session import build_session
from tests.odd_tables import odd_rows, write_table

# On tiny tables, the JVM's optimising JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:MetaspaceSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a half-hour UTC offset and daylight saving to catch time-zone-dependent results."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that groups are actually split across tasks."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def table(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_df(spark, schema, rows)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    """Write the edge-case tables from ``odd_tables``, three files each, and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_rows().items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)
