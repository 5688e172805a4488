"""Shared fixtures for the Spark session and sample datasets."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from tidemart.operators.hot_keys import HOT_KEY_ROWS_SETTING
from tidemart.session import get_spark_session, using_settings
from tidemart.sources.files import Location

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with daylight saving time to catch code that assumes UTC."""
    temp_dir = tmp_path_factory.mktemp("spark")
    timezone = "America/New_York"
    java_options = (
        f"-Duser.timezone={timezone} -Dderby.stream.error.file={temp_dir / 'derby.log'}"
    )
    session = get_spark_session(
        "tidemart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.session.timeZone": timezone,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark setting for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            using_settings(spark, {name: value})
        )


@pytest.fixture
def small_keys_are_hot(setting):
    """Lower the hot-key threshold so keys with eight or more rows trigger skew handling."""
    setting(HOT_KEY_ROWS_SETTING, "8")
