"""The shared Spark session and the folders of sample tables."""

from __future__ import annotations

import contextlib
import os

import pytest

from blotter import settings
from blotter.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a half-hour-offset time zone and cross joins disabled.

    The session starts in a temporary directory, so its workers cannot import the package.
    """
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The test tables are too small to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = get_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    """The folder of the sample tables at a scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale_factor: os.path.join(
        os.environ["TEST_DATA_DIR"], f"sf{scale_factor}"
    )


@pytest.fixture
def tiny_tasks(spark):
    """Lower the per-task row limit so that groups of a few dozen rows count as skewed."""
    with settings.overridden(spark, {settings.ROWS_PER_TASK: "40"}):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def any_task_size(request):
    """Run a test once with the default task size and once with :func:`tiny_tasks`."""
    if request.param == "split groups":
        request.getfixturevalue("tiny_tasks")
