import os
from pathlib import Path

import pytest

from tests.builders import write_corrupted_skewed_copy, write_shuffled_copy
from wardmetrics import build_session
from wardmetrics.operators.skew import HOT_ROWS_SETTING

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session with a low hot-key threshold: a few rows and one eighth of the table."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "5")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    return write_corrupted_skewed_copy(sample_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def shuffled_dir(sample_dir, tmp_path_factory) -> str:
    return write_shuffled_copy(sample_dir, tmp_path_factory.mktemp("shuffled"))
