import os
from pathlib import Path

import pytest

from forgepulse.operators import joins
from forgepulse.session import build_session, temporary_settings
from forgepulse.sources.tables import Table
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with a half-hour offset exposes any date or hour not computed in UTC.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def other_table(spark, tmp_path):
    return Table(spark, str(tmp_path / "other"))


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    """Disable size-based broadcast joins so small inputs exercise the large-input code paths."""
    monkeypatch.setattr(joins, "ALWAYS_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEYS", 20)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
