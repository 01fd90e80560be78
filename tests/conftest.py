"""Shared fixtures for the Spark session and source tables."""

from __future__ import annotations

import copy
import os
from functools import cache

import pytest

from basketlift.config import load_settings
from basketlift.operators import salting
from basketlift.plans.study import SearchAdStudy
from basketlift.session import start_session
from basketlift.sources.dataset import Dataset
from basketlift.weeks import ALL_WEEKS
from tests.awkward import generate_edge_case_tables
from tests.support import write_sources

# The tests run many tiny jobs, on which the JVM's optimising compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = start_session(
        "basketlift-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Skipping checksum files roughly halves the file operations for the many tiny writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            # Use a time zone far from UTC to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def dataset(spark, tmp_path) -> Dataset:
    return Dataset(spark, str(tmp_path / "dataset"))


@pytest.fixture
def nothing_broadcast(spark, monkeypatch):
    """Force the large-table code paths by disabling broadcast joins and lowering the salting thresholds."""
    monkeypatch.setattr(salting, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(salting, "LOOKUP_PIECE_ROWS", 20)
    monkeypatch.setattr(salting, "FAN_OUT_PIECE_ROWS", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def open_shared():
    """Wrap `SearchAdStudy.open` so each directory's default study is matched only once per test session."""
    open_study = SearchAdStudy.open

    @cache
    def get_matched_study(spark, data_dir):
        study = open_study(spark, data_dir)
        study.together("history")
        return study

    def open_or_copy(spark, data_dir, weeks=ALL_WEEKS, settings=None):
        if weeks == ALL_WEEKS and settings in (None, load_settings()):
            return copy.copy(get_matched_study(spark, data_dir))
        return open_study(spark, data_dir, weeks, settings)

    return open_or_copy


@pytest.fixture
def shared_stages(open_shared, monkeypatch):
    """Patch `SearchAdStudy.open` with `open_shared` so entry points reuse the cached study."""
    monkeypatch.setattr(SearchAdStudy, "open", open_shared)
