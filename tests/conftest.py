"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests import odd_data
from tests.rows import write_tables
from tests.volume import generate_high_volume_tables
from tillhouse.operators import key_filter
from tillhouse.session import build_session
from tillhouse.warehouse import facts, slices


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("databases")),
            # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings):
    """Disable automatic broadcast joins and partition coalescing so that small inputs use large-scale query plans."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Return the directory containing the sample shop dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small edge-case tables containing nulls, duplicates, ties and unusual strings."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_data.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def busy_dir(tmp_path_factory) -> str:
    """Write a dataset of about 800 sales lines with mostly unique keys."""
    return write_tables(
        tmp_path_factory.mktemp("busy"), **generate_high_volume_tables()
    )


@pytest.fixture
def shuffled_sales(monkeypatch) -> list[int]:
    """Force the high-volume load path and record how many sales lines and existing keys each load shuffles."""

    def count_and_shuffle(df, *args):
        row_counts.append(df.count())
        return slices.in_slices(df, *args)

    row_counts = []
    monkeypatch.setattr(key_filter, "MOST_UNSIFTED_ROWS", 50)
    monkeypatch.setattr(facts, "in_slices", count_and_shuffle)
    return row_counts
