from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import awkward_shop, corner_shop
from tests.event_log import EventLog
from tests.support import write_source
from tillhouse.session import build_session, session_settings
from tillhouse.sources.dataset import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC session, since results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark):
    """Disable auto-broadcast joins and AQE coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def event_log(spark, tmp_path_factory) -> EventLog:
    return EventLog(spark, tmp_path_factory.mktemp("events"))


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return awkward_shop.build_tables()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, awkward_rows) -> str:
    return write_source(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def corner(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("corner"), corner_shop.TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def stopped_at_commit(monkeypatch):
    """Return a context manager that fails a job just before or after it commits a given version."""

    @contextmanager
    def inject_commit_failure(version: int, published: bool = False):
        original_commit = Dataset.commit

        def failing_commit(dataset: Dataset) -> None:
            should_fail = dataset.version + 1 == version
            if published or not should_fail:
                original_commit(dataset)
            if should_fail:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Dataset, "commit", failing_commit)
            yield

    return inject_commit_failure
