import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.messy_market import write_messy_market
from tickloom.session import build_session
from tickloom.sources.folders import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a session in a time zone with DST and a half-hour offset. Results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_market(data_dir)
    return str(data_dir)


@pytest.fixture
def crash_at(monkeypatch):
    """``with crash_at(path_fragment):`` injects and expects a failure just before a matching folder is published."""

    @contextmanager
    def inject_failure(path_fragment: str) -> Iterator[None]:
        original_publish = Folder.publish_as

        def publish_or_fail(staging: Folder, target: Folder) -> None:
            if path_fragment in target.path:
                raise OSError("planned crash")
            original_publish(staging, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="planned crash"
        ):
            patch.setattr(Folder, "publish_as", publish_or_fail)
            yield

    return inject_failure
