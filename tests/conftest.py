from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from feedmill.sources.topics import FolderTopics
from tests import samples


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session without the library's config, in a time zone whose day and hour boundaries differ from UTC."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tuned(spark: SparkSession) -> Callable[[dict[str, str]], SparkSession]:
    """Return a factory for sessions with config overrides that do not affect other tests."""

    def create_session(overrides: dict[str, str]) -> SparkSession:
        session = spark.newSession()
        for name, value in overrides.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture
def topics(spark: SparkSession, tmp_path: Path) -> FolderTopics:
    return FolderTopics(spark, f"{tmp_path}/topics")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(root_dir)


@pytest.fixture(scope="session")
def typical_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_data(
        tmp_path_factory.mktemp("messy"), **samples.make_messy_datasets()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_data(tmp_path_factory.mktemp("empty"))
