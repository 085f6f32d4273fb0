"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from tallyboard import Folders
from tallyboard.session import build_session
from tallyboard.sources.files import Folder
from tests.support.awkward import make_edge_case_rows
from tests.support.shop import SHOP
from tests.support.tables import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the time zone, so use one with DST transitions.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xmn600m -XX:TieredStopAtLevel=1 "
                "-XX:ReservedCodeCacheSize=512m "
                "-Dderby.stream.error.method=java.io.Writer.nullWriter"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path to the smallest sample database."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return the path to a sample database with enough agents to evaluate a model."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Create a source folder with edge cases and skewed keys."""
    return write_source(tmp_path_factory.mktemp("awkward"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def shop(tmp_path_factory) -> str:
    """Create a source folder with a dataset small enough to verify by hand."""
    return write_source(tmp_path_factory.mktemp("shop"), **SHOP)


@pytest.fixture
def warehouse_on(tmp_path):
    """Return a factory that pairs a source folder with a fresh warehouse."""
    return lambda source: Folders(source, str(tmp_path / "warehouse"))


@pytest.fixture
def shop_with(tmp_path, warehouse_on):
    """Return a factory for the shop dataset with per-table overrides and a fresh warehouse."""
    return lambda **overrides: warehouse_on(
        write_source(tmp_path / "source", **(SHOP | overrides))
    )


@pytest.fixture
def stop_before(monkeypatch):
    """Simulate a crash by failing the next write to a table after its data files are written."""

    def inject_failure(table_name: str) -> None:
        original_create_text = Folder.create_text

        def fail_once(folder: Folder, name: str, text: str) -> None:
            if Path(folder.path).name == table_name:
                monkeypatch.setattr(Folder, "create_text", original_create_text)
                raise InterruptedError(f"stopped before {table_name}")
            original_create_text(folder, name, text)

        monkeypatch.setattr(Folder, "create_text", fail_once)

    return inject_failure
