import os
from pathlib import Path

import pytest

from starmart.runtime import build_session
from starmart.sources.filesystem import Location
from starmart.sources.warehouse import Warehouse
from tests.support import Stop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample snapshots sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_before(monkeypatch) -> set[str]:
    """Inject write failures: add a path to the returned set to fail the next write under it just before commit."""
    failure_paths = set()
    original_touch = Location.touch

    def touch_or_fail(marker: Location) -> None:
        for path in [
            path for path in list(failure_paths) if marker.path.startswith(path)
        ]:
            failure_paths.remove(path)
            raise Stop(path)
        original_touch(marker)

    monkeypatch.setattr(Location, "touch", touch_or_fail)
    return failure_paths
