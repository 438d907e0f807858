import os
from pathlib import Path

import pytest

from playledger import TableStore, build_session, read_star
from playledger.schema import WAREHOUSE_TABLES
from playledger.sources.editions import VersionedOutput
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the generated tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_folder(spark, tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("small"), samples.SMALL_DATASET)


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.EDGE_CASE_DATASET
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["generated", "awkward", "empty"])
def any_folder(request, data_dir):
    if request.param == "generated":
        return str(data_dir / "sf0.01")
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="session")
def small(spark, small_folder):
    return read_star(spark, small_folder)


@pytest.fixture(scope="session")
def awkward(spark, awkward_folder):
    return read_star(spark, awkward_folder)


@pytest.fixture
def store(spark, tmp_path, small_folder):
    """Return a table store seeded with the small dataset."""
    store = TableStore(spark, tmp_path / "my warehouse")
    store.adopt(small_folder, [table.name for table in WAREHOUSE_TABLES])
    return store


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Make the n-th commit from now fail after its data is written but before it is published."""
    original_seal = VersionedOutput.seal

    def inject_crash(commit_number=1):
        countdown = iter(range(commit_number - 1, -(10**6), -1))

        def seal_or_crash(*args):
            if next(countdown) == 0:
                raise SimulatedCrash
            original_seal(*args)

        monkeypatch.setattr(VersionedOutput, "seal", seal_or_crash)
        return SimulatedCrash

    return inject_crash
