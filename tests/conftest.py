import os
from pathlib import Path

import pytest

from tests.dirty_tables import generate_dirty_tables
from tests.support import write_tables
from tradeloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    # A time zone with DST exposes any arithmetic that converts naive timestamps through the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/Toronto",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    if not (data_root / "odd").is_dir():
        pytest.skip("There is no copy of the sample tables with nulls and repeats")
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_inputs(tmp_path_factory):
    """Return a factory that writes the given tables to a new input directory, leaving all other tables empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
