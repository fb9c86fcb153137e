"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from rowfold.session import build_session
from tests import edge_cases, random_tables
from tests.rows import write_data_folder


def pytest_addoption(parser):
    parser.addoption(
        "--folders",
        default="edge",
        help="data folders for the whole-query tests, separated by commas: `edge`, `random` and"
        " `empty` are built by the tests, any other (such as sf0.01) is taken from TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_folder" in metafunc.fixturenames:
        names = metafunc.config.getoption("--folders").split(",")
        metafunc.parametrize("data_folder", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Jobs on small tables finish too quickly to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        f" -XX:+UseParallelGC -Dderby.stream.error.file={temp_dir}/derby.log",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so test in one with a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("rowfold-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_folder(request, tmp_path_factory) -> str:
    builders = {
        "edge": edge_cases.tables,
        "random": random_tables.tables,
        "empty": dict,
    }
    if request.param in builders:
        return write_data_folder(
            tmp_path_factory.mktemp(request.param), **builders[request.param]()
        )
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture(scope="session")
def generated(data_root) -> str:
    """Return the path to a generated dataset large enough for statistical assertions."""
    return str(data_root / "sf0.01")


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-group code path."""
    monkeypatch.setattr("rowfold.operators.running.LARGE_GROUP", 6)
    monkeypatch.setattr("rowfold.operators.running.BLOCK_BITS", 3)


@pytest.fixture
def settings_of(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(original_settings)
