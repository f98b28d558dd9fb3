import os
from pathlib import Path

import pytest

from tallyspan import settings
from tallyspan.session import build_session
from tallyspan.settings import configured
from tests.support.odd_tables import BUILDERS, write_tables
from tests.support.tables import TableFixtures

# Limits low enough for a few hundred rows to exercise the code paths meant for very large inputs.
LOW_LIMITS_CONF = {
    settings.BLOCK_ROWS: 64,
    settings.FAN_IN: 4,
    settings.BROADCAST_BYTES: 0,
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"run the query tests on a folder under TEST_DATA_DIR or on one of {list(BUILDERS)};"
        " add ':cramped' for tiny blocks and no broadcasts",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables") or ["sf0.001", "odd_rows"]
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tallyspan-tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cramped(spark):
    with configured(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture(scope="session")
def tables(request, spark, tmp_path_factory):
    name, _, mode = request.param.partition(":")
    if name in BUILDERS:
        dataset_dir = write_tables(BUILDERS[name](), tmp_path_factory.mktemp(name))
    else:
        dataset_dir = Path(os.environ["TEST_DATA_DIR"]) / name
    return TableFixtures(
        spark,
        str(dataset_dir),
        lambda: configured(spark, LOW_LIMITS_CONF if mode else {}),
    )
