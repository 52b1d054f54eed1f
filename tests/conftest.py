import os
from pathlib import Path

import pytest

from ebbline.session import build_session, overridden
from tests import samples
from tests.support import DATA_SETS, NO_COALESCE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    with overridden(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    """Map dataset names to input directories: the supplied datasets, an edge-case dataset and an empty one."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    supplied_dirs = {
        name: str(Path(os.environ["TEST_DATA_DIR"]) / name)
        for name in ("sf0.001", "sf0.01", "sf0.1")
    }
    return supplied_dirs | {
        "awkward": samples.write_tables(
            tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
        ),
        "empty": samples.write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(samples.SCHEMAS, [])
        ),
    }


@pytest.fixture(params=DATA_SETS)
def data_dir(request, data_dirs):
    if request.param == "awkward":
        request.getfixturevalue("many_partitions")
    return data_dirs[request.param]
