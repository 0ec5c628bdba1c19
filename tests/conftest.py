import os
from pathlib import Path

import pytest

from coverbook.session import build_session
from coverbook.storage.warehouse import Warehouse
from tests import awkward_book
from tests.support import write_book


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: sample books at three scale factors, an edge-case book, and an empty book."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    sample_dirs = {
        name: str(Path(os.environ["TEST_DATA_DIR"], name))
        for name in ("sf0.001", "sf0.01", "sf0.1")
    }
    edge_case_dir = write_book(tmp_path_factory.mktemp("awkward"), *awkward_book.rows())
    return {
        **sample_dirs,
        "awkward": edge_case_dir,
        "empty": write_book(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
