import os
from pathlib import Path

import pytest

from evenshelf import limits
from evenshelf.operators import packing
from evenshelf.session import build_session
from tests import odd_library
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    test_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", test_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_library.write_tables(tmp_path_factory.mktemp("odd"), odd_library.TABLES)


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def either_dir(request):
    """Run a test on both the generated tables and the handwritten edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_single_queue(monkeypatch):
    """Fail the test if bin packing sorts its groups in a single task."""
    monkeypatch.setattr(
        packing, "_sorted_queue", lambda *_: pytest.fail("packed in one task")
    )


@pytest.fixture(params=["small_data_plan", "large_data_plan"])
def either_plan(request, spark):
    """Run a test with default limits, then with skew handling forced and broadcasts disabled."""
    overrides = {
        limits.MAX_GROUP_ROWS_KEY: "4",
        limits.MAX_BROADCAST_BYTES_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides if request.param == "large_data_plan" else {}):
        yield
