import os

import pytest

from jobmart.listing import answers
from jobmart.operators import components, cooccurrence, ordering
from jobmart.plans import warehouse
from jobmart.session import build_session, configured
from jobmart.sources import store
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory containing a realistic sample of every table."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables with nulls, duplicates, ties, hot keys and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths on small inputs and use a non-UTC session time zone."""
    monkeypatch.setattr(ordering, "SLICE_BITS", 2)
    monkeypatch.setattr(cooccurrence, "BLOCK_SIZE", 3)
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 4)
    monkeypatch.setattr(answers, "POSITIONS_PER_BLOCK", 4)
    monkeypatch.setattr(store, "MAX_FOLDERS", 2)
    monkeypatch.setattr(warehouse, "MAX_DEFERRED", 1)
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        "spark.sql.session.timeZone": "America/Bogota",
    }
    with configured(spark, settings):
        yield
