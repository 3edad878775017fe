import os
import tempfile

import duckdb
import pytest

from tablefeed.session import local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="tablefeed-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="tablefeed-test-ckpt-")
        s.sparkContext.setCheckpointDir(path)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    """Each folder checked against brute force: a regular one and one with
    nulls, repeated rows and repeated keys."""
    return os.path.join(_data_root(), request.param)


def duck_for(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(folder, name)}'")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_for(sf001)


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="tablefeed-test-out-")


def rows_of(df, cols=None):
    """Rows of a Spark DataFrame as sorted tuples of text (for set comparison)."""
    cols = cols or df.columns
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*cols).collect())
