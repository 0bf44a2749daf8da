"""Shared fixtures: one local Spark session and the dataset folders.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` dataset folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ladle.session import recommended_conf


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
    for key, value in recommended_conf.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="ladle-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder below the shared checkpoint folder for one test."""
    from ladle.session import shared_path, run_id
    return shared_path(spark, "tests", run_id())


def rows(df, digits: int = 9):
    """Rows as sorted tuples with doubles rounded, for order-free comparison."""
    import math
    out = []
    for r in df.collect():
        t = []
        for v in r:
            if isinstance(v, float):
                v = None if math.isnan(v) else round(v, digits)
            t.append(v)
        out.append(tuple(t))
    return sorted(out, key=lambda t: tuple((v is None, repr(type(v)), v if v is not None else 0) for v in t))
