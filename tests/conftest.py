"""Shared fixtures: one local Spark session and the folder of generated test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``; it has no
default, so the suite fails loudly when it is not set.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (SparkSession.builder.master("local[8]")
               .appName("featurelens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "8g"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fl-tests-"))
    yield session
