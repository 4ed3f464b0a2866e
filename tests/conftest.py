"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import contextlib
import json
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="streamledger-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("streamledger-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    # Tests own their session, so they name its shared folder when unset.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "shared"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@contextlib.contextmanager
def replaying(spark, checkpoint: str):
    """Run batch functions as the streaming query of ``checkpoint`` would after a restart."""
    with open(os.path.join(checkpoint, "metadata")) as file:
        query = json.load(file)["id"]
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", query)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)


def data_folder(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def sf0001():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def sf001():
    return data_folder("sf0.01")
