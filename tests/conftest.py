"""Shared fixtures: one local Spark session and the folder of input tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("debtflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="debtflow-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def both_bases(sf0001):
    """The smallest tables, with every other scenario switched to the currency basis.

    The switch is made up for the test, so that both debt definitions occur.
    """
    from debtflow.sources.tables import TABLES

    folder = Path(tempfile.mkdtemp(prefix="both-bases-"))
    for name in TABLES:
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        if name == "scenarios":
            flags = [i % 2 == 0 for i in range(table.num_rows)]
            table = table.set_column(table.schema.get_field_index("residency_based"), "residency_based", pa.array(flags))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
