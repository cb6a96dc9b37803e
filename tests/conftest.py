"""Shared fixtures for the Spark session and source tables."""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import odd_tables
from tests.support import LARGE_DATA_CONF, SOURCE_TABLES, write_table
from wearmart.session import build_session
from wearmart.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        # The JVM's optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # Skipping checksum sidecar files halves the number of files written per table.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # The DST gap at 02:00 on 2024-03-10 exposes time-zone-dependent arithmetic.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory with four weeks of sample data for about 280 devices."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small tables that consist mostly of edge cases."""
    directory = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.generate_tables().items():
        write_table(directory / f"{name}.parquet", rows, SOURCE_TABLES[name])
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory with an empty copy of every source table."""
    directory = tmp_path_factory.mktemp("empty")
    for name, schema in SOURCE_TABLES.items():
        write_table(directory / f"{name}.parquet", [], schema)
    return str(directory)


@pytest.fixture
def split_hot_keys(spark):
    """Configure Spark to use the same query plans for small tables as for large ones."""
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Run a test on the sample data, then on the edge-case data with hot-key splitting."""
    if request.param == "odd":
        request.getfixturevalue("split_hot_keys")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(autouse=True)
def no_waiting_between_retries(monkeypatch):
    """Disable retry delays so that an unexpected step failure fails the test immediately."""
    monkeypatch.setattr("wearmart.plans.attempts.sleep", lambda seconds: None)


@pytest.fixture
def written(monkeypatch):
    """Capture DataFrames written to Parquet, keyed by directory name or scratch label."""
    dfs_by_name = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        name = re.sub(r"-[0-9a-f]{32}$", "", Path(path).name)
        dfs_by_name.setdefault(name, []).append(writer._df)
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return dfs_by_name


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
