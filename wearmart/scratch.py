"""Scratch storage for intermediate results, under the shared ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wearmart.folders import Folder
from wearmart.session import is_local, with_session_settings

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_root: ContextVar[str | None] = ContextVar("scoped_root", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_scoped_root.get() or _shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, free_shuffles: bool = False) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    The result is computed once, is unaffected by input changes or executor loss, and has a
    known size that Spark uses to choose a join strategy. With ``free_shuffles``, executors delete
    the shuffle files as soon as the write finishes instead of waiting for garbage collection.
    """
    path = scratch_path(df.sparkSession, label)
    (
        with_session_settings(df, _SHUFFLE_CLEANUP_SETTINGS) if free_shuffles else df
    ).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context and delete it on exit.

    Scratch files written outside a scope are retained because returned DataFrames read them lazily.
    """
    root_dir = Folder(spark, _shared_root(spark))
    scope_name = f"scope-{uuid.uuid4().hex}"
    token = _scoped_root.set(root_dir.make_folder(scope_name))
    try:
        yield
    finally:
        _scoped_root.reset(token)
        root_dir.discard(scope_name)


def _shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # Cluster executors cannot access a temporary directory on the driver.
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="wearmart-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/wearmart"
