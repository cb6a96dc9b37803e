"""Helpers for file-source streams and for replaying stored tables as streams."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wearmart.folders import Folder
from wearmart.scratch import scratch_path, scratch_scope
from wearmart.session import (
    SHUFFLE_PARTITIONS,
    estimate_size_bytes,
    with_session_settings,
    clone_session,
    target_bytes_per_task,
    estimate_partition_count,
)
from wearmart.sources.warehouse import Warehouse

# Target chunk size when replaying a large table. Bounds the state accumulated per batch.
_CHUNK_BYTES = 1 << 39
_MIN_CHUNKS = 3

# Sample size used to estimate chunk boundaries.
_SAMPLE_BYTES = 1 << 26


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories.

    Set ``files_per_batch`` to process a backlog in multiple batches, oldest files first.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def job_state_dir(warehouse: Warehouse, job_name: str) -> str:
    """Return the directory for a job's checkpoint and the tables that are only valid with it."""
    return warehouse.location(f"_streams/{job_name}")


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a checkpointed writer that passes each micro-batch and its ID to ``process_batch``."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, batch_no)

    checkpoint = f"{job_state_dir(warehouse, job_name)}/checkpoint"
    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_in_scratch_scope
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    order_by: str,
    build_job: Callable[[DataFrame], DataStreamWriter],
    has_state: bool = False,
) -> None:
    """Replay a stored table through a streaming job in ordered chunks of roughly equal size.

    Rows with the same ``order_by`` value stay in one chunk. The job restarts from its checkpoint
    for each chunk, simulating scheduled runs. If ``has_state`` is set, the number of state store
    partitions is sized for one chunk, since every store is checkpointed after each batch.
    """
    replay_tables([(df, order_by)], build_job, has_state)


def replay_tables(
    tables: Sequence[tuple[DataFrame, str]],
    build_job: Callable[..., DataStreamWriter],
    has_state: bool = False,
) -> None:
    """Like :func:`replay`, but with one stream per table, each chunked by its own column."""
    spark = tables[0][0].sparkSession
    total_bytes = sum(estimate_size_bytes(df) for df, _ in tables)
    num_chunks = max(_MIN_CHUNKS, total_bytes // _CHUNK_BYTES)
    session = _create_stream_session(
        spark,
        (
            estimate_partition_count(spark, total_bytes // num_chunks)
            if has_state
            else None
        ),
    )
    replay_dirs, streams = [], []
    for df, order_by in tables:
        replay_dir = Folder(spark, scratch_path(spark, "replay"))
        chunked_df = df.withColumn("piece", _chunk_index(df, order_by, num_chunks))
        _write_chunks(chunked_df, num_chunks, replay_dir.child("waiting"))
        replay_dirs.append(replay_dir)
        streams.append(
            read_parquet_stream(session, replay_dir.make_folder("landed"), df.schema)
        )
    for chunk in range(num_chunks):
        for replay_dir in replay_dirs:
            if replay_dir.has(f"waiting/piece={chunk}"):
                replay_dir.move(f"waiting/piece={chunk}", f"landed/{chunk}")
        run_available_now(build_job(*streams))


def _write_chunks(chunked_df: DataFrame, num_chunks: int, path: str) -> None:
    """Write one partition directory per chunk without sorting the rows."""
    # Tasks sort their rows by chunk unless the concurrent writer limit exceeds the chunk count.
    unsorted_df = with_session_settings(
        chunked_df, {"spark.sql.maxConcurrentOutputFileWriters": str(num_chunks + 1)}
    )
    # Parquet files can only be split across tasks at row group boundaries.
    row_group_bytes = target_bytes_per_task(chunked_df.sparkSession) // 2
    unsorted_df.write.option("parquet.block.size", row_group_bytes).partitionBy(
        "piece"
    ).parquet(path)


def _create_stream_session(
    spark: SparkSession, num_state_partitions: int | None
) -> SparkSession:
    """Clone the session with small input partitions and the caller's streaming query listeners.

    Tasks sort their entire input to find the latest row per key, so larger batches need more tasks.
    """
    session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(target_bytes_per_task(spark))}
    )
    if num_state_partitions is not None:
        session.conf.set(SHUFFLE_PARTITIONS, num_state_partitions)
    for listener in spark.streams._jsqm.listListeners():
        session.streams._jsqm.addListener(listener)
    return session


def _chunk_index(df: DataFrame, order_by: str, num_chunks: int) -> Column:
    quantiles = [chunk / num_chunks for chunk in range(1, num_chunks)]
    sample_df = df.sample(
        _SAMPLE_BYTES / max(estimate_size_bytes(df), _SAMPLE_BYTES), seed=0
    )
    (upper_bounds,) = sample_df.agg(
        percentile_approx(order_by, quantiles, 1000).cast("array<string>")
    ).first()
    data_type = df.schema[order_by].dataType
    chunk_cases = (
        when(col(order_by) <= lit(upper_bound).cast(data_type), chunk)
        for chunk, upper_bound in enumerate(upper_bounds or [])
    )
    return coalesce(*chunk_cases, lit(num_chunks - 1))
