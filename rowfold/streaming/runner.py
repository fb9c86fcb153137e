"""Start streaming queries and commit their micro-batches to a `TableFolder`."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowfold.sources.folder import TableFolder
from rowfold.workspace import is_local, scratch_tables

# State grows with the feed, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = Lock()


def start(spark: SparkSession, *writers: DataStreamWriter) -> list[StreamingQuery]:
    """Start the queries, using `STATE_STORE_CONFIG` for settings the session does not define.

    A query copies the configuration when it starts, so the session's is restored afterwards.
    """
    defaults = dict(STATE_STORE_CONFIG)
    if is_local(spark):
        # State partitions are never coalesced, and one machine gains nothing from the default 200.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return [writer.start() for writer in writers]
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Resume the queries from their checkpoints, process all available data, and stop."""
    queries = start(spark, *(writer.trigger(availableNow=True) for writer in writers))
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def build_append_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends each row to the Parquet table at `path` exactly once."""
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{path}/_checkpoint"
    )


def build_foreach_batch_writer(
    stream: DataFrame,
    folder: TableFolder,
    apply_batch: Callable[[DataFrame], None],
    output_mode: str,
) -> DataStreamWriter:
    """Return a writer that updates the folder via `apply_batch` exactly once per micro-batch.

    All writes are committed atomically with the batch ID, so a micro-batch that is replayed after
    a failure is either applied in full or recognized and skipped. The checkpoint is stored in the
    same folder, because batch IDs are only meaningful relative to it.
    """
    spark = folder.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Staging runs the stateful operators exactly once, even for a skipped micro-batch, and
        # moves the remaining work to a session with adaptive query execution enabled.
        with scratch_tables(spark) as stage:
            staged_df = stage(batch_df)
            if batch_id > folder.version()["notes"].get("micro_batch", -1):
                with folder.publishing(micro_batch=batch_id):
                    apply_batch(staged_df)

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder.path}/_checkpoint")
        .foreachBatch(process_batch)
    )
