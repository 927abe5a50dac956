"""Helpers for reading Parquet file streams and running ``foreachBatch`` queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weekahead.sources.storage import join_path, is_file
from weekahead.sources.tables import require_columns

PROGRESS_DIR = "progress"

# Streaming state grows with the number of symbols, so use RocksDB to keep it off the JVM heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum files per micro-batch and the trigger interval, such as ``"5 minutes"``."""

    files_per_batch: int | None = None
    interval: str | None = None


def read_stream(
    spark: SparkSession, path: str, schema: StructType, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream existing and new Parquet files from a directory. Also accepts a single file."""
    require_columns(spark, path, schema)
    reader = spark.readStream.schema(schema)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    if is_file(spark, path):
        # The file source accepts only directories and globs, so convert the file name to a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    trigger_config: TriggerConfig,
) -> None:
    """Call ``process_batch`` on each batch's new or updated rows, resuming from the checkpoint.

    If ``stream_df`` is an aggregation, ``process_batch`` must consume every row even when it has
    nothing to write, because the aggregation state is only committed once the batch is fully read.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with _state_store_defaults(stream_df.sparkSession):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", join_path(job_dir, PROGRESS_DIR))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONF[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
