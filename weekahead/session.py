"""SparkSession setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints; streaming jobs create new ones in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a call site for every column expression dominates the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode with small tasks, memory allocation dominates the runtime. These settings keep
# buffers small and reuse a fixed-size JVM young generation.
LOCAL_SPARK_CONF = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-Xms2g -Xmn700m -XX:MetaspaceSize=400m",
    "spark.buffer.pageSize": "2m",
    "spark.broadcast.blockSize": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("weekahead").config(
        map={**SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(cores: int | str = "*") -> SparkSession:
    """Build a local session that logs only errors, for tests and exploring small datasets."""
    spark = build_session(f"local[{cores}]", LOCAL_SPARK_CONF)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Run ``job`` on each item using up to ``max_workers`` threads; return results in order."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
