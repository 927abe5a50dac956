"""Storage utilities for checkpoints, scratch paths and success markers on Hadoop file systems."""

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weekahead.errors import SetupError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS|_temporary|__magic|spark-staging)"
)


def join_path(base_dir: str, *parts: str) -> str:
    """Join path components onto ``base_dir``, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise SetupError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="weekahead-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return join_path(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_folder(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partitions: Sequence[str] = (),
    **options,
) -> None:
    """Write a table with a ``_SUCCESS`` marker, even on clusters that disable the marker.

    Existing Spark output, complete or partial, is overwritten. A directory with other contents and
    no marker raises ``SetupError``, so a wrong path does not delete unrelated files.
    """
    spark = rows.sparkSession
    if not is_complete(spark, path):
        names = (
            name
            for name in list_names(spark, path)
            if not _SPARK_OUTPUT_PATTERN.match(name)
        )
        unexpected = [
            name for name in names if name.rpartition("=")[0] not in partitions
        ]
        if unexpected:
            raise SetupError(
                f"{path} is not replaced, because it holds {unexpected[0]}."
            )
    writer = rows.write.options(**options, **{_SUCCESS_MARKER_KEY: True})
    writer.save(path, file_format, "overwrite", list(partitions) or None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join_path(path, "_SUCCESS"))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()
