"""Streaming job that tracks index membership from snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from weekahead.operators.membership import get_snapshot_members
from weekahead.schemas import INDEX_SNAPSHOTS
from weekahead.sources.keyed_table import KeyedTable
from weekahead.sources.storage import join_path, materialize
from weekahead.streaming.runner import TriggerConfig, read_stream, run_stream


def follow_members(
    spark: SparkSession,
    snapshots_path: str,
    output_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain each index's current members, inserting added symbols and deleting removed ones.

    The streaming state holds the latest snapshot per index. It is retained even when an index
    becomes empty, so a late-arriving older snapshot cannot restore removed members.
    """
    job_dir = join_path(output_dir, "index_members")
    members_table = KeyedTable.declare(
        spark,
        join_path(job_dir, "members"),
        "index_id bigint, symbol string",
        "snapshot_date date",
    )
    latest_snapshots_df = (
        read_stream(spark, snapshots_path, INDEX_SNAPSHOTS, pace)
        .groupBy("index_id")
        .agg(
            F.max("snapshot_date").alias("snapshot_date"),
            max_by("tickers", "snapshot_date").alias("tickers"),
        )
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(updates_df)
        members_table.replace(
            get_snapshot_members(updates_df), updates_df.select("index_id"), batch_id
        )

    run_stream(latest_snapshots_df, process_batch, job_dir, pace)
    return members_table.read()
