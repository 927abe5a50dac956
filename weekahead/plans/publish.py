"""Job that publishes one ranked result set per Friday."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from weekahead.operators.joins import join_by_date
from weekahead.operators.picks import get_latest_runs, rank_by_score
from weekahead.schemas import WEEKLY_FORECASTS, build_schema
from weekahead.sources.storage import join_path, exists
from weekahead.sources.tables import read_table

PUBLISHED_TABLE = "published_rankings"
PUBLISHED_SCHEMA = build_schema(
    "trade_date", "symbol", "predicted", "scored_at", "rank_no"
)


def publish_rankings(
    spark: SparkSession, forecasts_path: str, output_dir: str
) -> DataFrame:
    """Publish each Friday's latest scoring run to its own partition, ordered by rank.

    A newer run, or the same run with late-arriving rows, overwrites that week's entire partition.
    All other partitions are left untouched.
    """
    path = join_path(output_dir, PUBLISHED_TABLE)
    runs = get_latest_runs(read_table(spark, forecasts_path, WEEKLY_FORECASTS))
    if exists(spark, path):
        runs = _get_unpublished_runs(runs, read_table(spark, path, PUBLISHED_SCHEMA))
    ranked = (
        rank_by_score(runs)
        .select(PUBLISHED_SCHEMA.names)
        .orderBy("trade_date", "rank_no")
    )
    writer = ranked.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        "trade_date"
    )
    writer.parquet(path, mode="overwrite")
    return read_table(spark, path, PUBLISHED_SCHEMA)


def _get_unpublished_runs(runs: DataFrame, published: DataFrame) -> DataFrame:
    """Return runs that are unpublished, newer than the published run, or have gained late rows."""

    def get_versions(df: DataFrame, alias: str) -> DataFrame:
        version = struct(
            F.max("scored_at").alias("scored_at"), count("*").alias("n_rows")
        )
        return df.groupBy("trade_date").agg(version.alias(alias))

    versions = join_by_date(
        get_versions(runs, "offered"), get_versions(published, "published")
    )
    pending_dates = versions.filter("published IS NULL OR offered > published").select(
        "trade_date"
    )
    return join_by_date(runs, pending_dates, "left_semi")
