"""Table readers and writers. Paths ending in ``.csv`` use CSV; all others use Parquet."""

from collections.abc import Iterable, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekahead import schemas
from weekahead.errors import MissingColumnError
from weekahead.sources.csv_files import read_csv, write_csv
from weekahead.sources.storage import join_path, write_folder

FileFormat = Literal["csv", "parquet"]

# Schemas of the tables in a data directory, each stored as "<name>.parquet".
TABLE_SCHEMAS = {
    "index_snapshots": schemas.INDEX_SNAPSHOTS,
    "price_files": schemas.PRICE_FILES,
    "bar_feed": schemas.BAR_FEED,
    "daily_bars": schemas.DAILY_BARS,
    "weekly_features": schemas.WEEKLY_FEATURES,
    "backtest_scores": schemas.BACKTEST_SCORES,
    "weekly_forecasts": schemas.WEEKLY_FORECASTS,
}


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return join_path(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table from a data directory."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the file or directory at ``path``, returning exactly the columns in ``schema``.

    Daily bars may come from external tools, so their CSV columns are matched by name. Other CSV
    tables are intermediate job outputs, whose header must match the schema exactly.
    """
    if _is_csv(path):
        return read_csv(spark, path, schema, by_name=schema == schemas.DAILY_BARS)
    require_columns(spark, path, schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def require_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise if the Parquet table is missing a schema column, which Spark would read as all null.

    Only one file's footer is checked. An empty directory passes validation.
    """
    try:
        actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    if missing := [name for name in schema.names if name.lower() not in actual_columns]:
        raise MissingColumnError(f"{path} lacks the columns {missing}.")


def write_table(df: DataFrame, path: str) -> None:
    """Write the DataFrame to ``path``, overwriting the output of any previous run."""
    if _is_csv(path):
        write_csv(df, path)
    else:
        write_folder(df, path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read index snapshots. A ``date,tickers`` CSV holds a single index, assigned id 0."""
    if not _is_csv(path):
        return read_table(spark, path, schemas.INDEX_SNAPSHOTS)
    snapshots_df = read_csv(
        spark, path, schemas.build_schema("snapshot_date", "tickers")
    )
    return snapshots_df.select(lit(0).cast("bigint").alias("index_id"), "*")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of settings or model parameters. Using Arrow avoids Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
