"""Load the service's raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables of the streaming service, one Parquet file or folder each.
TABLES = ("movielog", "movie_fetches", "user_fetches", "ab_trials", "arms",
          "cpu_samples")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_records(df: DataFrame, key: list[str]) -> DataFrame:
    """Collapse rows that repeat a record key (at-least-once delivery).

    Copies of a record are identical, so keeping any one is exact. Callers
    project and filter first so that only narrow rows are shuffled; the
    aggregate also removes copies map-side before the exchange.
    """
    return df.dropDuplicates(key)
