"""Read the input tables of a folder (``<folder>/<name>.parquet``) with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table; column pruning and filters push down to the Parquet reader."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
