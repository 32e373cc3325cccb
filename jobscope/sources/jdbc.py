"""Postings and catalog kept in a relational database instead of Parquet folders.

Reads use Spark's JDBC source (projections and filters are pushed into the
database's SQL); appends first drop snapshots the table already holds, as the
file store does, so reruns add nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

K = ["keyword", "search_time"]


class JdbcTable:
    def __init__(self, spark: SparkSession, url: str, table: str, options: dict | None = None):
        self.spark, self.url, self.table = spark, url, table
        self.options = {"preferTimestampNTZ": "true", **(options or {})}

    def read(self) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table)
        for key, value in self.options.items():
            reader = reader.option(key, value)
        return reader.load()

    def exists(self) -> bool:
        try:
            self.read().schema
            return True
        except Exception:
            return False

    def append(self, df: DataFrame, column_types: str | None = None) -> None:
        """Append the snapshots of ``df`` not present yet (anti-join on the snapshot key)."""
        if self.exists():
            df = df.join(self.read().select(*K).distinct(), K, "left_anti")
        writer = df.write.format("jdbc").mode("append").option("url", self.url).option("dbtable", self.table)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        for key, value in self.options.items():
            if key != "preferTimestampNTZ":
                writer = writer.option(key, value)
        writer.save()
