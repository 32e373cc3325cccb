"""The postings store and the snapshot catalog: append-only Parquet folders.

Postings are partitioned by crawl date (``search_date``) and written sorted by
snapshot within files, so reading one snapshot touches one date folder. Every
append first removes snapshots already present (an anti-join on the snapshot
key, restricted to the dates of the batch), so a rerun or a replay after a
failure never adds a snapshot twice and existing files are never rewritten.
The catalog is appended only after the postings it describes are stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.functions import ntz_literal
from jobscope.schemas import CATALOG, CLEAN_POSTING_COLUMNS, POSTINGS

K = ["keyword", "search_time"]
STORED_POSTINGS = T.StructType(POSTINGS.fields + [T.StructField("search_date", T.DateType(), True)])


def _read_or_none(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def read_or_empty(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """The Parquet table at ``path``; no rows where nothing has been written yet."""
    df = _read_or_none(spark, schema, path)
    return df if df is not None else spark.createDataFrame([], schema)


def read_postings(spark: SparkSession, store_path: str) -> DataFrame:
    """All stored postings (20 columns) with the ``search_date`` partition column.

    Rows without a keyword belong to no snapshot and are skipped.
    """
    return read_or_empty(spark, STORED_POSTINGS, store_path).filter(F.col("keyword").isNotNull())


def read_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The catalog's three columns; empty (typed) when nothing has been stored."""
    return read_or_empty(spark, CATALOG, catalog_path)


def crawl_dates(snapshots: DataFrame) -> list:
    """Distinct crawl dates of a batch: bounded by the calendar, used to prune store reads."""
    return sorted(r.d for r in snapshots.select(F.to_date("search_time").alias("d")).distinct().collect()
                  if r.d is not None)


def append_postings(clean: DataFrame, store_path: str, dates: list | None = None) -> None:
    """Append the snapshots of ``clean`` that the store does not hold yet.

    Only the date folders of the batch's crawl dates are read to find the
    snapshots already stored. Callers that know the dates from a cheaper
    source (the fetch or raw table) pass them, so the cleaning plan runs once.
    """
    spark = clean.sparkSession
    batch = clean.select(*CLEAN_POSTING_COLUMNS).withColumn("search_date", F.to_date("search_time"))
    existing = _read_or_none(spark, STORED_POSTINGS, store_path)
    if existing is not None:
        dates = crawl_dates(clean) if dates is None else dates
        stored = existing.filter(F.col("search_date").isin(dates)).select("search_date", *K).distinct()
        batch = batch.join(stored, ["search_date", *K], "left_anti")
    # Range partitioning gives every task a contiguous run of (date, snapshot) keys, so a
    # date folder receives few, large files, and a date holding a large share of the rows
    # is still split across tasks. Sorted rows give tight row-group statistics per snapshot.
    (batch.repartitionByRange("search_date", *K)
          .sortWithinPartitions("search_date", *K, "page", "pos")
          .write.mode("append").partitionBy("search_date").parquet(store_path))


def append_catalog(snapshots: DataFrame, store_path: str, catalog_path: str, dates: list | None = None) -> None:
    """Record (keyword, search_time, n_postings) for snapshots not yet in the catalog.

    Counts come from the postings store itself, so they describe what is
    stored; snapshots whose cleaning left no rows get 0.
    """
    spark = snapshots.sparkSession
    keys = snapshots.select(*K).distinct()
    dates = crawl_dates(keys) if dates is None else dates
    stored = (read_postings(spark, store_path).filter(F.col("search_date").isin(dates))
              .join(keys.withColumn("search_date", F.to_date("search_time")), ["search_date", *K], "left_semi")
              .groupBy(*K).agg(F.count(F.lit(1)).alias("n_postings")))
    rows = keys.join(stored, K, "left").select(
        *K, F.coalesce("n_postings", F.lit(0)).cast("bigint").alias("n_postings"))
    existing = _read_or_none(spark, CATALOG, catalog_path)
    if existing is not None:
        rows = rows.join(existing.select(*K), K, "left_anti")
    rows.write.mode("append").parquet(catalog_path)


def read_snapshot(spark: SparkSession, store_path: str, keyword: str,
                  search_time: dt.datetime) -> DataFrame:
    """Stored postings of one snapshot: exact keyword, search_time equal to the second.

    The date predicate prunes the scan to one partition folder; the keyword and
    time predicates are pushed into the Parquet reader.
    """
    second = search_time.replace(microsecond=0)
    start, end = ntz_literal(second), ntz_literal(second + dt.timedelta(seconds=1))
    df = read_postings(spark, store_path)
    return (df.filter((F.col("search_date") == F.lit(second.date()))
                      & (F.col("keyword") == F.lit(keyword))
                      & (F.col("search_time") >= start) & (F.col("search_time") < end))
              .select(*CLEAN_POSTING_COLUMNS))
