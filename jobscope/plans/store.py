"""Jobs that persist: ingest into the postings store and catalog, and read snapshots back.

Each job writes into a fresh folder under the shared folder named by
``spark.checkpoint.dir`` and returns what it stored, read back with the
declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators.cleaning import clean_postings as clean_op
from jobscope.operators.ingest import assemble_postings
from jobscope.plans.cleaning import clean_postings
from jobscope.schemas import CLEAN_POSTING_COLUMNS, POSTING_COLUMNS
from jobscope.session import new_run_dir
from jobscope.sources import store
from jobscope.sources.tables import read_table

K = ["keyword", "search_time"]
DEFAULT_KEYWORD = "資料分析"  # "data analysis", the keyword shown by default


def store_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = new_run_dir(spark, purpose)
    return f"{root}/postings", f"{root}/catalog"


def ingest_fetches(searches: DataFrame, page_fetches: DataFrame, detail_fetches: DataFrame,
                   store_path: str, catalog_path: str) -> None:
    """Downloaded responses of requested crawls -> cleaned postings store and catalog.

    Only snapshots requested in ``searches`` and not yet in the catalog are
    ingested. The cleaned rows are written once; catalog counts are then read
    from the store. Safe to rerun: a snapshot stored before a failure but not
    yet catalogued is assembled again and then skipped by the store's own check.
    """
    spark = searches.sparkSession
    requested = searches.select(*K).distinct()
    # Snapshots already in the catalog were stored completely (the catalog is written
    # last); their responses are not parsed again on a rerun.
    done = store.read_catalog(spark, catalog_path).select(*K)
    pages = page_fetches.join(requested, K, "left_semi").join(done, K, "left_anti")
    details = detail_fetches.join(requested, K, "left_semi").join(done, K, "left_anti")
    raw = assemble_postings(pages, details).select(*POSTING_COLUMNS)
    snapshots = pages.select(*K).distinct()
    dates = store.crawl_dates(snapshots)
    store.append_postings(clean_op(raw), store_path, dates)
    store.append_catalog(snapshots, store_path, catalog_path, dates)


def ingest_downloads(spark: SparkSession, tables_dir: str, store_path: str, catalog_path: str) -> None:
    """``ingest_fetches`` over the searches and fetch tables of a folder."""
    ingest_fetches(read_table(spark, tables_dir, "searches"), read_table(spark, tables_dir, "page_fetches"),
                   read_table(spark, tables_dir, "detail_fetches"), store_path, catalog_path)


def ingest_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole ingest twice (a rerun must add nothing) and return the stored postings."""
    postings_path, catalog_path = store_paths(spark, "ingest")
    for _ in range(2):
        ingest_downloads(spark, tables_dir, postings_path, catalog_path)
    return store.read_postings(spark, postings_path).select(*CLEAN_POSTING_COLUMNS)


def store_raw_postings(spark: SparkSession, tables_dir: str, postings_path: str, catalog_path: str) -> None:
    """Clean the assembled raw postings and append them, then their catalog rows."""
    raw = read_table(spark, tables_dir, "postings_raw")
    snapshots = raw.select(*K).distinct()
    dates = store.crawl_dates(snapshots)
    store.append_postings(clean_op(raw), postings_path, dates)
    store.append_catalog(snapshots, postings_path, catalog_path, dates)


def write_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings store after two runs on the same input: every cleaned row exactly once."""
    postings_path, catalog_path = store_paths(spark, "postings")
    for _ in range(2):
        store.append_postings(clean_postings(spark, tables_dir), postings_path)
    return store.read_postings(spark, postings_path).select(*CLEAN_POSTING_COLUMNS)


def write_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog after two runs: one row per raw snapshot with its stored posting count."""
    postings_path, catalog_path = store_paths(spark, "catalog")
    for _ in range(2):
        store_raw_postings(spark, tables_dir, postings_path, catalog_path)
    return store.read_catalog(spark, catalog_path)


def default_snapshot(raw: DataFrame, keyword: str = DEFAULT_KEYWORD):
    """The latest search_time of ``keyword`` among raw snapshots (a one-row aggregate)."""
    return raw.filter(F.col("keyword") == keyword).agg(F.max("search_time").alias("t")).first().t


def read_snapshot(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_KEYWORD,
                  search_time=None) -> DataFrame:
    """Store the cleaned postings, then load one snapshot (default: the latest of 資料分析)."""
    postings_path, catalog_path = store_paths(spark, "snapshot")
    store_raw_postings(spark, tables_dir, postings_path, catalog_path)
    if search_time is None:
        search_time = default_snapshot(read_table(spark, tables_dir, "postings_raw"), keyword)
    if search_time is None:
        return spark.createDataFrame([], store.STORED_POSTINGS).select(*CLEAN_POSTING_COLUMNS)
    return store.read_snapshot(spark, postings_path, keyword, search_time)
