"""Catalog jobs: snapshot listings, default choice, run ids and display labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions import parse_snapshot_label as decode_label, snapshot_label, snapshot_time as run_time
from jobscope.operators import catalog as ops
from jobscope.plans.cleaning import clean_postings
from jobscope.plans.sql_common import with_clean
from jobscope.sources.tables import read_table


def snapshot_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(keyword, search_time, n_postings) of every raw snapshot, zero included."""
    return ops.snapshot_counts(read_table(spark, tables_dir, "postings_raw"), clean_postings(spark, tables_dir))


def list_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.list_snapshots(snapshot_catalog(spark, tables_dir))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_snapshot(snapshot_catalog(spark, tables_dir))


def snapshot_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    searches = read_table(spark, tables_dir, "searches")
    return searches.select("run_id", run_time(F.col("run_id")).alias("run_time"))


def parse_snapshot_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each crawl's label (count = its page limit, 0 when empty) and decode it again."""
    searches = read_table(spark, tables_dir, "searches").filter(F.col("keyword") != "")
    labelled = searches.select("run_id", snapshot_label(
        F.col("keyword"), F.col("search_time"), F.coalesce(F.col("max_page"), F.lit(0))).alias("label"))
    decoded = labelled.withColumn("_p", decode_label(F.col("label")))
    return decoded.select("run_id", "label", F.col("_p.keyword").alias("keyword"),
                          F.col("_p.search_time").alias("search_time"), F.col("_p.n").alias("n"))


_CATALOG_SQL = """
catalog AS (
  SELECT r.keyword, r.search_time, CAST(count(c.keyword) AS BIGINT) AS n_postings
  FROM (SELECT DISTINCT keyword, search_time FROM postings_raw) r
  LEFT JOIN clean c USING (keyword, search_time)
  GROUP BY r.keyword, r.search_time)
"""

_LABEL_SQL = "keyword || ' - ' || strftime(search_time, '%Y-%m-%d %H:%M:%S') || ' - ' || n_postings || '筆職缺'"


def _catalog_query(body: str) -> str:
    return with_clean(body, extra_ctes=_CATALOG_SQL)


LIST_SNAPSHOTS_SQL = _catalog_query(f"""
SELECT keyword, search_time, n_postings, {_LABEL_SQL} AS label,
       CAST(row_number() OVER (ORDER BY search_time DESC, keyword) AS INTEGER) AS rank
FROM catalog
""")

LATEST_SNAPSHOT_SQL = _catalog_query(f"""
SELECT keyword, search_time, n_postings, {_LABEL_SQL} AS label
FROM catalog ORDER BY search_time DESC, keyword LIMIT 1
""")

SNAPSHOT_TIME_SQL = r"""
SELECT run_id,
       CASE WHEN regexp_matches(regexp_extract(run_id, '_([^_]*)\.txt$', 1), '^[0-9]+$')
            THEN make_timestamp(CAST(regexp_extract(run_id, '_([^_]*)\.txt$', 1) AS BIGINT) * 1000000) END AS run_time
FROM searches
"""
