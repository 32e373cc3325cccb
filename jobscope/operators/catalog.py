"""Snapshot catalog: sizes, labels, newest-first listing and the default choice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope import SNAPSHOT_KEY
from jobscope.functions import snapshot_label
from jobscope.operators.ordering import rank_by_day

K = list(SNAPSHOT_KEY)


def snapshot_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """(keyword, search_time, n_postings) for every snapshot of ``raw``, zero included."""
    snapshots = raw.select(*K).distinct()
    counts = clean.groupBy(*K).agg(F.count(F.lit(1)).alias("n_postings"))
    return (snapshots.join(counts, K, "left")
                     .select(*K, F.coalesce("n_postings", F.lit(0)).cast("bigint").alias("n_postings")))


def snapshot_sizes(searches: DataFrame, clean: DataFrame) -> DataFrame:
    """Cleaned posting count of every requested crawl with a non-empty keyword, zero included."""
    counts = clean.groupBy(*K).agg(F.count(F.lit(1)).alias("n_postings"))
    return (searches.filter(F.col("keyword") != "")
                    .select("run_id", *K)
                    .join(counts, K, "left")
                    .select("run_id", *K,
                            F.coalesce("n_postings", F.lit(0)).cast("bigint").alias("n_postings")))


def with_label(catalog: DataFrame) -> DataFrame:
    """Add the display label ``keyword - time - N筆職缺``."""
    return catalog.withColumn("label", snapshot_label(F.col("keyword"), F.col("search_time"),
                                                      F.col("n_postings")))


def list_snapshots(catalog: DataFrame) -> DataFrame:
    """Catalog newest first (search_time descending, then keyword ascending) with labels and rank."""
    labelled = with_label(catalog.select(*K, "n_postings"))
    ranked = rank_by_day(labelled, [], "search_time", ["keyword"], alias="rank", newest_first=True)
    return ranked.select(*K, "n_postings", "label", F.col("rank").cast("int").alias("rank"))


def latest_snapshot(catalog: DataFrame) -> DataFrame:
    """The single newest snapshot across keywords; ties go to the smallest keyword.

    ``orderBy().limit(1)`` plans as a distributed top-1 (each task keeps its own
    best row), not a full sort.
    """
    newest = catalog.orderBy(F.col("search_time").desc(), F.col("keyword").asc()).limit(1)
    return with_label(newest.select(*K, "n_postings"))
