"""Jobs about crawls that need attention and about single vacancies over all crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators import crawls, jobs, reposts, search
from jobscope.plans.cleaning import clean_postings
from jobscope.plans.ingest import assemble_postings, extract_cards
from jobscope.plans.logs import read_run_logs
from jobscope.sources.tables import read_table


def pending_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawls.pending_downloads(*(read_table(spark, tables_dir, name) for name in (
        "searches", "page_fetches", "detail_fetches", "postings_raw")))


def audit_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawls.audit_crawls(read_table(spark, tables_dir, "searches"), read_run_logs(spark, tables_dir),
                               read_table(spark, tables_dir, "postings_raw"), extract_cards(spark, tables_dir))


def job_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.job_versions(read_table(spark, tables_dir, "postings_raw"), assemble_postings(spark, tables_dir))


def group_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reposts.group_reposts(read_table(spark, tables_dir, "postings_raw"))


def estimate_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.estimate_pay(clean_postings(spark, tables_dir))


def skill_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.skill_bundles(clean_postings(spark, tables_dir))


def listing_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["keyword", "search_time", "announce_date", "detail_url"]
    return jobs.listing_survival(read_table(spark, tables_dir, "postings_raw").select(*columns).union(
        extract_cards(spark, tables_dir).select(*columns)))


def recover_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.recover_details(read_table(spark, tables_dir, "postings_raw"), assemble_postings(spark, tables_dir))


def search_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.search_jobs(search.index_jobs(clean_postings(spark, tables_dir)),
                              read_table(spark, tables_dir, "searches"))
