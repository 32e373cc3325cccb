"""Keeping crawls whole: downloads still to be made, and crawls that lost cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions import detail_request_url, search_url
from jobscope.operators.ingest import (END_OF_RESULTS, MAX_ATTEMPTS, crawl_pages, extract_cards, pick_page_responses,
                                       union_batches)
from jobscope.operators.logs import FINISHED

K = ["keyword", "search_time"]
CARD_PROGRESS = r"^page 0*(\d+): 0*(\d+) / \d+$"


def _attempts(fetches: DataFrame, request: str, max_attempts: int) -> DataFrame:
    """Attempts made so far per request, and whether it needs no more: it succeeded or used them all."""
    settled = F.col("ok") & (F.col("attempt") <= max_attempts) | (F.col("attempt") >= max_attempts)
    return fetches.groupBy(*K, request).agg(F.max("attempt").alias("_made"), F.bool_or(settled).alias("_settled"))


def pending_downloads(searches: DataFrame, page_fetches: DataFrame, detail_fetches: DataFrame, postings: DataFrame,
                      max_attempts: int = MAX_ATTEMPTS, end_marker: str = END_OF_RESULTS) -> DataFrame:
    """Requests that crawls without ``postings`` still need, for a downloader that resumes them.

    Pages after the end of a crawl's results are not asked for, nor are details of cards not yet seen.
    """
    crawls = (searches.filter((F.col("keyword") != "") & F.col("max_page").isNotNull())
              .groupBy(*K).agg(F.max("max_page").alias("max_page"))
              .join(postings.select(*K), K, "left_anti"))
    fetched = page_fetches.join(crawls, K, "left_semi")
    pages = _attempts(fetched, "page", max_attempts)
    last = (pick_page_responses(fetched, max_attempts)
            .filter(F.col("body").isNull() | F.col("body").contains(end_marker))
            .join(pages.filter("_settled"), [*K, "page"], "left_semi")
            .groupBy(*K).agg(F.min("page").alias("_last")))
    wanted_pages = (crawls.filter("max_page >= 1").join(last, K, "left")
                    .select(*K, F.explode(F.sequence(F.lit(1), F.least("max_page", "_last"))).alias("page"))
                    .join(pages, [*K, "page"], "left")
                    .select(*K, F.lit("page").alias("kind"), "page", F.lit(None).cast("string").alias("job_id"),
                            "_made", "_settled", search_url(F.col("keyword"), F.col("page")).alias("url")))
    cards = extract_cards(crawl_pages(fetched, max_attempts, end_marker))
    details = _attempts(detail_fetches, "job_id", max_attempts)
    wanted_details = (cards.filter(F.col("job_id").isNotNull()).select(*K, "job_id").distinct()
                      .join(details, [*K, "job_id"], "left")
                      .select(*K, F.lit("detail").alias("kind"), F.lit(None).cast("int").alias("page"), "job_id",
                              "_made", "_settled", detail_request_url(F.col("job_id")).alias("url")))
    return (union_batches(wanted_pages, wanted_details).filter(~F.coalesce("_settled", F.lit(False)))
            .select(*K, "kind", "page", "job_id", (F.coalesce("_made", F.lit(0)) + 1).alias("next_attempt"), "url"))


def audit_crawls(searches: DataFrame, log_rows: DataFrame, postings: DataFrame, cards: DataFrame) -> DataFrame:
    """Per crawl: job cards its log reports, cards that arrived (as postings or on downloaded pages), and the gap.

    ``reported``, ``missing`` and ``finished`` are NULL for crawls without a log.
    """
    card = F.when(F.col("message").rlike(CARD_PROGRESS),
                  F.struct(*(F.regexp_extract("message", CARD_PROGRESS, i) for i in (1, 2))))
    logs = log_rows.groupBy(F.col("file_name").alias("run_id")).agg(
        F.count_distinct(card).alias("reported"), F.bool_or(F.col("message") == FINISHED).alias("finished"))
    arrived = union_batches(postings.select(*K, "page", "pos").distinct(), cards.select(*K, "page", "pos")) \
        .groupBy(*K).agg(F.count(F.lit(1)).alias("_n"))
    received = F.coalesce("_n", F.lit(0)).cast("bigint")
    lost = F.col("reported") - F.col("received")
    return (searches.select("run_id", *K).join(arrived, K, "left").join(logs, "run_id", "left")
            .withColumn("received", received)
            .select("run_id", *K, "reported", "received", F.when(lost < 0, 0).otherwise(lost).alias("missing"),
                    "finished"))
