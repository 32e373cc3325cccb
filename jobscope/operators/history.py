"""Analyses across the snapshots of a keyword: trends, persistence and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions import job_id_from_url, percent
from jobscope.operators.aggregates import explode_labels
from jobscope.operators.ordering import rank_by_day, with_previous
from jobscope.operators.reports import pay_by

K = ["keyword", "search_time"]


def previous_snapshots(clean: DataFrame) -> DataFrame:
    """(keyword, search_time, prev_search_time) for every snapshot with cleaned postings.

    The previous snapshot is the keyword's latest earlier one; it is found
    without a window per keyword, so a keyword holding most snapshots is
    still spread over many tasks.
    """
    return with_previous(clean.select(*K).distinct(), ["keyword"], "search_time", "prev_search_time")


def keyword_pay_trend(clean: DataFrame) -> DataFrame:
    """Per snapshot: volume, disclosed count and disclosed pay (mean, min, max), with its
    1-based position ``seq`` among the keyword's snapshots in time order."""
    disclosed = F.when(F.col("salary") > 0, F.col("salary"))
    per_snapshot = clean.groupBy(*K).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(disclosed).alias("disclosed"),
        F.sum(disclosed).alias("_sum"),
        F.min(disclosed).alias("min_salary"),
        F.max(disclosed).alias("max_salary"))
    numbered = rank_by_day(per_snapshot, ["keyword"], "search_time")
    return numbered.select(
        *K, "postings", "disclosed",
        F.when(F.col("disclosed") > 0,
               F.call_function("div", F.col("_sum"), F.col("disclosed"))).cast("bigint").alias("mean_salary"),
        "min_salary", "max_salary", F.col("seq").cast("int").alias("seq"))


def category_pay_change(clean: DataFrame, min_n: int = 5) -> DataFrame:
    """Change of each category's mean disclosed pay since the keyword's previous snapshot.

    Categories are kept as in the top-paying-categories report (at least
    ``min_n`` disclosed postings, truncated means) but without a top-k cut. The
    previous snapshot is the latest earlier one of the same keyword that has
    cleaned postings.
    """
    kept = pay_by(clean, "categories", min_n, None, split_list=True).select(*K, "value", "mean_salary", "n")
    snapshots = previous_snapshots(clean)
    prev = kept.select("keyword", F.col("search_time").alias("prev_search_time"), "value",
                       F.col("mean_salary").alias("prev_mean"))
    return (kept.join(snapshots, K, "left")
                .join(prev, ["keyword", "prev_search_time", "value"], "left")
                .select(*K, "value", "mean_salary", "n", "prev_search_time", "prev_mean",
                        (F.col("mean_salary") - F.col("prev_mean")).alias("change")))


def with_job_id(df: DataFrame) -> DataFrame:
    return df.withColumn("job_id", job_id_from_url(F.col("detail_url")))


def job_persistence(clean: DataFrame) -> DataFrame:
    """For each keyword and job id: in how many snapshots it was listed, first and last seen."""
    sightings = (with_job_id(clean).filter(F.col("job_id").isNotNull())
                 .select("keyword", "job_id", "search_time").distinct())
    return sightings.groupBy("keyword", "job_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("search_time").alias("first_seen"),
        F.max("search_time").alias("last_seen"))


def approx_top_skills(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Leading skills of each keyword pooled over all its snapshots, with their share.

    Counting (keyword, skill) pairs is a map-side-combined aggregation whose
    output is bounded by the skill vocabulary, so the shares here are exact;
    skills below ``min_share`` of the keyword's items are left out.
    """
    items = explode_labels(clean.filter(F.col("skills") != "").select("keyword", "skills"),
                           "skills", alias="skill")
    counts = items.groupBy("keyword", "skill").agg(F.count(F.lit(1)).alias("_n"))
    shares = counts.withColumn(
        "est_share", F.col("_n") / F.sum("_n").over(Window.partitionBy("keyword")))
    return shares.filter(F.col("est_share") >= min_share).select("keyword", "skill", "est_share")


def approx_distinct_jobs(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct job ids per keyword across all snapshots.

    Sketches merge map-side, so each keyword's reducer receives one small sketch
    per task regardless of how many postings the keyword holds.
    """
    return (with_job_id(clean).filter(F.col("job_id").isNotNull())
            .groupBy("keyword")
            .agg(F.approx_count_distinct("job_id", rsd).cast("double").alias("est_jobs")))


def posting_churn(clean: DataFrame) -> DataFrame:
    """Per snapshot: job ids listed, new since the keyword's previous snapshot, kept, and gone.

    The previous snapshot is the latest earlier one of the same keyword that
    has cleaned postings; the first snapshot of a keyword counts every job as
    new. Each sighting counts for its own snapshot and, as seen before, for the
    keyword's next one, so one grouping by job tells new, kept and gone apart.
    """
    sightings = (with_job_id(clean).filter(F.col("job_id").isNotNull())
                 .select(*K, "job_id").distinct())
    snapshots = previous_snapshots(clean)
    following = snapshots.select("keyword", F.col("prev_search_time").alias("search_time"),
                                 F.col("search_time").alias("_next"))
    marks = sightings.join(following, K, "left").select("keyword", "job_id", F.inline(F.array(
        F.struct(F.col("search_time"), F.lit(True).alias("_now")),
        F.struct(F.col("_next").alias("search_time"), F.lit(False).alias("_now"))))).filter("search_time IS NOT NULL")
    seen = marks.groupBy(*K, "job_id").agg(F.bool_or("_now").alias("_now"), F.bool_or(~F.col("_now")).alias("_before"))
    counts = seen.groupBy(*K).agg(F.count_if("_now").alias("jobs"),
                                  F.count_if(F.col("_now") & ~F.col("_before")).alias("new_jobs"),
                                  F.count_if(F.col("_now") & F.col("_before")).alias("kept_jobs"),
                                  F.count_if(~F.col("_now")).alias("gone_jobs"))
    return snapshots.join(counts, K, "left").select(
        *K, "prev_search_time", *(F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
                                  for name in ("jobs", "new_jobs", "kept_jobs", "gone_jobs")))


def unparsed_pay_texts(clean: DataFrame) -> DataFrame:
    """Per snapshot and pay text: cleaned postings whose pay gives no monthly figure.

    Monitors pay formats the parser does not know (daily pay, piece rates,
    malformed ranges) as they appear in new crawls.
    """
    return (clean.filter(F.col("salary").isNull())
            .groupBy(*K, "salary_text").agg(F.count(F.lit(1)).alias("n")))


def skill_trend(clean: DataFrame) -> DataFrame:
    """Each skill's share of a snapshot's skill items and its change since the previous snapshot.

    Items as in the skills ranking (blank lists skipped, items untrimmed). The
    previous snapshot is the keyword's latest earlier one with cleaned postings;
    prev_pct is NULL when the skill was not listed there.
    """
    items = explode_labels(clean.filter(F.col("skills") != "").select(*K, "skills"), "skills", alias="skill")
    counts = items.groupBy(*K, "skill").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.withColumn("pct", percent(F.col("n"), F.sum("n").over(Window.partitionBy(*K))))
    snapshots = previous_snapshots(clean)
    earlier = shares.select("keyword", F.col("search_time").alias("prev_search_time"), "skill",
                            F.col("pct").alias("prev_pct"))
    return (shares.join(snapshots, K)
                  .join(earlier, ["keyword", "prev_search_time", "skill"], "left")
                  .select(*K, "skill", "n", "pct", "prev_search_time", "prev_pct",
                          F.round(F.col("pct") - F.col("prev_pct"), 2).alias("change")))
