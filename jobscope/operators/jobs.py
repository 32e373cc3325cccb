"""Analyses of single jobs over all crawls: their history, pay estimates and skills asked for together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions import city_prefix
from jobscope.operators.aggregates import top_k
from jobscope.operators.cleaning import drop_ads
from jobscope.operators.history import with_job_id
from jobscope.schemas import DETAIL_TEXT_FIELDS
from jobscope.session import shared_dir

LISTED_TERMS = ["title", "salary_text", "location", "experience", "education", "categories", "skills"]
PRIOR_JOBS = 4  # a term's pay counts as much as the overall pay once so many jobs disclose it
SHARPNESS = 2  # terms weigh as this power of how closely they fix the pay


def known_jobs(postings: DataFrame) -> DataFrame:
    return with_job_id(postings).filter(F.col("job_id").isNotNull())


def latest_postings(postings: DataFrame, by: list[str]) -> DataFrame:
    """One row per ``by``: the newest, among equals the first by keyword and place in the results."""
    return top_k(postings, [F.desc("search_time"), F.asc("keyword"), F.asc("page"), F.asc("pos")], 1, by).drop("rank")


def job_versions(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Each period in which a job's listed terms stayed the same, over stored and just downloaded postings.

    Ads and postings whose detail was closed or unread are skipped. A job is seen once per crawl time, so the window
    over one job holds at most a short row per crawl.
    """
    columns = ["keyword", "search_time", "page", "pos", "announce_date", "detail_url",
               *dict.fromkeys([*LISTED_TERMS, *DETAIL_TEXT_FIELDS])]
    rows = stored.select(*columns, F.lit(0).alias("_source")).unionByName(
        downloaded.select(*columns, F.lit(1).alias("_source")))
    unread = reduce(Column.__and__, [F.col(name).eqNullSafe("") for name in DETAIL_TEXT_FIELDS])
    terms = F.struct(*(F.coalesce(name, F.lit("")).alias(name) for name in LISTED_TERMS))
    read = known_jobs(drop_ads(rows)).filter(~unread).select(
        "job_id", "search_time", "keyword", "page", "pos", "_source", terms.alias("terms"))
    seen = top_k(read, [F.asc("keyword"), F.asc("page"), F.asc("pos"), F.asc("_source")], 1, ["job_id", "search_time"])
    in_time = Window.partitionBy("job_id").orderBy("search_time")
    changed = F.coalesce(F.col("terms") != F.lag("terms").over(in_time), F.lit(True))
    versions = (seen.repartition("job_id").withColumn("_changed", changed.cast("int"))
                .withColumn("version", F.sum("_changed").over(in_time).cast("int"))
                .groupBy("job_id", "version").agg(
                    F.first("terms").alias("terms"), F.min("search_time").alias("valid_from"),
                    F.max("search_time").alias("last_seen"), F.count(F.lit(1)).alias("observations")))
    following = F.lead("valid_from").over(Window.partitionBy("job_id").orderBy("version"))
    return versions.select("job_id", "version", "terms.*", "valid_from", following.alias("valid_to"), "last_seen",
                           "observations")


def _pay_terms() -> Column:
    """What may tell a job's pay, as an array of (kind, value)."""
    term = lambda kind, value: F.struct(F.lit(kind).alias("kind"), F.coalesce(value, F.lit("")).alias("value"))
    single = F.array(*(term(name, F.col(name)) for name in ("industry", "location", "experience", "education")),
                     term("city", city_prefix(F.col("location"))))
    items = lambda name: F.transform(F.split(F.coalesce(name, F.lit("")), ","), lambda item: term(name, item))
    return F.array_distinct(F.concat(single, items("categories"), items("skills")))


def estimate_pay(clean: DataFrame) -> DataFrame:
    """``est_salary`` of every job with a known or negotiable pay, from the other jobs that share its terms.

    Each term tells a mean of log pay, drawn towards the overall mean where few jobs share it, and weighs the more
    the less pay varies under it. All is made of sums from which the job's own pay is taken out again.
    """
    jobs = latest_postings(known_jobs(clean).filter(F.col("salary").isNotNull()), ["job_id"]).select(
        "job_id", "salary", F.when(F.col("salary") > 0, F.log("salary")).alias("_pay"), _pay_terms().alias("_terms"))
    sums = [F.count("_pay").alias("n"), F.coalesce(F.sum("_pay"), F.lit(0.0)).alias("s"),
            F.coalesce(F.sum(F.col("_pay") ** 2), F.lit(0.0)).alias("q")]

    def others(of: str) -> Column:
        """The sums without the job's own pay."""
        own = F.coalesce("_pay", F.lit(0.0))
        return F.struct((F.coalesce(f"{of}.n", F.lit(0)) - F.col("_pay").isNotNull().cast("int")).alias("n"),
                        (F.coalesce(f"{of}.s", F.lit(0.0)) - own).alias("s"),
                        (F.coalesce(f"{of}.q", F.lit(0.0)) - own ** 2).alias("q"))

    everything = jobs.agg(F.struct(*sums)).scalar()
    marked = jobs.select("job_id", "salary", "_pay", F.explode("_terms").alias("term"))
    per_term = marked.groupBy("term").agg(*sums).select("term", F.struct("n", "s", "q").alias("_term"))
    told = (marked.join(per_term, "term").withColumn("_all", everything)
            .withColumn("_all", others("_all")).withColumn("_term", others("_term")).filter("_all.n > 0")
            .withColumn("_mean", F.col("_all.s") / F.col("_all.n"))
            .withColumn("_spread", F.greatest(F.col("_all.q") / F.col("_all.n") - F.col("_mean") ** 2, F.lit(1e-6))))
    known = F.col("_term.n") + PRIOR_JOBS
    within = F.when(F.col("_term.n") > 0, F.greatest(
        F.col("_term.q") - F.col("_term.s") ** 2 / F.col("_term.n"), F.lit(0.0))).otherwise(F.lit(0.0))
    weight = ((within + PRIOR_JOBS * F.col("_spread")) / known / F.col("_spread")) ** -SHARPNESS
    estimates = (told.withColumn("_weight", weight)
                 .withColumn("_told", (F.col("_term.s") + PRIOR_JOBS * F.col("_mean")) / known)
                 .groupBy("job_id").agg(F.exp(F.sum(F.col("_weight") * F.col("_told")) / F.sum("_weight"))
                                        .alias("est_salary")))
    return jobs.select("job_id", "salary").join(estimates, "job_id", "left")


def skill_bundles(clean: DataFrame, min_jobs: int = 5, min_percent: int = 1) -> DataFrame:
    """Sets of two or more skills that at least ``min_jobs`` and ``min_percent`` of a keyword's jobs ask for together.

    Sets grow by one skill a round. Each row holds a set, the skills that may follow it, and how many jobs are alike
    in both, so no round goes back to the jobs. Sets that too few jobs ask for are not grown further.
    """
    shared_dir(clean.sparkSession)
    enough = (F.col("n_jobs") >= min_jobs) & (100 * F.col("n_jobs") >= min_percent * F.col("_jobs"))
    skills = F.when(F.col("skills") != "", F.array_distinct(F.split("skills", ",", -1))) \
        .otherwise(F.array().cast("array<string>"))
    alike = (latest_postings(known_jobs(clean), ["keyword", "job_id"]).groupBy("keyword", skills.alias("skills"))
             .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    jobs = alike.groupBy("keyword").agg(F.sum("n").alias("_jobs"))
    items = alike.select("*", F.explode("skills").alias("skill"))
    single = (items.groupBy("keyword", "skill").agg(F.sum("n").alias("n_jobs")).join(jobs, "keyword").filter(enough)
              .select("keyword", "skill", "_jobs", (F.col("n_jobs") / F.col("_jobs")).alias("share")))
    grown = (items.join(single, ["keyword", "skill"]).groupBy("keyword", "skills", "n", "_jobs")
             .agg(F.sort_array(F.collect_list(F.struct("skill", "share"))).alias("_next"))
             .select("keyword", "_jobs", "n", F.array().cast("array<string>").alias("skills"),
                     F.lit(1.0).alias("_chance"), "_next"))
    key, found, size = ["keyword", "_jobs", "skills", "_chance"], [], 0
    while size < 2 or not found[-1].isEmpty():
        size += 1
        longer = grown.select("*", F.posexplode("_next").alias("_at", "_skill")).select(
            "keyword", "_jobs", "n", F.array_append("skills", F.col("_skill.skill")).alias("skills"),
            (F.col("_chance") * F.col("_skill.share")).alias("_chance"),
            F.slice("_next", F.col("_at") + 2, F.size("_next")).alias("_next"))
        longer = longer.groupBy(*key, "_next").agg(F.sum("n").alias("n")).checkpoint()
        frequent = longer.groupBy(*key).agg(F.sum("n").alias("n_jobs")).filter(enough)
        if size > 1:
            frequent = frequent.checkpoint()
            found.append(frequent)
        grown = longer.filter(F.size("_next") > 0).join(frequent, ["keyword", "skills"], "left_semi")
    share = F.col("n_jobs") / F.col("_jobs")
    return reduce(DataFrame.union, found).select("keyword", "skills", "n_jobs", share.alias("share"),
                                                 (share / F.col("_chance")).alias("lift"))


def listing_survival(postings: DataFrame) -> DataFrame:
    """Per keyword, the estimated share of its jobs that stay listed for longer than so many days.

    ``postings`` may repeat a job and hold several sources. A job whose last sight is the keyword's last crawl may still
    be open: it counts as listed for its days so far and then leaves the count without having ended (the Kaplan-Meier
    estimate). Only days on which a job ended have a row. Ads and postings without a job id are skipped.
    """
    seen = known_jobs(drop_ads(postings)).groupBy("keyword", "job_id").agg(
        F.min("search_time").alias("first"), F.max("search_time").alias("last"))
    newest = seen.groupBy("keyword").agg(F.max("last").alias("newest"))
    seconds = lambda name: F.unix_micros(F.col(name).cast("timestamp")) / 1_000_000
    per_day = seen.join(newest, "keyword") \
        .withColumn("days", F.floor((seconds("last") - seconds("first")) / 86_400).cast("int")) \
        .groupBy("keyword", "days").agg(F.count(F.lit(1)).alias("jobs"), F.count_if(F.col("last") < F.col("newest")).alias("ended"))
    by_days = Window.partitionBy("keyword").orderBy("days")
    at_risk = F.sum("jobs").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ending = per_day.withColumn("at_risk", at_risk).filter("ended > 0")
    lasting = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ending.select("keyword", "days", "at_risk", "ended", lasting.alias("survival"))


def recover_details(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Details for postings that have none, from the closest crawl that could read the same job.

    That is the latest one up to the posting's own, or else the first one after it; ``source_time`` tells which, and is
    NULL with the details if no crawl read the job. Of a posting both stored and downloaded the stored one counts.
    Both histories of a job are merged in time order on narrow rows; texts join once the crawl is known.
    """
    place = ["keyword", "search_time", "page", "pos"]
    columns = [*place, "detail_url", *DETAIL_TEXT_FIELDS]
    rows = stored.select(*columns, F.lit(0).alias("_source")).unionByName(
        downloaded.select(*columns, F.lit(1).alias("_source")))
    known = known_jobs(top_k(rows, [F.asc("_source")], 1, place))
    empty = reduce(Column.__and__, [F.col(name).eqNullSafe("") for name in DETAIL_TEXT_FIELDS])
    sources = top_k(known.filter(~empty), [F.asc("keyword"), F.asc("page"), F.asc("pos")], 1, ["job_id", "search_time"])

    history = known.filter(empty).select(*place, "job_id", F.lit(None).cast("timestamp_ntz").alias("read_at")).unionByName(
        sources.select("job_id", "search_time", F.col("search_time").alias("read_at")), allowMissingColumns=True)
    in_time = Window.partitionBy("job_id").orderBy("search_time")
    before = F.max("read_at").over(in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min("read_at").over(in_time.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    closest = history.withColumn("source_time", F.coalesce(before, after)).filter("keyword IS NOT NULL").drop("read_at")
    texts = sources.select("job_id", F.col("search_time").alias("source_time"), *DETAIL_TEXT_FIELDS)
    return closest.join(texts, ["job_id", "source_time"], "left") \
        .select(*place, "job_id", "source_time", *DETAIL_TEXT_FIELDS)
