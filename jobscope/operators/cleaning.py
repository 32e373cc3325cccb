"""The cleaning rules that turn raw crawl rows into a snapshot's postings.

Order matters: ads are dropped first, then postings are deduplicated by their
other-conditions text, and only then are part-time, hourly, foreign and
annual-pay postings removed. A posting dropped by a later rule may therefore
still have shadowed a twin that would have passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope import SNAPSHOT_KEY
from jobscope.functions import job_id_from_url, monthly_salary
from jobscope.schemas import POSTING_COLUMNS

# Title words marking intern, student-worker and part-time postings.
PART_TIME_TERMS = ["實習", "工讀生", "兼職"]
HOURLY = "時薪"   # hourly pay
ANNUAL = "年薪"   # annual pay
# County names (written with 台) that mark a domestic location.
DOMESTIC_COUNTIES = ["台北", "新北", "宜蘭", "基隆", "桃園", "新竹", "苗栗", "台中", "彰化", "南投",
                     "雲林", "嘉義", "台南", "高雄", "屏東", "台東", "花蓮", "澎湖", "金門", "連江"]


def _contains_any(col: Column, terms: list[str]) -> Column:
    """True when ``col`` contains any term; NULL text contains nothing."""
    cond = F.lit(False)
    for term in terms:
        cond = cond | col.contains(term)
    return F.coalesce(cond, F.lit(False))


def is_ad() -> Column:
    """An advertised card has an empty announce date."""
    return F.col("announce_date").eqNullSafe("")


def passes_part_time(terms: list[str] = PART_TIME_TERMS) -> Column:
    return ~_contains_any(F.col("title"), terms)


def passes_hourly() -> Column:
    return ~_contains_any(F.col("salary_text"), [HOURLY])


def passes_domestic(counties: list[str] = DOMESTIC_COUNTIES) -> Column:
    return _contains_any(F.col("location"), counties)


def passes_annual() -> Column:
    return ~_contains_any(F.col("salary_text"), [ANNUAL])


def drop_ads(df: DataFrame) -> DataFrame:
    """Drop cards whose announce date is the empty string."""
    return df.filter(~is_ad())


def drop_part_time(df: DataFrame, terms: list[str] = PART_TIME_TERMS) -> DataFrame:
    """Drop titles containing any of ``terms`` (no trimming; NULL titles stay)."""
    return df.filter(passes_part_time(terms))


def drop_hourly(df: DataFrame) -> DataFrame:
    """Drop pay text containing 時薪; NULL pay text stays."""
    return df.filter(passes_hourly())


def keep_domestic(df: DataFrame, counties: list[str] = DOMESTIC_COUNTIES) -> DataFrame:
    """Keep locations containing a county name anywhere; 臺 spellings and NULL fail."""
    return df.filter(passes_domestic(counties))


def drop_annual(df: DataFrame) -> DataFrame:
    """Drop pay text containing 年薪 (annual pay is not converted); NULL stays."""
    return df.filter(passes_annual())


def dedup_first(df: DataFrame, on: str = "other_conditions", order=("page", "pos"),
                by=SNAPSHOT_KEY) -> DataFrame:
    """Keep the first row, in ``order``, for each exact ``on`` value within a group.

    NULL is one value and so is ''. Exact repeated rows share their order key, so
    they collapse to one. ``row_number() == 1`` lets Spark insert a partial
    window-group limit before the shuffle, so a hot text (one agency reusing a
    boilerplate, or the blank text) is cut to one row per map task before it
    reaches the single task that ranks it.
    """
    w = Window.partitionBy(*by, on).orderBy(*order)
    return (df.withColumn("_first", F.row_number().over(w))
              .filter(F.col("_first") == 1).drop("_first"))


def clean_postings(df: DataFrame, by=SNAPSHOT_KEY) -> DataFrame:
    """The full cleaning pipeline plus ``salary`` (monthly pay), per snapshot.

    Steps: drop ads -> deduplicate on other_conditions -> drop part-time titles ->
    drop hourly pay -> keep domestic locations -> drop annual pay. Each snapshot
    is cleaned independently, so many snapshots are cleaned in one pass. Rows are
    partitioned by snapshot (a few result pages each) first, so that deduplication
    and the reports built on the result share that one shuffle.
    """
    cards = drop_ads(df)
    out = dedup_first(cards.repartition(*by) if by else cards, by=by)
    out = out.filter(passes_part_time() & passes_hourly() & passes_domestic() & passes_annual())
    return out.withColumn("salary", monthly_salary(F.col("salary_text")))


def cleaning_funnel(df: DataFrame, by=SNAPSHOT_KEY) -> DataFrame:
    """Rows per group after each cleaning step; exact repeated rows count once.

    Columns: raw, no_ads, deduplicated, full_time (after the part-time and hourly
    rules), domestic and final.
    """
    cards = df.dropDuplicates([*by, "page", "pos"])
    before = cards.groupBy(*by).agg(F.count(F.lit(1)).alias("raw"),
                                    F.count_if(~is_ad()).alias("no_ads"))
    kept = dedup_first(drop_ads(df), by=by)
    full_time = passes_part_time() & passes_hourly()
    domestic = full_time & passes_domestic()
    after = kept.groupBy(*by).agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(full_time).alias("full_time"),
        F.count_if(domestic).alias("domestic"),
        F.count_if(domestic & passes_annual()).alias("final"))
    counts = ["deduplicated", "full_time", "domestic", "final"]
    return (before.join(after, list(by), "left")
                  .select(*by, "raw", "no_ads",
                          *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


def duplicate_groups(df: DataFrame, on: str = "other_conditions", by=SNAPSHOT_KEY) -> DataFrame:
    """Groups of non-ad cards that share one ``on`` text: the rows deduplication merges.

    Partial aggregation runs before the shuffle, so a text shared by a third of
    all rows still reaches its reducer as one partial row per map task.
    """
    cards = drop_ads(df).dropDuplicates([*by, "page", "pos"])
    return (cards.groupBy(*by, on)
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_distinct("company_url").alias("n_companies"),
                      F.min(F.struct("page", "pos")).alias("_kept"))
                 .filter(F.col("n_rows") >= 2)
                 .select(*by, on, "n_rows", "n_companies",
                         F.col("_kept.page").alias("kept_page"), F.col("_kept.pos").alias("kept_pos")))


def quarantine_reason() -> Column:
    """First failing validation check of a raw posting, or NULL when the row is good."""
    return (F.when(F.col("salary_text").isNull(), F.lit("salary_text"))
             .when(F.col("location").isNull(), F.lit("location"))
             .when(job_id_from_url(F.col("detail_url")).isNull(), F.lit("job_id")))


def quarantine_raw_postings(df: DataFrame, by=SNAPSHOT_KEY) -> tuple[DataFrame, DataFrame]:
    """Split raw postings into (good, bad); bad rows carry ``reason``.

    Bad rows are ones the cleaning rules cannot judge: no pay text, no location, or
    no job id in the link. Copies of a card come out once.
    """
    judged = df.withColumn("reason", quarantine_reason())
    good, bad = (judged.filter(kept).dropDuplicates([*by, "page", "pos"])
                 for kept in (F.col("reason").isNull(), F.col("reason").isNotNull()))
    return good.drop("reason"), bad


def posting_columns(df: DataFrame) -> DataFrame:
    """Project the 19 stored posting columns in their canonical order."""
    return df.select(*POSTING_COLUMNS)
