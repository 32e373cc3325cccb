"""Per-snapshot reports over cleaned postings.

Every ranked report returns (keyword, search_time, value, ..., rank). Shares are
computed before any top-k cut, so visible rows need not sum to 100. Ties are
broken by value ascending in code-point order, which makes results stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope import SNAPSHOT_KEY
from jobscope.functions import city_prefix, percent, unicode_trim
from jobscope.operators.aggregates import (explode_labels, frequency, multi_frequency,
                                           ranked_by_count, ranked_by_mean, share_of_total, supported_mean, top_k)

COUNT_COLUMNS = ["value", "n", "pct", "rank"]
MEAN_COLUMNS = ["value", "mean_salary", "n", "pct", "rank"]


def _count_report(freq: DataFrame, k: int | None, by) -> DataFrame:
    return ranked_by_count(freq, k, by).select(*by, *COUNT_COLUMNS)


def salary_disclosure(clean: DataFrame, by=SNAPSHOT_KEY) -> DataFrame:
    """Rows, negotiable (salary 0) and disclosed (salary > 0) counts with shares.

    NULL salaries count in the total only.
    """
    agg = clean.groupBy(*by).agg(F.count(F.lit(1)).alias("total"),
                                 F.count_if(F.col("salary") == 0).alias("negotiable"),
                                 F.count_if(F.col("salary") > 0).alias("disclosed"))
    return agg.select(*by, "total", "negotiable",
                      percent(F.col("negotiable"), F.col("total")).alias("pct_negotiable"),
                      "disclosed", percent(F.col("disclosed"), F.col("total")).alias("pct_disclosed"))


def top_industries(clean: DataFrame, k: int = 10, by=SNAPSHOT_KEY) -> DataFrame:
    """Industries with the most postings."""
    return _count_report(frequency(clean, F.col("industry"), by), k, by)


def top_categories(clean: DataFrame, k: int = 10, by=SNAPSHOT_KEY) -> DataFrame:
    """Most frequent job categories; a blank category list counts as one '' item."""
    return _count_report(multi_frequency(clean, "categories", False, by), k, by)


def top_locations(clean: DataFrame, k: int = 10, by=SNAPSHOT_KEY) -> DataFrame:
    """Postings by city: the first three characters of the location."""
    return _count_report(frequency(clean, city_prefix(F.col("location")), by), k, by)


def experience_distribution(clean: DataFrame, k: int = 10, by=SNAPSHOT_KEY) -> DataFrame:
    """Postings by the whole required-experience label."""
    return _count_report(frequency(clean, F.col("experience"), by), k, by)


def education_distribution(clean: DataFrame, k: int = 10, by=SNAPSHOT_KEY) -> DataFrame:
    """Postings by the whole, unsplit education label."""
    return _count_report(frequency(clean, F.col("education"), by), k, by)


def top_majors(clean: DataFrame, k: int = 10, by=SNAPSHOT_KEY) -> DataFrame:
    """Most requested fields of study; blank lists are skipped."""
    return _count_report(multi_frequency(clean, "majors", True, by), k, by)


def top_skills(clean: DataFrame, k: int = 15, by=SNAPSHOT_KEY) -> DataFrame:
    """Most requested tools and skills; blank lists are skipped; top fifteen."""
    return _count_report(multi_frequency(clean, "skills", True, by), k, by)


def disclosed_salaries(clean: DataFrame, by=SNAPSHOT_KEY, keep: tuple = ("categories",)) -> DataFrame:
    """Postings that state their pay (salary > 0), projected to the group key, ``keep`` and salary."""
    return clean.filter(F.col("salary") > 0).select(*by, *keep, "salary")


def pay_by(clean: DataFrame, value: str, min_n: int = 5, k: int | None = None,
           split_list: bool = False, skip_blank: bool = False, by=SNAPSHOT_KEY) -> DataFrame:
    """Mean disclosed monthly pay per value of ``value`` with at least ``min_n`` rows.

    With ``split_list`` the column is a comma-joined list and every item counts
    the posting in full; ``skip_blank`` drops rows whose whole list is ''.
    ``location`` is grouped by its first three characters (the city).
    """
    rows = disclosed_salaries(clean, by, (value,))
    if split_list:
        if skip_blank:
            rows = rows.filter(F.col(value) != "")
        rows = explode_labels(rows, value, alias="_item")
        expr = F.col("_item")
    elif value == "location":
        expr = city_prefix(F.col("location"))
    else:
        expr = F.col(value)
    stats = supported_mean(rows, expr, "salary", min_n, by)
    return ranked_by_mean(stats, k, by).select(*by, *MEAN_COLUMNS)


def top_paying_categories(clean: DataFrame, k: int = 10, min_n: int = 5,
                          by=SNAPSHOT_KEY) -> DataFrame:
    """Categories by mean disclosed pay, among categories with at least ``min_n`` postings."""
    return pay_by(clean, "categories", min_n, k, split_list=True, by=by)


def pay_by_city(clean: DataFrame, min_n: int = 5, by=SNAPSHOT_KEY) -> DataFrame:
    return pay_by(clean, "location", min_n, by=by)


def pay_by_experience(clean: DataFrame, min_n: int = 5, by=SNAPSHOT_KEY) -> DataFrame:
    return pay_by(clean, "experience", min_n, by=by)


def pay_by_education(clean: DataFrame, min_n: int = 5, by=SNAPSHOT_KEY) -> DataFrame:
    return pay_by(clean, "education", min_n, by=by)


def pay_by_industry(clean: DataFrame, min_n: int = 5, by=SNAPSHOT_KEY) -> DataFrame:
    return pay_by(clean, "industry", min_n, by=by)


def pay_by_skill(clean: DataFrame, min_n: int = 5, by=SNAPSHOT_KEY) -> DataFrame:
    """Each posting counts once per item of its skills list (blank lists skipped)."""
    return pay_by(clean, "skills", min_n, split_list=True, skip_blank=True, by=by)


def top_companies(clean: DataFrame, k: int = 10, by=SNAPSHOT_KEY) -> DataFrame:
    """Companies (by company link) with the most postings, with their most used name.

    Counting runs per (company, name) first, so the reducer for a company that
    holds a large share of all rows receives only pre-aggregated counts.
    """
    per_name = clean.groupBy(*by, "company_url", "company_name").agg(F.count(F.lit(1)).alias("_c"))
    per_company = per_name.groupBy(*by, F.col("company_url").alias("value")).agg(
        F.sum("_c").alias("n"),
        F.min(F.struct((-F.col("_c")).alias("neg"), F.col("company_name").alias("name"))).alias("_top"))
    ranked = top_k(share_of_total(per_company, "n", by), [F.col("n").desc(), F.col("value").asc()], k, by)
    return ranked.select(*by, "value", F.col("_top.name").alias("company_name"), "n", "pct", "rank")


def disclosure_by_industry(clean: DataFrame, by=SNAPSHOT_KEY) -> DataFrame:
    """Per group and industry: total, negotiable, disclosed and the disclosed share."""
    agg = clean.groupBy(*by, "industry").agg(F.count(F.lit(1)).alias("total"),
                                             F.count_if(F.col("salary") == 0).alias("negotiable"),
                                             F.count_if(F.col("salary") > 0).alias("disclosed"))
    return agg.withColumn("pct_disclosed", percent(F.col("disclosed"), F.col("total")))


def skills_by_category(clean: DataFrame, k: int = 5, by=SNAPSHOT_KEY) -> DataFrame:
    """For each category, the ``k`` skills most often listed on the same postings.

    Each posting pairs every item of its categories with every item of its
    skills; the pairs are bounded by the two short lists of one row.
    """
    rows = clean.filter(F.col("skills") != "").select(*by, "categories", "skills")
    pairs = (explode_labels(explode_labels(rows, "categories", alias="category"), "skills", alias="skill")
             .groupBy(*by, "category", "skill").agg(F.count(F.lit(1)).alias("n")))
    ranked = top_k(pairs, [F.col("n").desc(), F.col("skill").asc()], k, (*by, "category"))
    return ranked.select(*by, "category", "skill", "n", "rank")


REPORT_COLUMNS = ["section", "value", "n", "pct", "rank", "mean_salary", "score"]
_ITEM = "struct<section:string,value:string,hit:boolean>"


def _one(section: str, value: Column, hit: Column | None = None) -> Column:
    return F.array(F.struct(F.lit(section).alias("section"), value.cast("string").alias("value"),
                            (F.lit(True) if hit is None else F.coalesce(hit, F.lit(False))).alias("hit")))


def _many(section: str, col: str, skip_blank: bool) -> Column:
    items = F.split(F.col(col), ",", -1)
    if skip_blank:
        items = F.when(F.col(col) != "", items)
    items = F.transform(items, lambda v: F.struct(F.lit(section).alias("section"), v.alias("value"),
                                                  F.lit(True).alias("hit")))
    return F.coalesce(items, F.array().cast(f"array<{_ITEM}>"))


def report_items(clean: DataFrame, by=SNAPSHOT_KEY, token_pattern: str | None = None) -> DataFrame:
    """(by..., section, value, salary): every item each posting contributes to the count reports.

    One posting yields its industry, city, experience and education labels,
    each category, major and skill, each category again when its pay is
    disclosed, and the three pay-disclosure classes; ``hit`` marks whether the
    posting falls in a class, so that empty classes still count 0. With a
    ``token_pattern``, every token of the other-conditions text is an item of
    the top_keywords section as well.
    """
    salary = F.col("salary")
    none = F.array().cast(f"array<{_ITEM}>")
    items = F.concat(
        _one("top_industries", F.col("industry")),
        _many("top_categories", "categories", False),
        _one("top_locations", city_prefix(F.col("location"))),
        _one("experience_distribution", F.col("experience")),
        _one("education_distribution", F.col("education")),
        _many("top_majors", "majors", True),
        _many("top_skills", "skills", True),
        F.when(salary > 0, _many("top_paying_categories", "categories", False)).otherwise(none),
        _one("salary_disclosure", F.lit("total")),
        _one("salary_disclosure", F.lit("negotiable"), salary == 0),
        _one("salary_disclosure", F.lit("disclosed"), salary > 0))
    if token_pattern is not None:
        tokens = F.regexp_extract_all(F.coalesce(F.col("other_conditions"), F.lit("")), F.lit(token_pattern), 0)
        items = F.concat(items, F.transform(tokens, lambda t: F.struct(
            F.lit("top_keywords").alias("section"), t.alias("value"), F.lit(True).alias("hit"))))
    return (clean.select(*by, "salary", F.explode(items).alias("_item"))
                 .select(*by, "_item.section", "_item.value", "_item.hit", "salary"))


def report_sections(clean: DataFrame, by=SNAPSHOT_KEY, k: int = 10, k_skills: int = 15,
                    min_n: int = 5, keyword_inputs: tuple | None = None, k_keywords: int = 100) -> DataFrame:
    """The pay-disclosure summary and the rankings from a single aggregation.

    All sections are counted in one shuffle keyed by (snapshot, section,
    value) with map-side partial counts, then shared, ranked and cut in one
    window keyed by (snapshot, section). Each section equals its own report.
    ``keyword_inputs`` = (token pattern, stop-word table, IDF table, default
    IDF) adds the top_keywords section: tokens join the same pass, stop words
    and one-character tokens are dropped by a broadcast-sized anti-join, and
    the aggregated term counts are scored as pooled TF x IDF.
    """
    pattern, stops, idf_terms, default_idf = keyword_inputs if keyword_inputs else (None, None, None, None)
    items = report_items(clean, by, pattern)
    keywords = F.col("section") == "top_keywords"
    if pattern is not None:
        items = items.filter(~keywords | (F.length(unicode_trim(F.col("value"))) >= 2))
        stop_terms = stops.select(F.lower("term").alias("_stop")).distinct()
        items = items.join(stop_terms, keywords & (F.lower(F.col("value")) == F.col("_stop")), "left_anti")
    counts = items.groupBy(*by, "section", "value").agg(
        F.count_if("hit").alias("n"), F.sum("salary").alias("_sum"))
    paying = F.col("section") == "top_paying_categories"
    disclosure = F.col("section") == "salary_disclosure"
    counts = counts.filter(~paying | (F.col("n") >= min_n)).withColumn(
        "mean_salary", F.when(paying, F.call_function("div", F.col("_sum"), F.col("n"))).cast("bigint"))
    group = Window.partitionBy(*by, "section")
    if pattern is not None:
        idf = idf_terms.select(F.col("term").alias("_term"), F.col("idf").alias("_idf"))
        counts = counts.join(idf, keywords & (F.col("value") == F.col("_term")), "left")
        weight = F.coalesce(F.col("_idf"), F.lit(default_idf).cast("double"))
        counts = counts.withColumn("score", F.when(keywords, (F.col("n") / F.sum("n").over(group)) * weight))
    else:
        counts = counts.withColumn("score", F.lit(None).cast("double"))
    total = F.when(disclosure, F.max(F.when(F.col("value") == "total", F.col("n"))).over(group)) \
             .otherwise(F.sum("n").over(group))
    measure = (F.when(paying, F.col("mean_salary").cast("double")).when(keywords, F.col("score"))
                .otherwise(F.col("n").cast("double")))
    rank = F.row_number().over(group.orderBy(measure.desc(), F.col("value").asc()))
    ranked = counts.select(
        *by, "section", "value",
        F.when(keywords, F.lit(None).cast("bigint")).otherwise(F.col("n")).alias("n"), "mean_salary",
        F.when((disclosure & (F.col("value") == "total")) | keywords, F.lit(None).cast("double"))
         .otherwise(percent(F.col("n"), total)).alias("pct"),
        F.when(disclosure, F.lit(None).cast("int")).otherwise(rank).alias("rank"), "score")
    cut = (F.when(F.col("section") == "top_skills", F.lit(k_skills))
            .when(keywords, F.lit(k_keywords)).otherwise(F.lit(k)))
    return (ranked.filter(disclosure | (F.col("rank") <= cut))
                  .select(*by, "section", "value", "n", "pct", F.col("rank").cast("int").alias("rank"),
                          "mean_salary", F.col("score").cast("double").alias("score")))


def snapshot_report(clean: DataFrame, keywords: DataFrame | None = None, by=SNAPSHOT_KEY,
                    keyword_inputs: tuple | None = None) -> DataFrame:
    """The whole per-snapshot analysis as one long table tagged by ``section``.

    Sections: salary_disclosure (rows total, negotiable, disclosed), the eight
    rankings, and top_keywords (value = term, with score and rank) -- either
    computed in the same pass from ``keyword_inputs`` (see ``report_sections``)
    or taken from a ready ``keywords`` table. Columns a section lacks are NULL.
    """
    sections = report_sections(clean, by, keyword_inputs=keyword_inputs)
    if keywords is None:
        return sections
    terms = keywords.select(*by, F.lit("top_keywords").alias("section"), F.col("term").alias("value"),
                            F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("double").alias("pct"),
                            F.col("rank").cast("int").alias("rank"), F.lit(None).cast("bigint").alias("mean_salary"),
                            F.col("score").cast("double").alias("score"))
    return sections.unionByName(terms)
