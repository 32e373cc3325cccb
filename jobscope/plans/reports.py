"""Report jobs: every snapshot of the raw postings table is cleaned and analysed at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import history, reports
from jobscope.plans.cleaning import clean_postings
from jobscope.plans.sql_common import pct, with_clean
from jobscope.operators import text as text_ops
from jobscope.sources.tables import read_table


def salary_disclosure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.salary_disclosure(clean_postings(spark, tables_dir))


def top_industries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_industries(clean_postings(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_categories(clean_postings(spark, tables_dir))


def top_paying_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_paying_categories(clean_postings(spark, tables_dir))


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_locations(clean_postings(spark, tables_dir))


def experience_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.experience_distribution(clean_postings(spark, tables_dir))


def education_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.education_distribution(clean_postings(spark, tables_dir))


def top_majors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_majors(clean_postings(spark, tables_dir))


def top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_skills(clean_postings(spark, tables_dir))


def pay_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pay_by_city(clean_postings(spark, tables_dir))


def pay_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pay_by_experience(clean_postings(spark, tables_dir))


def pay_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pay_by_education(clean_postings(spark, tables_dir))


def pay_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pay_by_industry(clean_postings(spark, tables_dir))


def pay_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pay_by_skill(clean_postings(spark, tables_dir))


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_companies(clean_postings(spark, tables_dir))


def disclosure_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.disclosure_by_industry(clean_postings(spark, tables_dir))


def skills_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.skills_by_category(clean_postings(spark, tables_dir))


def category_pay_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.category_pay_change(clean_postings(spark, tables_dir))


def job_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.job_persistence(clean_postings(spark, tables_dir))


def keyword_pay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.keyword_pay_trend(clean_postings(spark, tables_dir))


def snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every section of the per-snapshot analysis, top keywords included, in one table and one pass."""
    lexicon = text_ops.read_lexicon(read_table(spark, tables_dir, "lexicon_lines"))
    idf_terms = read_table(spark, tables_dir, "idf_terms")
    inputs = (text_ops.token_pattern(text_ops.lexicon_terms(lexicon, "user")),
              lexicon.filter(F.col("list") == "stop"), idf_terms, text_ops.median_idf(idf_terms))
    return reports.snapshot_report(clean_postings(spark, tables_dir), keyword_inputs=inputs)


def approx_top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.approx_top_skills(clean_postings(spark, tables_dir))


def approx_distinct_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.approx_distinct_jobs(clean_postings(spark, tables_dir))


def posting_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.posting_churn(clean_postings(spark, tables_dir))


def skill_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.skill_trend(clean_postings(spark, tables_dir))


def unparsed_pay_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.unparsed_pay_texts(clean_postings(spark, tables_dir))


# ---- the results stated in SQL (DuckDB) -------------------------------------

def _count_report_sql(value_sql: str, k: int, items_cte: str | None = None) -> str:
    source = items_cte or f"SELECT keyword, search_time, {value_sql} AS value FROM clean"
    return with_clean(f"""
SELECT keyword, search_time, value, n, pct, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY keyword, search_time ORDER BY n DESC, value) AS INT) AS rank
  FROM (
    SELECT keyword, search_time, value, count(*) AS n,
           {pct('count(*)', 'sum(count(*)) OVER (PARTITION BY keyword, search_time)')} AS pct
    FROM ({source}) GROUP BY keyword, search_time, value))
WHERE rank <= {k}
""")


def _items_sql(col: str, skip_blank: bool) -> str:
    where = f"WHERE {col} <> ''" if skip_blank else ""
    return (f"SELECT keyword, search_time, unnest(string_split({col}, ',')) AS value "
            f"FROM clean {where}")


TOP_INDUSTRIES_SQL = _count_report_sql("industry", 10)
TOP_LOCATIONS_SQL = _count_report_sql("substr(location, 1, 3)", 10)
EXPERIENCE_DISTRIBUTION_SQL = _count_report_sql("experience", 10)
EDUCATION_DISTRIBUTION_SQL = _count_report_sql("education", 10)
TOP_CATEGORIES_SQL = _count_report_sql("", 10, _items_sql("categories", False))
TOP_MAJORS_SQL = _count_report_sql("", 10, _items_sql("majors", True))
TOP_SKILLS_SQL = _count_report_sql("", 15, _items_sql("skills", True))


def _pay_sql(value_sql: str, k: int | None, items: str | None = None) -> str:
    source = items or f"SELECT keyword, search_time, salary, {value_sql} AS value FROM clean WHERE salary > 0"
    cut = f"WHERE rank <= {k}" if k else ""
    return with_clean(f"""
SELECT keyword, search_time, value, mean_salary, n, pct, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY keyword, search_time ORDER BY mean_salary DESC, value) AS INT) AS rank,
         {pct('n', 'sum(n) OVER (PARTITION BY keyword, search_time)')} AS pct
  FROM (
    SELECT keyword, search_time, value, CAST(sum(salary) // count(*) AS BIGINT) AS mean_salary, count(*) AS n
    FROM ({source}) GROUP BY keyword, search_time, value HAVING count(*) >= 5))
{cut}
""")


def _pay_items_sql(col: str, skip_blank: bool) -> str:
    blank = f" AND {col} <> ''" if skip_blank else ""
    return (f"SELECT keyword, search_time, salary, unnest(string_split({col}, ',')) AS value "
            f"FROM clean WHERE salary > 0{blank}")


TOP_PAYING_CATEGORIES_SQL = _pay_sql("", 10, _pay_items_sql("categories", False))
PAY_BY_CITY_SQL = _pay_sql("substr(location, 1, 3)", None)
PAY_BY_EXPERIENCE_SQL = _pay_sql("experience", None)
PAY_BY_EDUCATION_SQL = _pay_sql("education", None)
PAY_BY_INDUSTRY_SQL = _pay_sql("industry", None)
PAY_BY_SKILL_SQL = _pay_sql("", None, _pay_items_sql("skills", True))

SALARY_DISCLOSURE_SQL = with_clean(f"""
SELECT keyword, search_time, count(*) AS total,
       count(*) FILTER (WHERE salary = 0) AS negotiable,
       {pct('count(*) FILTER (WHERE salary = 0)', 'count(*)')} AS pct_negotiable,
       count(*) FILTER (WHERE salary > 0) AS disclosed,
       {pct('count(*) FILTER (WHERE salary > 0)', 'count(*)')} AS pct_disclosed
FROM clean GROUP BY keyword, search_time
""")

DISCLOSURE_BY_INDUSTRY_SQL = with_clean(f"""
SELECT keyword, search_time, industry, count(*) AS total,
       count(*) FILTER (WHERE salary = 0) AS negotiable,
       count(*) FILTER (WHERE salary > 0) AS disclosed,
       {pct('count(*) FILTER (WHERE salary > 0)', 'count(*)')} AS pct_disclosed
FROM clean GROUP BY keyword, search_time, industry
""")

TOP_COMPANIES_SQL = with_clean(f"""
SELECT keyword, search_time, value, company_name, n, pct, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY keyword, search_time ORDER BY n DESC, value) AS INT) AS rank,
         {pct('n', 'sum(n) OVER (PARTITION BY keyword, search_time)')} AS pct
  FROM (
    SELECT keyword, search_time, company_url AS value, sum(c) AS n,
           arg_min(company_name, (-c, company_name)) AS company_name
    FROM (SELECT keyword, search_time, company_url, company_name, count(*) AS c
          FROM clean GROUP BY ALL)
    GROUP BY keyword, search_time, company_url))
WHERE rank <= 10
""")

SKILLS_BY_CATEGORY_SQL = with_clean("""
SELECT * FROM (
  SELECT keyword, search_time, category, skill, count(*) AS n,
         CAST(row_number() OVER (PARTITION BY keyword, search_time, category ORDER BY count(*) DESC, skill) AS INT) AS rank
  FROM (SELECT keyword, search_time, unnest(string_split(categories, ',')) AS category, skills
        FROM clean WHERE skills <> '') c,
       LATERAL (SELECT unnest(string_split(c.skills, ',')) AS skill)
  GROUP BY keyword, search_time, category, skill)
WHERE rank <= 5
""")

KEYWORD_PAY_TREND_SQL = with_clean("""
SELECT keyword, search_time, count(*) AS postings,
       count(*) FILTER (WHERE salary > 0) AS disclosed,
       CAST(sum(salary) FILTER (WHERE salary > 0) // count(*) FILTER (WHERE salary > 0) AS BIGINT) AS mean_salary,
       min(salary) FILTER (WHERE salary > 0) AS min_salary,
       max(salary) FILTER (WHERE salary > 0) AS max_salary,
       CAST(row_number() OVER (PARTITION BY keyword ORDER BY search_time) AS INT) AS seq
FROM clean GROUP BY keyword, search_time
""")

JOB_PERSISTENCE_SQL = with_clean("""
SELECT keyword, job_id, count(DISTINCT search_time) AS snapshots,
       min(search_time) AS first_seen, max(search_time) AS last_seen
FROM (SELECT keyword, search_time, nullif(regexp_extract(detail_url, 'job/(.*)\\?', 1), '') AS job_id FROM clean)
WHERE job_id IS NOT NULL GROUP BY keyword, job_id
""")

CATEGORY_PAY_CHANGE_SQL = with_clean("""
SELECT k.keyword, k.search_time, k.value, k.mean_salary, k.n, s.prev_search_time,
       p.mean_salary AS prev_mean, k.mean_salary - p.mean_salary AS change
FROM kept k
JOIN snaps s USING (keyword, search_time)
LEFT JOIN kept p ON p.keyword = k.keyword AND p.search_time = s.prev_search_time AND p.value = k.value
""", extra_ctes="""
snaps AS (SELECT keyword, search_time,
                 lag(search_time) OVER (PARTITION BY keyword ORDER BY search_time) AS prev_search_time
          FROM (SELECT DISTINCT keyword, search_time FROM clean)),
kept AS (
  SELECT keyword, search_time, value, CAST(sum(salary) // count(*) AS BIGINT) AS mean_salary, count(*) AS n
  FROM (SELECT keyword, search_time, salary, unnest(string_split(categories, ',')) AS value
        FROM clean WHERE salary > 0)
  GROUP BY ALL HAVING count(*) >= 5)
""")

POSTING_CHURN_SQL = with_clean("""
SELECT s.keyword, s.search_time, s.prev_search_time,
       (SELECT count(*) FROM jobs j WHERE j.keyword = s.keyword AND j.search_time = s.search_time) AS jobs,
       (SELECT count(*) FROM jobs j WHERE j.keyword = s.keyword AND j.search_time = s.search_time
          AND NOT EXISTS (SELECT 1 FROM jobs p WHERE p.keyword = s.keyword
                          AND p.search_time = s.prev_search_time AND p.job_id = j.job_id)) AS new_jobs,
       (SELECT count(*) FROM jobs j WHERE j.keyword = s.keyword AND j.search_time = s.search_time
          AND EXISTS (SELECT 1 FROM jobs p WHERE p.keyword = s.keyword
                      AND p.search_time = s.prev_search_time AND p.job_id = j.job_id)) AS kept_jobs,
       (SELECT count(*) FROM jobs p WHERE p.keyword = s.keyword AND p.search_time = s.prev_search_time
          AND NOT EXISTS (SELECT 1 FROM jobs j WHERE j.keyword = s.keyword
                          AND j.search_time = s.search_time AND j.job_id = p.job_id)) AS gone_jobs
FROM snaps s
""", extra_ctes="""
jobs AS (SELECT DISTINCT keyword, search_time, job_id FROM (
  SELECT keyword, search_time, nullif(regexp_extract(detail_url, 'job/(.*)\\?', 1), '') AS job_id FROM clean)
  WHERE job_id IS NOT NULL),
snaps AS (SELECT keyword, search_time,
                 lag(search_time) OVER (PARTITION BY keyword ORDER BY search_time) AS prev_search_time
          FROM (SELECT DISTINCT keyword, search_time FROM clean))
""")

UNPARSED_PAY_TEXTS_SQL = with_clean("""
SELECT keyword, search_time, salary_text, count(*) AS n FROM clean WHERE salary IS NULL
GROUP BY keyword, search_time, salary_text
""")

SKILL_TREND_SQL = with_clean(f"""
SELECT s.keyword, s.search_time, s.skill, s.n, s.pct, snaps.prev_search_time, p.pct AS prev_pct,
       round(s.pct - p.pct, 2) AS change
FROM shares s JOIN snaps USING (keyword, search_time)
LEFT JOIN shares p ON p.keyword = s.keyword AND p.search_time = snaps.prev_search_time AND p.skill = s.skill
""", extra_ctes=f"""
shares AS (
  SELECT keyword, search_time, skill, count(*) AS n,
         {pct('count(*)', 'sum(count(*)) OVER (PARTITION BY keyword, search_time)')} AS pct
  FROM (SELECT keyword, search_time, unnest(string_split(skills, ',')) AS skill FROM clean WHERE skills <> '')
  GROUP BY keyword, search_time, skill),
snaps AS (SELECT keyword, search_time,
                 lag(search_time) OVER (PARTITION BY keyword ORDER BY search_time) AS prev_search_time
          FROM (SELECT DISTINCT keyword, search_time FROM clean))
""")
