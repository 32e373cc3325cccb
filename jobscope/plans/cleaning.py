"""Cleaning jobs over the raw postings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions import detail_request_url, job_id_from_url, monthly_salary as salary_expr
from jobscope.operators import cleaning as ops
from jobscope.operators.catalog import snapshot_sizes as sizes_op
from jobscope.plans.sql_common import SALARY_PREP_SQL, MONTHLY_SALARY_SQL, with_clean
from jobscope.session import new_run_dir
from jobscope.sources.tables import read_table


def raw_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postings_raw")


def clean_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned postings of every snapshot, with monthly ``salary``."""
    return ops.clean_postings(raw_postings(spark, tables_dir))


def drop_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.drop_ads(raw_postings(spark, tables_dir))


def drop_part_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.drop_part_time(raw_postings(spark, tables_dir))


def drop_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.drop_hourly(raw_postings(spark, tables_dir))


def keep_domestic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.keep_domestic(raw_postings(spark, tables_dir))


def drop_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.drop_annual(raw_postings(spark, tables_dir))


def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First card per exact other-conditions text in each snapshot, ads included."""
    return ops.dedup_first(raw_postings(spark, tables_dir))


def monthly_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly pay of every distinct pay text."""
    texts = raw_postings(spark, tables_dir).select("salary_text").distinct()
    return texts.select("salary_text", salary_expr(F.col("salary_text")).alias("salary"))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cleaning_funnel(raw_postings(spark, tables_dir))


def snapshot_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned posting count of every requested crawl, zero for crawls without rows."""
    return sizes_op(read_table(spark, tables_dir, "searches"), clean_postings(spark, tables_dir))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_groups(raw_postings(spark, tables_dir))


def quarantine_raw_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table: raw rows set aside by validation, with the first failing check.

    Good rows are written beside it, to ``postings`` in the same new folder.
    """
    good, bad = ops.quarantine_raw_postings(raw_postings(spark, tables_dir))
    folder = new_run_dir(spark, "validated")
    good.write.parquet(f"{folder}/postings")
    bad.write.parquet(f"{folder}/quarantine")
    return spark.read.schema(bad.schema).parquet(f"{folder}/quarantine")


def detail_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job id and detail-request address of every distinct listing link."""
    urls = raw_postings(spark, tables_dir).select("detail_url").distinct()
    job_id = job_id_from_url(F.col("detail_url"))
    return urls.select("detail_url", job_id.alias("job_id"),
                       detail_request_url(job_id).alias("request_url"))


POSTING_COLS = ("keyword, search_time, page, pos, announce_date, title, company_name, company_url, "
                "industry, description, categories, salary_text, location, experience, education, "
                "majors, skills, other_conditions, detail_url")

CLEAN_POSTINGS_SQL = with_clean("SELECT * FROM clean")

DROP_ADS_SQL = f"SELECT {POSTING_COLS} FROM postings_raw WHERE announce_date IS DISTINCT FROM ''"

DROP_PART_TIME_SQL = f"""
SELECT {POSTING_COLS} FROM postings_raw
WHERE NOT coalesce(contains(title, '實習') OR contains(title, '工讀生') OR contains(title, '兼職'), false)
"""

DROP_HOURLY_SQL = f"SELECT {POSTING_COLS} FROM postings_raw WHERE NOT coalesce(contains(salary_text, '時薪'), false)"

DROP_ANNUAL_SQL = f"SELECT {POSTING_COLS} FROM postings_raw WHERE NOT coalesce(contains(salary_text, '年薪'), false)"

KEEP_DOMESTIC_SQL = f"""
SELECT {POSTING_COLS} FROM postings_raw
WHERE coalesce(regexp_matches(location,
  '台北|新北|宜蘭|基隆|桃園|新竹|苗栗|台中|彰化|南投|雲林|嘉義|台南|高雄|屏東|台東|花蓮|澎湖|金門|連江'), false)
"""

DEDUP_FIRST_SQL = f"""
SELECT {POSTING_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword, search_time, other_conditions ORDER BY page, pos) AS rn
  FROM postings_raw) WHERE rn = 1
"""

MONTHLY_SALARY_QUERY_SQL = f"""
SELECT salary_text, CAST({MONTHLY_SALARY_SQL} AS BIGINT) AS salary
FROM ({SALARY_PREP_SQL.format(source='(SELECT DISTINCT salary_text FROM postings_raw)')})
"""

CLEANING_FUNNEL_SQL = f"""
WITH cards AS (SELECT DISTINCT * FROM postings_raw),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY keyword, search_time, other_conditions ORDER BY page, pos) AS rn
    FROM cards WHERE announce_date IS DISTINCT FROM '') WHERE rn = 1),
flags AS (
  SELECT keyword, search_time,
         NOT coalesce(contains(title, '實習') OR contains(title, '工讀生') OR contains(title, '兼職'), false)
           AND NOT coalesce(contains(salary_text, '時薪'), false) AS ft,
         coalesce(regexp_matches(location,
           '台北|新北|宜蘭|基隆|桃園|新竹|苗栗|台中|彰化|南投|雲林|嘉義|台南|高雄|屏東|台東|花蓮|澎湖|金門|連江'), false) AS dom,
         NOT coalesce(contains(salary_text, '年薪'), false) AS ann
  FROM firsts),
before AS (
  SELECT keyword, search_time, count(*) AS raw,
         count(*) FILTER (WHERE announce_date IS DISTINCT FROM '') AS no_ads
  FROM cards GROUP BY ALL),
after AS (
  SELECT keyword, search_time, count(*) AS deduplicated,
         count(*) FILTER (WHERE ft) AS full_time,
         count(*) FILTER (WHERE ft AND dom) AS domestic,
         count(*) FILTER (WHERE ft AND dom AND ann) AS final
  FROM flags GROUP BY ALL)
SELECT b.keyword, b.search_time, b.raw, b.no_ads,
       CAST(coalesce(a.deduplicated, 0) AS BIGINT) AS deduplicated,
       CAST(coalesce(a.full_time, 0) AS BIGINT) AS full_time,
       CAST(coalesce(a.domestic, 0) AS BIGINT) AS domestic,
       CAST(coalesce(a.final, 0) AS BIGINT) AS final
FROM before b LEFT JOIN after a USING (keyword, search_time)
"""

SNAPSHOT_SIZES_SQL = with_clean("""
SELECT s.run_id, s.keyword, s.search_time, CAST(count(c.keyword) AS BIGINT) AS n_postings
FROM searches s LEFT JOIN clean c ON c.keyword = s.keyword AND c.search_time = s.search_time
WHERE s.keyword <> ''
GROUP BY s.run_id, s.keyword, s.search_time
""")

DUPLICATE_GROUPS_SQL = """
WITH cards AS (SELECT DISTINCT * FROM postings_raw WHERE announce_date IS DISTINCT FROM '')
SELECT keyword, search_time, other_conditions, count(*) AS n_rows,
       count(DISTINCT company_url) AS n_companies,
       arg_min(page, page * 1000000 + pos) AS kept_page,
       arg_min(pos, page * 1000000 + pos) AS kept_pos
FROM cards GROUP BY keyword, search_time, other_conditions HAVING count(*) >= 2
"""

QUARANTINE_RAW_POSTINGS_SQL = f"""
SELECT {POSTING_COLS},
  CASE WHEN salary_text IS NULL THEN 'salary_text'
       WHEN location IS NULL THEN 'location'
       WHEN nullif(regexp_extract(detail_url, 'job/(.*)\\?', 1), '') IS NULL THEN 'job_id' END AS reason
FROM (SELECT DISTINCT * FROM postings_raw)
WHERE salary_text IS NULL OR location IS NULL
   OR nullif(regexp_extract(detail_url, 'job/(.*)\\?', 1), '') IS NULL
"""

DETAIL_REQUEST_SQL = """
SELECT detail_url, job_id,
       CASE WHEN job_id IS NOT NULL THEN 'https://www.jobboard.example/api/job-detail/' || job_id END AS request_url
FROM (SELECT DISTINCT detail_url, nullif(regexp_extract(detail_url, 'job/(.*)\\?', 1), '') AS job_id
      FROM postings_raw)
"""
