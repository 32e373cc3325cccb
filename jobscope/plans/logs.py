"""Log jobs over the table of crawl log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators import logs as ops
from jobscope.sources.tables import read_table


def read_run_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_log_lines(read_table(spark, tables_dir, "log_lines"))


def crawl_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress per crawl log; its aggregates ignore repeated lines, so no deduplication pass."""
    lines = read_table(spark, tables_dir, "log_lines")
    return ops.crawl_progress(ops.parse_log_lines(lines, deduplicate=False))


def crawl_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.crawl_failures(read_run_logs(spark, tables_dir))


READ_RUN_LOGS_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM log_lines WHERE NOT contains(value, 'POST'))
SELECT file_name, line_no,
  CASE WHEN regexp_matches(value, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([A-Za-z]+) *\] (.*)$', 's')
       THEN try_strptime(regexp_extract(value, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ', 1), '%Y-%m-%d %H:%M:%S') END AS ts,
  CASE WHEN regexp_matches(value, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([A-Za-z]+) *\] (.*)$', 's')
       THEN regexp_extract(value, '^\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} ([A-Za-z]+) *\] ', 1) END AS level,
  CASE WHEN regexp_matches(value, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([A-Za-z]+) *\] (.*)$', 's')
       THEN regexp_extract(value, '^\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [A-Za-z]+ *\] (.*)$', 1, 's')
       ELSE value END AS message
FROM lines
"""

CRAWL_FAILURES_SQL = f"""
WITH parsed AS ({READ_RUN_LOGS_SQL})
SELECT file_name,
       count(*) FILTER (WHERE starts_with(message, 'download failed')) AS retries,
       count(*) FILTER (WHERE level = 'WARNING') AS warnings,
       count(*) FILTER (WHERE level = 'ERROR') AS errors,
       count(*) FILTER (WHERE level IS NULL) AS unparsed,
       coalesce(bool_or(message = 'finished'), false) AS finished,
       coalesce(bool_or(message = 'no more results, stopping'), false) AS ended_early
FROM parsed GROUP BY file_name
"""

CRAWL_PROGRESS_SQL = f"""
WITH parsed AS ({READ_RUN_LOGS_SQL}),
prog AS (
  SELECT file_name, line_no,
         CAST(regexp_extract(message, '^page (\\d+): (\\d+) / (\\d+)$', 1) AS INTEGER) AS page,
         CAST(regexp_extract(message, '^page (\\d+): (\\d+) / (\\d+)$', 2) AS INTEGER) AS done,
         CAST(regexp_extract(message, '^page (\\d+): (\\d+) / (\\d+)$', 3) AS INTEGER) AS total
  FROM parsed WHERE regexp_matches(message, '^page (\\d+): (\\d+) / (\\d+)$'))
SELECT p.file_name, l.page, l.done, l.total,
       coalesce(bool_or(p.message = 'finished'), false) AS finished, max(p.ts) AS last_ts
FROM parsed p
LEFT JOIN (SELECT * FROM prog QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no DESC) = 1) l
  USING (file_name)
GROUP BY p.file_name, l.page, l.done, l.total
"""
