"""SQL building blocks shared by the SQL statements of job results (DuckDB dialect)."""

# Monthly pay of a salary_text expression, stated directly from the pay rules.
MONTHLY_SALARY_SQL = r"""
CASE
  WHEN contains(t, '月薪') THEN (
    CASE
      WHEN NOT list_bool_and(list_transform(parts, lambda p: regexp_full_match(p, '[0-9]+'))) THEN NULL
      WHEN len(parts) = 1 THEN TRY_CAST(parts[1] AS BIGINT)
      WHEN len(parts) = 2 THEN (TRY_CAST(parts[1] AS BIGINT) + TRY_CAST(parts[2] AS BIGINT)) // 2
    END)
  WHEN contains(t, '待遇面議') THEN 0
END
"""

SALARY_PREP_SQL = r"""
SELECT *, list_transform(string_split(replace(t, '月薪', ''), '~'),
                         lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')) AS parts
FROM (
  SELECT *, replace(replace(replace(replace(
           translate(salary_text, '０１２３４５６７８９', '0123456789'),
           '至', '~'), ',', ''), '元', ''), '以上', '') AS t
  FROM {source}
)
"""

COUNTIES_REGEX = "台北|新北|宜蘭|基隆|桃園|新竹|苗栗|台中|彰化|南投|雲林|嘉義|台南|高雄|屏東|台東|花蓮|澎湖|金門|連江"

# The cleaned postings of every snapshot, as a CTE named ``clean``.
CLEAN_CTE = rf"""
clean_no_ads AS (
  SELECT * FROM postings_raw WHERE announce_date IS DISTINCT FROM ''
),
clean_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY keyword, search_time, other_conditions
                                 ORDER BY page, pos) AS rn
    FROM clean_no_ads) WHERE rn = 1
),
clean_kept AS (
  SELECT * FROM clean_first
  WHERE NOT coalesce(contains(title, '實習') OR contains(title, '工讀生') OR contains(title, '兼職'), false)
    AND NOT coalesce(contains(salary_text, '時薪'), false)
    AND coalesce(regexp_matches(location, '{COUNTIES_REGEX}'), false)
    AND NOT coalesce(contains(salary_text, '年薪'), false)
),
clean_prep AS ({SALARY_PREP_SQL.format(source='clean_kept')}),
clean AS (
  SELECT keyword, search_time, page, pos, announce_date, title, company_name, company_url,
         industry, description, categories, salary_text, location, experience, education,
         majors, skills, other_conditions, detail_url,
         CAST({MONTHLY_SALARY_SQL} AS BIGINT) AS salary
  FROM clean_prep
)
"""

PCT_SQL = "round_even(CAST({part} AS DOUBLE) / CAST({total} AS DOUBLE) * 10000, 0) / 100"


def pct(part: str, total: str) -> str:
    return PCT_SQL.format(part=part, total=total)


def with_clean(body: str, extra_ctes: str = "") -> str:
    """Prefix a query over ``clean`` with the cleaning CTEs (and optional further CTEs)."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {CLEAN_CTE}{more}\n{body}"
