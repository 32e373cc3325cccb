"""Reports on eleven made-up postings, against rows worked out by hand.

Keyword ``k`` has two snapshots, ``m`` a single one without any stated pay. There are ties, NULL and
negotiable pay, blank lists, a company with two equally frequent names and means that end in a fraction.
"""

import datetime as dt

import pytest

from jobscope.operators import catalog, history, ingest, reports
from jobscope.schemas import DETAIL_FETCHES, PAGE_FETCHES

T1, T2 = dt.datetime(2024, 3, 5, 9), dt.datetime(2024, 3, 12, 9)
COLUMNS = ("keyword string, search_time timestamp_ntz, job string, company_url string, company_name string, industry string, "
           "categories string, salary long, salary_text string, location string, experience string, education string, "
           "skills string")
POSTINGS = [
    ("k", T1, "j1", "c1", "甲", "軟體", "A,B", 40000, "", "台北市信義區", "1年", "大學", "SQL,R"),
    ("k", T1, "j2", "c1", "甲", "軟體", "A", 40001, "", "台北市大安區", "1年", "大學", "SQL"),
    ("k", T1, "j3", "c1", "乙", "軟體", "A", 40001, "", "台北市內湖區", "1年", "大學", "SQL"),
    ("k", T1, "j4", "c1", "乙", "軟體", "A", 50000, "", "新竹市", "不拘", "大學", "SQL"),
    ("k", T1, "j5", "c2", "丙", "製造", "A", 50001, "", "新竹市", "不拘", "碩士", "SQL,R"),
    ("k", T1, "j6", "c2", "丙", "製造", "B", 0, "待遇面議", "台北市", "不拘", "碩士", ""),
    ("k", T1, "j7", "c3", "丁", "製造", "", None, "日薪2000元", "台北市", "1年", "碩士", "R"),
    ("k", T2, "j2", "c1", "甲", "軟體", "A", 50000, "", "台北市大安區", "1年", "大學", "R"),
    ("k", T2, "j3", "c1", "甲", "軟體", "A", 50000, "", "台北市內湖區", "1年", "大學", "R,SQL"),
    ("k", T2, "j8", "c2", "丙", "製造", "B", 50000, "", "新竹市", "不拘", "碩士", "SQL"),
    ("k", T2, "j9", "c2", "丙", "製造", "B", 50001, "", "新竹市", "不拘", "碩士", ""),
    ("m", T1, "j1", "c1", "甲", "軟體", "A", None, "論件計酬", "台北市", "1年", "大學", ""),
]


@pytest.fixture(scope="module")
def clean(spark):
    return spark.createDataFrame(POSTINGS, COLUMNS) \
        .selectExpr("*", "concat('https://jobs.example.com/job/', job, '?src=list') detail_url").cache()


def check(found, expected):
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("report, expected", [
    (reports.pay_by_city, [
        ("k", T1, "新竹市", 50000, 2, 40.0, 1), ("k", T1, "台北市", 40000, 3, 60.0, 2),
        ("k", T2, "台北市", 50000, 2, 50.0, 1), ("k", T2, "新竹市", 50000, 2, 50.0, 2)]),
    (reports.pay_by_experience, [
        ("k", T1, "不拘", 50000, 2, 40.0, 1), ("k", T1, "1年", 40000, 3, 60.0, 2),
        ("k", T2, "1年", 50000, 2, 50.0, 1), ("k", T2, "不拘", 50000, 2, 50.0, 2)]),
    (reports.pay_by_education, [
        ("k", T1, "大學", 42500, 4, 100.0, 1), ("k", T2, "大學", 50000, 2, 50.0, 1), ("k", T2, "碩士", 50000, 2, 50.0, 2)]),
    (reports.pay_by_industry, [
        ("k", T1, "軟體", 42500, 4, 100.0, 1), ("k", T2, "製造", 50000, 2, 50.0, 1), ("k", T2, "軟體", 50000, 2, 50.0, 2)]),
    (reports.pay_by_skill, [
        ("k", T1, "R", 45000, 2, 28.57, 1), ("k", T1, "SQL", 44000, 5, 71.43, 2),
        ("k", T2, "R", 50000, 2, 50.0, 1), ("k", T2, "SQL", 50000, 2, 50.0, 2)]),
    (history.category_pay_change, [
        ("k", T1, "A", 44000, 5, None, None, None), ("k", T2, "A", 50000, 2, T1, 44000, 6000),
        ("k", T2, "B", 50000, 2, T1, None, None)]),
])
def test_mean_pay_of_values_with_two_postings(clean, report, expected):
    check(report(clean, min_n=2), expected)


@pytest.mark.parametrize("report, expected", [
    (reports.top_companies, [
        ("k", T1, "c1", "乙", 4, 57.14, 1), ("k", T1, "c2", "丙", 2, 28.57, 2), ("k", T1, "c3", "丁", 1, 14.29, 3),
        ("k", T2, "c1", "甲", 2, 50.0, 1), ("k", T2, "c2", "丙", 2, 50.0, 2), ("m", T1, "c1", "甲", 1, 100.0, 1)]),
    (reports.disclosure_by_industry, [
        ("k", T1, "軟體", 4, 0, 4, 100.0), ("k", T1, "製造", 3, 1, 1, 33.33),
        ("k", T2, "軟體", 2, 0, 2, 100.0), ("k", T2, "製造", 2, 0, 2, 100.0), ("m", T1, "軟體", 1, 0, 0, 0.0)]),
    (reports.skills_by_category, [
        ("k", T1, "A", "SQL", 5, 1), ("k", T1, "A", "R", 2, 2), ("k", T1, "B", "R", 1, 1), ("k", T1, "B", "SQL", 1, 2),
        ("k", T1, "", "R", 1, 1), ("k", T2, "A", "R", 2, 1), ("k", T2, "A", "SQL", 1, 2), ("k", T2, "B", "SQL", 1, 1)]),
    (history.job_persistence, [
        *(("k", job, 1, T1, T1) for job in ("j1", "j4", "j5", "j6", "j7")), ("k", "j2", 2, T1, T2), ("k", "j3", 2, T1, T2),
        ("k", "j8", 1, T2, T2), ("k", "j9", 1, T2, T2), ("m", "j1", 1, T1, T1)]),
    (history.keyword_pay_trend, [
        ("k", T1, 7, 5, 44000, 40000, 50001, 1), ("k", T2, 4, 4, 50000, 50000, 50001, 2),
        ("m", T1, 1, 0, None, None, None, 1)]),
    (history.posting_churn, [
        ("k", T1, None, 7, 7, 0, 0), ("k", T2, T1, 4, 2, 2, 5), ("m", T1, None, 1, 1, 0, 0)]),
    (history.unparsed_pay_texts, [("k", T1, "日薪2000元", 1), ("m", T1, "論件計酬", 1)]),
    (history.skill_trend, [
        ("k", T1, "SQL", 5, 62.5, None, None, None), ("k", T1, "R", 3, 37.5, None, None, None),
        ("k", T2, "SQL", 2, 50.0, T1, 62.5, -12.5), ("k", T2, "R", 2, 50.0, T1, 37.5, 12.5)]),
])
def test_counts_and_changes(clean, report, expected):
    check(report(clean), expected)


def test_snapshot_sizes(spark, clean):
    searches = spark.createDataFrame(
        [("r1", "k", T1), ("r2", "k", T2), ("r3", "m", T1), ("r4", "nothing found", T1), ("r5", "", T1)],
        "run_id string, keyword string, search_time timestamp_ntz")
    check(catalog.snapshot_sizes(searches, clean), [
        ("r1", "k", T1, 7), ("r2", "k", T2, 4), ("r3", "m", T1, 1), ("r4", "nothing found", T1, 0)])


def test_fetch_outcomes(spark):
    """Page 1 comes at once and is delivered twice; page 2 needs a second attempt; a job's detail never comes."""
    page = lambda number, attempt, ok: ("k", T1, number, "u", attempt, ok, 200 if ok else 500, T1, "x" if ok else None)
    job = lambda name, attempt, ok: ("k", T1, name, "u", attempt, ok, 200 if ok else 500, T1, "x" if ok else None)
    pages = spark.createDataFrame([page(1, 1, True), page(1, 1, True), page(2, 1, False), page(2, 2, True)], PAGE_FETCHES)
    details = spark.createDataFrame([job("j1", 1, True), job("j2", 1, False), job("j2", 2, False), job("j2", 3, False)],
                                    DETAIL_FETCHES)
    found = ingest.fetch_outcomes(pages, details).first().asDict()
    assert found == {"keyword": "k", "search_time": T1, "pages": 2, "pages_ok": 2, "details": 2, "details_ok": 1,
                     "attempts": 7, "retried": 2}
