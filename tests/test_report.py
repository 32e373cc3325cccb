"""The one-pass snapshot report equals each report run on its own."""

import os

import pytest
from pyspark.sql import functions as F

from jobscope.operators import reports
from jobscope.plans.cleaning import clean_postings
from tests.conftest import data_root

RANKED = {
    "top_industries": reports.top_industries,
    "top_categories": reports.top_categories,
    "top_locations": reports.top_locations,
    "experience_distribution": reports.experience_distribution,
    "education_distribution": reports.education_distribution,
    "top_majors": reports.top_majors,
    "top_skills": reports.top_skills,
}


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sections_equal_individual_reports(spark, folder):
    clean = clean_postings(spark, os.path.join(data_root(), folder))
    report = reports.snapshot_report(clean)
    cols = ["keyword", "search_time", "value", "n", "pct", "rank"]
    for section, op in RANKED.items():
        part = report.filter(F.col("section") == section)
        assert _rows(part, cols) == _rows(op(clean), cols), section
    paying = report.filter(F.col("section") == "top_paying_categories")
    cols_pay = cols + ["mean_salary"]
    assert _rows(paying, cols_pay) == _rows(reports.top_paying_categories(clean), cols_pay)
    disclosure = {(r.keyword, r.search_time, r.value): (r.n, r.pct)
                  for r in report.filter(F.col("section") == "salary_disclosure").collect()}
    for r in reports.salary_disclosure(clean).collect():
        key = (r.keyword, r.search_time)
        assert disclosure[key + ("total",)] == (r.total, None)
        assert disclosure[key + ("negotiable",)] == (r.negotiable, r.pct_negotiable)
        assert disclosure[key + ("disclosed",)] == (r.disclosed, r.pct_disclosed)


def test_disclosure_rows_present_when_empty(spark):
    from tests.fixtures import golden_df
    from jobscope.operators.cleaning import clean_postings as clean_op
    clean = clean_op(golden_df(spark)).filter(F.col("salary") > 0)
    rows = {r.value: (r.n, r.pct) for r in reports.snapshot_report(clean)
            .filter(F.col("section") == "salary_disclosure").collect()}
    assert rows == {"total": (5, None), "negotiable": (0, 0.0), "disclosed": (5, 100.0)}


def test_whole_input_as_one_group(spark):
    # All snapshots pooled: by=() ranks industries over the whole input.
    clean = clean_postings(spark, os.path.join(data_root(), "sf0.01"))
    pooled = reports.top_industries(clean, k=5, by=())
    counts = sorted(((r.industry, r["count"]) for r in clean.groupBy("industry").count().collect()),
                    key=lambda x: (-x[1], x[0]))
    total = sum(n for _, n in counts)
    got = [(r.value, r.n, r.rank) for r in pooled.orderBy("rank").collect()]
    assert got == [(v, n, i + 1) for i, (v, n) in enumerate(counts[:5])]
    assert pooled.orderBy("rank").first().pct == round(counts[0][1] / total * 100, 2)
    everything = reports.top_industries(clean, k=None, by=())
    assert sorted(r["rank"] for r in everything.collect()) == list(range(1, len(counts) + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyword_section_equals_top_keywords(spark, folder):
    from jobscope.plans import reports as report_jobs
    from jobscope.plans import text as text_jobs
    tables = os.path.join(data_root(), folder)
    report = report_jobs.snapshot_report(spark, tables).filter(F.col("section") == "top_keywords")
    got = sorted((r.keyword, r.search_time, r.value, round(r.score, 12), r.rank, r.n, r.pct) for r in report.collect())
    expected = sorted((r.keyword, r.search_time, r.term, round(r.score, 12), r.rank, None, None)
                      for r in text_jobs.top_keywords(spark, tables).collect())
    assert got == expected
