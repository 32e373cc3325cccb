"""Cross-snapshot jobs: sketches stay within their error bounds; brute-force checks."""

import os
from collections import Counter, defaultdict

from jobscope.plans import reports
from jobscope.plans.cleaning import clean_postings
from tests.conftest import data_root


def test_approx_distinct_jobs_within_five_percent(spark):
    tables = os.path.join(data_root(), "sf0.01")
    exact = defaultdict(set)
    import re
    for r in clean_postings(spark, tables).select("keyword", "detail_url").collect():
        m = re.search(r"job/(.*)\?", r.detail_url or "")
        if m and m.group(1):
            exact[r.keyword].add(m.group(1))
    got = {r.keyword: r.est_jobs for r in reports.approx_distinct_jobs(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, jobs in exact.items():
        assert abs(got[k] - len(jobs)) <= 0.05 * len(jobs)


def test_approx_top_skills_membership_and_error(spark):
    tables = os.path.join(data_root(), "odd")
    counts = defaultdict(Counter)
    for r in clean_postings(spark, tables).select("keyword", "skills").collect():
        if r.skills != "":
            counts[r.keyword].update(r.skills.split(","))
    got = {(r.keyword, r.skill): r.est_share for r in reports.approx_top_skills(spark, tables).collect()}
    for k, c in counts.items():
        total = sum(c.values())
        for skill, n in c.items():
            share = n / total
            if share >= 0.02:
                assert abs(got[(k, skill)] - share) <= 0.1 * share
            if share < 0.01:
                assert (k, skill) not in got
