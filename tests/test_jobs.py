"""Jobs over all crawls, against hand-worked rows and plain Python versions."""

import datetime as dt
import itertools
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobscope.operators import crawls, jobs, reposts
from jobscope.plans.cleaning import clean_postings
from jobscope.schemas import DETAIL_FETCHES, PAGE_FETCHES, POSTINGS, POSTINGS_RAW, SEARCHES
from jobscope.sources.tables import read_table
from tests.conftest import data_root
from tests.fixtures import T0, posting_row

LATER = [T0 + dt.timedelta(days=i) for i in range(4)]


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def job_of(row):
    found = re.search(r"job/(.*)\?", row.detail_url or "")
    return found and found.group(1) or None


def newest_rows(rows, key):
    """The newest row of each key, among equals the first by keyword, page and position."""
    best = {}
    for row in sorted(rows, key=lambda r: (r.keyword, r.page, r.pos)):
        if job_of(row) and (key(row) not in best or row.search_time > best[key(row)].search_time):
            best[key(row)] = row
    return best


def test_pending_downloads_resume_where_the_downloader_stopped(spark):
    """Made-up crawls: one interrupted, one past its last page, one not begun, one stored already."""
    half, ended, new, stored = "half", "ended", "new", "stored"
    searches = spark.createDataFrame(
        [(k, k, T0, n, T0) for k, n in [(half, 3), (half, 2), (ended, 4), (new, 1), (stored, 2), ("", 2), ("no", None)]],
        SEARCHES)
    fetch = lambda keyword, page, attempt, ok, body: (keyword, T0, page, "", attempt, ok, 200, T0, body)
    pages = spark.createDataFrame([
        fetch(half, 1, 1, True, "<html></html>"), fetch(half, 2, 1, False, None), fetch(half, 2, 2, False, None),
        fetch(half, 2, 2, False, None), fetch(ended, 1, 5, False, None)], PAGE_FETCHES)
    postings = spark.createDataFrame([posting_row(stored, T0, 1, 0)], POSTINGS_RAW)
    found = crawls.pending_downloads(searches, pages, spark.createDataFrame([], DETAIL_FETCHES), postings).collect()
    assert sorted((r.keyword, r.kind, r.page, r.job_id, r.next_attempt) for r in found) == [
        (half, "page", 2, None, 3), (half, "page", 3, None, 1), (new, "page", 1, None, 1)]
    assert all(r.url.endswith(f"&page={r.page}") for r in found)


def test_audit_compares_logged_with_arrived_cards(spark):
    """Made-up logs and cards."""
    searches = spark.createDataFrame([(k, k, T0, 1, T0) for k in ("lost", "silent", "unlogged")], SEARCHES)
    logs = spark.createDataFrame([
        ("lost", "page 1: 1 / 3"), ("lost", "page 1: 01 / 3"), ("lost", "page 1: 2 / 3"), ("lost", "page 2: 1 / 1"),
        ("lost", "finished"), ("silent", "started")], "file_name string, message string")
    card = lambda keyword, pos: (keyword, T0, 1, pos)
    schema = "keyword string, search_time timestamp_ntz, page int, pos int"
    postings = spark.createDataFrame([card("lost", 0), card("lost", 0), card("silent", 0)], schema)
    cards = spark.createDataFrame([card("lost", 1)], schema)
    found = crawls.audit_crawls(searches, logs, postings, cards).drop("keyword", "search_time").collect()
    assert sorted(map(tuple, found)) == [
        ("lost", 3, 2, 1, True), ("silent", 0, 1, 0, False), ("unlogged", None, 0, None, None)]


def test_terms_that_change_and_change_back_give_three_versions(spark):
    """Made-up postings of one job; the last crawl shows it for two keywords."""
    pay = ["月薪1元", "月薪2元", "月薪1元", "月薪1元"]
    rows = [posting_row("b", t, 1, 0, salary_text=p, job_id="j") for t, p in zip(LATER, pay)]
    other = posting_row("c", LATER[3], 1, 0, salary_text="月薪9元", job_id="j")
    stored, downloaded = (spark.createDataFrame(r, POSTINGS_RAW) for r in (rows[:3] + rows[:1], [rows[3], other]))
    found = jobs.job_versions(stored, downloaded).orderBy("version")
    assert [tuple(r) for r in found.select("version", "salary_text", "valid_from", "valid_to", "last_seen",
                                           "observations").collect()] == [
        (1, "月薪1元", LATER[0], LATER[1], LATER[0], 1), (2, "月薪2元", LATER[1], LATER[2], LATER[1], 1),
        (3, "月薪1元", LATER[2], None, LATER[3], 2)]


def test_skill_bundles_equal_counting_every_subset(spark, tables):
    newest = newest_rows(clean_postings(spark, tables).collect(), lambda r: (r.keyword, job_of(r)))
    asked = defaultdict(list)
    for (keyword, _), row in newest.items():
        asked[keyword].append(frozenset(row.skills.split(",") if row.skills else ()))
    expected = {}
    for keyword, baskets in asked.items():
        counts = defaultdict(int)
        for basket in baskets:
            for size in range(1, len(basket) + 1):
                for bundle in itertools.combinations(sorted(basket), size):
                    counts[bundle] += 1
        for bundle, n in counts.items():
            if len(bundle) > 1 and n >= 3 and 50 * n >= len(baskets):
                chance = 1.0
                for skill in bundle:
                    chance *= counts[skill,] / len(baskets)
                expected[keyword, bundle] = (n, pytest.approx(n / len(baskets)),
                                             pytest.approx(n / len(baskets) / chance))
    found = jobs.skill_bundles(clean_postings(spark, tables), min_jobs=3, min_percent=2).collect()
    assert {(r.keyword, tuple(r.skills)): (r.n_jobs, r.share, r.lift) for r in found} == expected
    assert len(found) == len(expected)


def pairs_of(text):
    text = re.sub(r"\s", "", text)
    return {text[i:i + 2] for i in range(len(text) - 1)}


def test_reposts_equal_comparing_every_pair(spark):
    """Made-up texts: chains of small edits, short and blank ones, and one posting delivered twice."""
    rng = random.Random(1)
    texts = ["", " ", "x", "x　", "ab", "a b"]
    for _ in range(12):
        text = [chr(rng.randrange(0x4E00, 0x4F00)) for _ in range(rng.randrange(10, 80))]
        for _ in range(12):
            texts.append("".join(text))
            text[rng.randrange(len(text))] = chr(rng.randrange(0x4E00, 0x4F00))
    texts = sorted(set(texts))
    rows = [posting_row("k", T0, 1, i, other_conditions=t) for i, t in enumerate(texts)]
    found = reposts.group_reposts(spark.createDataFrame(rows + rows[:1], POSTINGS_RAW)).collect()
    group = {t: t for t in texts}
    linked = [(a, b) for a, b in itertools.combinations(texts, 2)
              if len(pairs_of(a) & pairs_of(b)) >= 0.8 * len(pairs_of(a) | pairs_of(b)) > 0]
    for _ in texts:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    assert {r.other_conditions: r.group_text for r in found} == group
    assert {r.n_postings for r in found} == {1} and len(found) == len(texts)


def test_texts_that_only_share_phrases_seldom_meet(spark):
    """Made-up texts of phrases drawn from a small stock: few of them are similar, however many there are."""
    rng = random.Random(3)
    phrases = ["".join(chr(rng.randrange(0x4E00, 0x5200)) for _ in range(10)) for _ in range(30)]
    texts = ["；".join(rng.sample(phrases, 6)) for _ in range(1500)]
    paired = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select(
        "id", F.transform(reposts.character_pairs(F.col("text")), lambda pair: F.xxhash64(pair)).alias("pairs"))
    buckets = paired.mapInArrow(reposts._bands, "id long, bands array<long>").select(F.explode("bands").alias("bucket"))
    met = sum(r["count"] * (r["count"] - 1) // 2 for r in buckets.groupBy("bucket").count().collect())
    assert met < 15 * len(texts)


def pay_rows(n, pay):
    """Made-up postings whose terms are random; ``pay`` gives the pay for an experience label."""
    rng = random.Random(2)
    for i in range(n):
        level = rng.randrange(4)
        yield (*posting_row("k", T0, 1, i, experience=f"{level}年", industry=f"i{rng.randrange(9)}",
                            categories=f"c{rng.randrange(30)}", skills=f"s{rng.randrange(99)},s{rng.randrange(9)}"),
               pay(level, rng))


def errors(spark, rows):
    found = [r for r in jobs.estimate_pay(spark.createDataFrame(list(rows), POSTINGS)).collect() if r.salary > 0]
    mean = sum(r.salary for r in found) / len(found)
    return sum(abs(r.salary - r.est_salary) for r in found), sum(abs(r.salary - mean) for r in found)


def test_pay_estimates_find_the_term_that_sets_the_pay(spark):
    estimated, guessed = errors(spark, pay_rows(1000, lambda level, _: 30_000 + 15_000 * level))
    assert estimated < guessed / 2


def test_pay_estimates_of_few_random_pays_are_near_the_mean(spark):
    estimated, guessed = errors(spark, pay_rows(20, lambda _, rng: rng.randrange(30_000, 90_000)))
    assert estimated < 1.1 * guessed


def test_own_pay_never_enters_an_estimate(spark):
    rows = list(pay_rows(30, lambda level, _: 30_000 + level))
    changed = [(*rows[0][:-1], 900_000), *rows[1:]]
    first = [jobs.estimate_pay(spark.createDataFrame(r, POSTINGS)).filter("job_id = 'j1-0'").first().est_salary
             for r in (rows, changed)]
    assert first[0] == pytest.approx(first[1])
    alone = jobs.estimate_pay(spark.createDataFrame([rows[0], (*rows[1][:-1], 0)], POSTINGS)).collect()
    assert {r.job_id: r.est_salary for r in alone} == {"j1-0": None, "j1-1": pytest.approx(rows[0][-1])}


def test_listing_survival_by_hand(spark):
    """Made-up jobs over four days: one gone after a day, two after two, one still open."""
    times = {"a": [0, 1], "b": [0, 2], "c": [0, 2], "d": [0, 3]}
    rows = [posting_row("python", LATER[i], 1, 0, job_id=job) for job, days in times.items() for i in days]
    found = jobs.listing_survival(spark.createDataFrame(rows * 2, POSTINGS_RAW)).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == [(1, 4, 1, 0.75), (2, 3, 2, pytest.approx(0.25))]
