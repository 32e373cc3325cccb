"""Job search and new lexicon terms against plain Python versions."""

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from jobscope.operators import lexicon, search
from jobscope.plans import jobs as job_plans
from jobscope.plans import text as text_plans
from jobscope.plans.cleaning import clean_postings
from jobscope.sources.tables import read_table
from tests.conftest import data_root
from tests.test_jobs import job_of, newest_rows

HAN = "一-鿿"  # all Han characters that the given tables use


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def plain_terms(text):
    text = "".join(chr(ord(c) - 0xFEE0) if "！" <= c <= "～" else c for c in text)
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall("[a-z0-9+#]+", text) + re.findall(f"(?=([{HAN}]{{2}}))", text)


def plain_search(rows, phrases, top):
    jobs = {job: [t for field in search.SEARCHED for t in plain_terms(row[field] or "")] for job, row in rows.items()}
    mean = sum(map(len, jobs.values())) / max(len(jobs), 1)
    held = {job: Counter(terms) for job, terms in jobs.items()}
    n = Counter(term for terms in held.values() for term in terms)
    found = {}
    for phrase in phrases:
        scores = {}
        for job, terms in held.items():
            scores[job] = sum(math.log(1 + (len(jobs) - n[t] + .5) / (n[t] + .5)) * 2.2 * terms[t]
                              / (terms[t] + .3 + .9 * len(jobs[job]) / mean) for t in set(plain_terms(phrase)) if terms[t])
        best = sorted((-round(score, 6), job) for job, score in scores.items() if score > 0)[:top]
        found |= {(phrase, rank): (job, rows[job].title, pytest.approx(scores[job])) for rank, (_, job) in enumerate(best, 1)}
    return found


def test_search_equals_scoring_every_job(spark, tables):
    rows = newest_rows(clean_postings(spark, tables).collect(), job_of)
    phrases = {r.keyword for r in read_table(spark, tables, "searches").collect()}
    found = job_plans.search_postings(spark, tables).collect()
    assert {(r.keyword, r.rank): (r.job_id, r.title, r.score) for r in found} == plain_search(rows, phrases, 10)


def test_search_reads_wide_and_upper_case_alike(spark):
    index = spark.createDataFrame([("1", "t", ["c++", "資料"]), ("2", "u", ["c#", "資料", "資料"])],
                                  "job_id string, title string, terms array<string>")
    phrases = spark.createDataFrame([("Ｃ＋＋",), ("c++",), ("資料",), ("資 料",), ("",)], "keyword string")
    found = search.search_jobs(index, phrases).collect()
    assert sorted((r.keyword, r.rank, r.job_id) for r in found) == [
        ("c++", 1, "1"), ("資料", 1, "2"), ("資料", 2, "1"), ("Ｃ＋＋", 1, "1")]
    assert search.search_jobs(index.limit(0), phrases).count() == 0


def plain_new_terms(texts, known, min_count, longest=7):
    n, before, after, total = Counter(), defaultdict(Counter), defaultdict(Counter), 0
    for text in texts:
        for run in re.finditer(f"[{HAN}]+", text):
            total += len(run[0])
            for i in range(run.start(), run.end()):
                for j in range(i + 1, min(i + longest, run.end()) + 1):
                    n[text[i:j]] += 1
                    before[text[i:j]][text[i - 1] if i else None] += 1
                    after[text[i:j]][text[j] if j < len(text) else None] += 1
    entropy = lambda counts: -sum(c / sum(counts.values()) * math.log(c / sum(counts.values())) for c in counts.values())
    found = {}
    for term, count in n.items():
        if len(term) < 2 or count < min_count or term in known:
            continue
        cohesion = min(math.log(count * total / (n[term[:k]] * n[term[k:]])) for k in range(1, len(term)))
        freedom = min(entropy(before[term]), entropy(after[term]))
        if cohesion >= 2 and freedom >= .5:
            found[term] = (count, pytest.approx(cohesion), pytest.approx(freedom))
    return found


def test_new_terms_equal_plain_counting(spark, tables):
    texts = {r.other_conditions for r in read_table(spark, tables, "postings_raw").collect()} - {None}
    known = {r.term for r in text_plans.read_lexicon(spark, tables).collect()}
    expected = plain_new_terms(texts, known, 20)
    assert {r.term: tuple(r)[1:] for r in text_plans.new_lexicon_terms(spark, tables).collect()} == expected


def test_new_terms_of_small_texts(spark):
    """Texts made up here: terms at borders, beside other characters and in repeated texts."""
    texts = ["資料庫", "資料 庫", "會資料庫", "用資料，資料", "\n資料庫a", "資料庫", None, "", "abc", "人工智慧" * 30]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    none = spark.createDataFrame([("user", "工智")], "list string, term string")
    found = lexicon.new_terms(rows, none, min_count=2, min_cohesion=0.0, min_freedom=0.0).collect()
    n = {r.term: r.n for r in found}
    assert n["資料"] == 6 and n["資料庫"] == 3 and n["人工"] == 30 and "工智" not in n and "智慧人工智慧人工" not in n
    assert lexicon.new_terms(rows.limit(0), none).count() == 0
