"""Tokenizer, stop words, IDF and keywords against brute-force Python versions."""

import math
import os
import unicodedata

from jobscope.operators import text
from jobscope.plans import text as text_jobs
from jobscope.plans.cleaning import clean_postings
from jobscope.schemas import IDF_TERMS, LEXICON_LINES
from jobscope.sources.tables import read_table
from tests.conftest import data_root


def is_han(ch: str) -> bool:
    return unicodedata.name(ch, "").startswith("CJK UNIFIED IDEOGRAPH") or \
        unicodedata.name(ch, "").startswith("CJK COMPATIBILITY IDEOGRAPH")


def brute_tokens(s: str, terms: list[str]) -> list[str]:
    """Left-to-right scan: longest term, else ASCII alnum run, else Han pairs; runs stop at terms."""
    def term_at(i):
        best = None
        for t in terms:
            if s.startswith(t, i) and (best is None or len(t) > len(best)):
                best = t
        return best

    out, i = [], 0
    while i < len(s):
        t = term_at(i)
        if t:
            out.append(t)
            i += len(t)
            continue
        ch = s[i]
        if ch.isascii() and ch.isalnum():
            j = i + 1
            while j < len(s) and s[j].isascii() and s[j].isalnum() and not term_at(j):
                j += 1
            out.append(s[i:j])
            i = j
        elif is_han(ch):
            j = i + 1
            while j < len(s) and is_han(s[j]) and not term_at(j):
                j += 1
            run = s[i:j]
            out.extend(run[k:k + 2] for k in range(0, len(run), 2))
            i = j
        else:
            i += 1
    return out


def test_tokenizer_matches_brute_force_on_real_texts(spark):
    tables = os.path.join(data_root(), "sf0.01")
    lexicon = text_jobs.read_lexicon(spark, tables)
    terms = text.lexicon_terms(lexicon, "user")
    docs = clean_postings(spark, tables)
    tokens = text.tokenize(docs, terms)
    got = {}
    for r in tokens.collect():
        got.setdefault((r.keyword, r.search_time, r.page, r.pos), []).append((r.idx, r.token))
    for r in docs.select("keyword", "search_time", "page", "pos", "other_conditions").collect():
        expected = brute_tokens(r.other_conditions or "", terms)
        actual = [tok for _, tok in sorted(got.get((r.keyword, r.search_time, r.page, r.pos), []))]
        assert actual == expected, r.other_conditions


def test_tokenizer_edge_cases(spark):
    terms = ["雲端", "雲端服務", "Power BI", "A/B測試", "Git"]
    texts = ["雲端服務與雲端", "會用Power BI和GitHub", "A/B測試設計", "ＳＱＬ與sql2", "xGit", "一二三"]
    df = spark.createDataFrame([("k", None, 1, i, t) for i, t in enumerate(texts)],
                               "keyword string, search_time timestamp_ntz, page int, pos int, other_conditions string")
    out = {}
    for r in text.tokenize(df, terms).collect():
        out.setdefault(r.pos, []).append((r.idx, r.token))
    for i, t in enumerate(texts):
        assert [tok for _, tok in sorted(out.get(i, []))] == brute_tokens(t, terms)


def _lexicon(spark):
    # A made-up lexicon: a byte-order mark, blanks, a trailing space and a repeated term.
    lines = [("user", 1, "﻿機器學習"), ("user", 2, "深度學習"), ("user", 3, "資料分析"),
             ("user", 4, "雲端"), ("user", 5, "雲端服務"), ("user", 6, "關聯式資料庫"), ("user", 7, "軟體開發"),
             ("user", 8, "雲端"), ("stop", 1, ""), ("stop", 2, "以及"), ("stop", 3, "或者"),
             ("stop", 4, "與"), ("stop", 5, "的 "), ("stop", 6, "the"), ("stop", 7, "  ")]
    return text.read_lexicon(spark.createDataFrame(lines, LEXICON_LINES))


def test_read_lexicon_cleans_lines(spark):
    lex = {(r.list, r.term) for r in _lexicon(spark).collect()}
    assert ("user", "機器學習") in lex and ("stop", "的") in lex
    assert not any(t == "" for _, t in lex)
    assert len([1 for lst, t in lex if lst == "user" and t == "雲端"]) == 1


def test_keywords_example(spark):
    lexicon = _lexicon(spark)
    docs = spark.createDataFrame([("k", None, 1, 0, "機器學習以及Python"), ("k", None, 1, 1, "機器學習 R SQL")],
                                 "keyword string, search_time timestamp_ntz, page int, pos int, other_conditions string")
    kept = text.remove_stop_words(text.tokenize(docs, text.lexicon_terms(lexicon)), lexicon)
    assert sorted(r.token for r in kept.collect()) == ["Python", "SQL", "機器學習", "機器學習"]
    idf = spark.createDataFrame([("機器學習", 2.0), ("Python", 6.0), ("雲端", 3.0)], IDF_TERMS)
    scores = {r.term: r.score for r in text.top_keywords(kept, idf).collect()}
    assert scores == {"Python": 1.5, "機器學習": 1.0, "SQL": 0.75}


def test_median_idf_is_element_at_half(spark):
    tables = os.path.join(data_root(), "sf0.01")
    idf = read_table(spark, tables, "idf_terms")
    values = sorted(r.idf for r in idf.collect())
    assert text.median_idf(idf) == values[len(values) // 2]
    for values in ([5, 1, 4, 2], [3], [2, 1], [9, 1, 5], [1, 1, 2, 2, 3], [7, 7, 7, 1]):
        small = spark.createDataFrame([(f"t{i}", float(v)) for i, v in enumerate(values)], IDF_TERMS)
        assert text.median_idf(small) == sorted(values)[len(values) // 2], values
    assert text.median_idf(spark.createDataFrame([], IDF_TERMS)) is None


def test_fit_idf_formula(spark):
    tables = os.path.join(data_root(), "sf0.01")
    n_docs = clean_postings(spark, tables).count()
    rows = text_jobs.fit_idf(spark, tables).collect()
    for r in rows[:50]:
        assert math.isclose(r.idf, math.log((1 + n_docs) / (1 + r.df)) + 1)


def test_cloud_weights_merge_case(spark):
    kw = spark.createDataFrame([("k", None, "Python", 1.0, 1), ("k", None, "python", 0.5, 2),
                                ("k", None, "2024", 0.4, 3), ("k", None, "SQL", 0.3, 4)],
                               "keyword string, search_time timestamp_ntz, term string, score double, rank int")
    out = {r.word: r.weight for r in text.cloud_weights(kw).collect()}
    assert out == {"Python": 1.0, "SQL": 0.5} or out == {"python": 1.0, "SQL": 0.5}


def test_tokenizer_on_edge_cases(spark):
    terms = ["雲端", "雲端服務", "Power BI", "A/B測試", "Git"]
    texts = ["雲端服務與雲端", "會用Power BI和GitHub", "A/B測試設計", "ＳＱＬ與sql2", "xGit", "一二三", None]
    df = spark.createDataFrame([("k", None, 1, i, t) for i, t in enumerate(texts)],
                               "keyword string, search_time timestamp_ntz, page int, pos int, other_conditions string")
    out = {}
    for r in text.tokenize(df, terms).collect():
        out.setdefault(r.pos, []).append((r.idx, r.token))
    for i, t in enumerate(texts):
        assert [tok for _, tok in sorted(out.get(i, []))] == brute_tokens(t or "", terms)


def test_overlapping_terms_match_brute_force(spark):
    import random
    rnd = random.Random(5)
    alphabet = ["資", "料", "分", "析", "雲", "端", "A", "B", "a", "1", "/", " ", "，"]
    terms = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 4))).strip() for _ in range(40)} - {""})
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30))) for _ in range(300)]
    df = spark.createDataFrame([("k", None, 1, i, t) for i, t in enumerate(texts)],
                               "keyword string, search_time timestamp_ntz, page int, pos int, other_conditions string")
    out = {}
    for r in text.tokenize(df, terms).collect():
        out.setdefault(r.pos, []).append((r.idx, r.token))
    for i, t in enumerate(texts):
        assert [tok for _, tok in sorted(out.get(i, []))] == brute_tokens(t, terms), t


def test_lexicon_files_round_trip(spark, tmp_path):
    from jobscope.sources.lexicon import read_lexicon_files
    # Made-up word lists: a byte-order mark, a blank line, a trailing space and Windows line ends.
    (tmp_path / "user.txt").write_text("﻿機器學習\r\n雲端服務\r\n\r\nPower BI \r\n", encoding="utf-8")
    (tmp_path / "stop.txt").write_text("\n的\nthe\n", encoding="utf-8")
    lines = read_lexicon_files(spark, str(tmp_path / "user.txt"), str(tmp_path / "stop.txt"))
    assert {(r.list, r.term) for r in text.read_lexicon(lines).collect()} == {
        ("user", "機器學習"), ("user", "雲端服務"), ("user", "Power BI"), ("stop", "的"), ("stop", "the")}


def test_top_keywords_match_python_scoring(spark):
    from collections import Counter
    tables = os.path.join(data_root(), "sf0.01")
    lexicon = text_jobs.read_lexicon(spark, tables)
    users = text.lexicon_terms(lexicon, "user")
    stops = {r.term.lower() for r in lexicon.filter("list = 'stop'").collect()}
    idf_rows = read_table(spark, tables, "idf_terms").collect()
    idf = {r.term: r.idf for r in idf_rows}
    median = sorted(r.idf for r in idf_rows)[len(idf_rows) // 2]
    pooled = {}
    for r in clean_postings(spark, tables).select("keyword", "search_time", "other_conditions").collect():
        kept = [t for t in brute_tokens(r.other_conditions or "", users)
                if len(t.strip()) >= 2 and t.lower() not in stops]
        pooled.setdefault((r.keyword, r.search_time), Counter()).update(kept)
    expected = {}
    for key, counts in pooled.items():
        total = sum(counts.values())
        scored = sorted(((c / total) * idf.get(t, median), t) for t, c in counts.items())
        ranked = sorted(scored, key=lambda x: (-x[0], x[1]))[:100]
        for rank, (score, term) in enumerate(ranked, 1):
            expected[key + (term,)] = (round(score, 12), rank)
    got = {(r.keyword, r.search_time, r.term): (round(r.score, 12), r.rank)
           for r in text_jobs.top_keywords(spark, tables).collect()}
    assert got == expected


def test_fit_idf_matches_python_counts(spark):
    tables = os.path.join(data_root(), "odd")
    lexicon = text_jobs.read_lexicon(spark, tables)
    users = text.lexicon_terms(lexicon, "user")
    stops = {r.term.lower() for r in lexicon.filter("list = 'stop'").collect()}
    docs = clean_postings(spark, tables).select("other_conditions").collect()
    df_counts = {}
    for r in docs:
        for t in {t for t in brute_tokens(r.other_conditions or "", users)
                  if len(t.strip()) >= 2 and t.lower() not in stops}:
            df_counts[t] = df_counts.get(t, 0) + 1
    n = len(docs)
    got = {r.term: (r.df, round(r.idf, 12)) for r in text_jobs.fit_idf(spark, tables).collect()}
    assert got == {t: (c, round(math.log((1 + n) / (1 + c)) + 1, 12)) for t, c in df_counts.items()}
