"""Keyword extraction from the other-conditions text of cleaned postings.

Segmentation runs per posting as one JVM regular expression: user-lexicon
terms are matched first and kept whole, ASCII letter and digit runs become
words, and runs of Han characters are cut into pairs from the left. Term
frequencies are pooled per snapshot and weighted by an IDF table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions import unicode_trim
from jobscope.operators.aggregates import top_k

K = ["keyword", "search_time"]
DOC_KEY = ["keyword", "search_time", "page", "pos"]


def read_lexicon(lines: DataFrame) -> DataFrame:
    """(list, term): lines without a leading byte-order mark, trimmed, blanks dropped, distinct."""
    term = unicode_trim(F.regexp_replace(F.col("line"), "^\ufeff", ""))
    return lines.select("list", term.alias("term")).filter(F.col("term") != "").distinct()


def _escape(term: str) -> str:
    """Backslash-escape every ASCII character that is not a letter or digit."""
    return "".join("\\" + ch if ch.isascii() and not ch.isalnum() else ch for ch in term)


def term_alternation(terms: list[str]) -> str:
    """A regex matching the longest lexicon term at a position, factored as a prefix tree.

    Terms sharing a prefix share one branch, and each branch tries its longer
    continuations before ending (a greedy optional group). A character class
    of possible first characters is tested before the tree, so positions where
    no term can start fail after one lookup.
    """
    trie: dict = {}
    for term in terms:
        node = trie
        for ch in term:
            node = node.setdefault(ch, {})
        node[""] = {}

    def build(node: dict) -> str:
        branches = [_escape(ch) + build(child) for ch, child in sorted(node.items()) if ch]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        return f"(?:{body})?" if "" in node else body

    # A single character-class test first: most positions start no term and fail here.
    first = "".join(_escape(ch) if ch.isascii() else ch for ch in sorted(k for k in trie if k))
    return "(?:(?=[" + first + "])" + build(trie) + ")"


def token_pattern(terms: list[str]) -> str:
    """Java regex: the longest lexicon term, else an ASCII alnum run, else a Han pair.

    Runs stop before any position where a term starts, so terms win everywhere.
    """
    terms = [t for t in set(terms) if t]
    if not terms:
        return r"[A-Za-z0-9]+|\p{IsHan}{1,2}"
    alternation = term_alternation(terms)
    return (f"{alternation}"
            f"|[A-Za-z0-9](?:(?!{alternation})[A-Za-z0-9])*"
            rf"|\p{{IsHan}}(?:(?!{alternation})\p{{IsHan}})?")


def lexicon_terms(lexicon: DataFrame, which: str = "user") -> list[str]:
    """The terms of one list; lexicons are written by people and do not grow with the postings."""
    terms = lexicon.filter(F.col("list") == which).select("term").distinct()
    return [r.term for r in terms.collect()]


def _tokens(text: str, terms: list[str]) -> Column:
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(token_pattern(terms)), 0)


def tokenize(docs: DataFrame, terms: list[str], text: str = "other_conditions",
             key=DOC_KEY) -> DataFrame:
    """(key..., idx, token): tokens of each document's text in order; NULL text has none."""
    return docs.select(*key, F.posexplode(_tokens(text, terms)).alias("idx", "token")).select(
        *key, F.col("idx").cast("int").alias("idx"), "token")


def distinct_tokens(docs: DataFrame, terms: list[str], text: str = "other_conditions") -> DataFrame:
    """``token``: every different token of each document once."""
    return docs.select(F.explode(F.array_distinct(_tokens(text, terms))).alias("token"))


def remove_stop_words(tokens: DataFrame, lexicon: DataFrame, min_len: int = 2) -> DataFrame:
    """Drop tokens shorter than ``min_len`` after trimming, and stop words (case-insensitive).

    The stop list is a small lexicon table; the anti-join lets the planner
    broadcast it by its measured size.
    """
    stops = lexicon.filter(F.col("list") == "stop").select(F.lower("term").alias("_stop")).distinct()
    long_enough = tokens.filter(F.length(unicode_trim(F.col("token"))) >= min_len)
    return long_enough.join(stops, F.lower(F.col("token")) == F.col("_stop"), "left_anti")


def fit_idf(doc_tokens: DataFrame, n_docs: Column) -> DataFrame:
    """(term, df, idf) with idf = ln((1 + N) / (1 + df)) + 1 over ``n_docs`` documents.

    ``doc_tokens`` holds each document's different tokens once.
    """
    df = doc_tokens.groupBy(F.col("token").alias("term")).agg(F.count(F.lit(1)).alias("df"))
    return df.withColumn("idf", F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0)


def median_idf(idf_terms: DataFrame) -> float | None:
    """The idf at 0-based position floor(m / 2) of the m values sorted ascending (None if empty).

    ``percentile_disc(0.5)`` returns the first value whose cumulative share
    reaches one half, i.e. 0-based position ceil(m / 2) - 1 of its ordering;
    over the values sorted descending that is ascending position floor(m / 2).
    One aggregation, no separate count.
    """
    row = idf_terms.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY idf DESC)").alias("v")).first()
    return None if row is None else row.v


def top_keywords(tokens: DataFrame, idf_terms: DataFrame, k: int = 100, by=K,
                 default_idf: float | None = None) -> DataFrame:
    """(by..., term, score, rank): pooled term frequency per group times IDF, top ``k``.

    Terms missing from ``idf_terms`` take ``default_idf`` (the table's median
    when not given).
    """
    if default_idf is None:
        default_idf = median_idf(idf_terms)
    counts = tokens.groupBy(*by, F.col("token").alias("term")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_total", F.sum("_n").over(Window.partitionBy(*by)))
    scored = counts.join(idf_terms.select("term", F.col("idf").alias("_idf")), "term", "left")
    idf = F.coalesce(F.col("_idf"), F.lit(default_idf).cast("double"))
    scored = scored.withColumn("score", (F.col("_n") / F.col("_total")) * idf)
    ranked = top_k(scored, [F.col("score").desc(), F.col("term").asc()], k, by)
    return ranked.select(*by, "term", "score", "rank")


def cloud_weights(keywords: DataFrame, by=K) -> DataFrame:
    """Word weights of the word cloud drawn from each group's top keywords.

    The keywords are used without their scores: each is split into words
    (a word character followed by word characters or apostrophes), a trailing
    "'s" is dropped, purely numeric words are skipped, and words are merged
    across letter case under their most frequent spelling. weight = count /
    the group's largest count.
    """
    words = keywords.select(*by, F.explode(F.regexp_extract_all(
        F.col("term"), F.lit(r"(?U)\w[\w']+"), 0)).alias("_w"))
    words = words.withColumn("_w", F.regexp_replace("_w", r"'s$", "")).filter(
        ~F.col("_w").rlike(r"(?U)^\d+$") & (F.length("_w") > 0))
    forms = words.groupBy(*by, F.lower("_w").alias("_key"), "_w").agg(F.count(F.lit(1)).alias("_c"))
    merged = forms.groupBy(*by, "_key").agg(
        F.sum("_c").alias("count"),
        F.min(F.struct((-F.col("_c")).alias("neg"), F.col("_w").alias("w"))).alias("_top"))
    weighted = merged.withColumn("weight", F.col("count") / F.max("count").over(Window.partitionBy(*by)))
    ranked = top_k(weighted, [F.col("weight").desc(), F.col("_top.w").asc()], None, by)
    return ranked.select(*by, F.col("_top.w").alias("word"), "count", "weight", "rank")
