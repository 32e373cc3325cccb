"""Keyword jobs over the other-conditions text of cleaned postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import lexicon
from jobscope.operators import text as ops
from jobscope.plans.cleaning import clean_postings
from jobscope.sources.tables import read_table


def read_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.read_lexicon(read_table(spark, tables_dir, "lexicon_lines"))


def _tokens(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    word_lists = read_lexicon(spark, tables_dir)
    return word_lists, ops.tokenize(clean_postings(spark, tables_dir), ops.lexicon_terms(word_lists, "user"))


def tokenize_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tokens(spark, tables_dir)[1]


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    word_lists, tokens = _tokens(spark, tables_dir)
    return ops.remove_stop_words(tokens, word_lists)


def fit_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDF learned from the cleaned postings themselves (every posting is a document)."""
    word_lists, clean = read_lexicon(spark, tables_dir), clean_postings(spark, tables_dir)
    tokens = ops.distinct_tokens(clean, ops.lexicon_terms(word_lists, "user"))
    return ops.fit_idf(ops.remove_stop_words(tokens, word_lists), clean.agg(F.count(F.lit(1))).scalar())


def top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    word_lists, tokens = _tokens(spark, tables_dir)
    idf = read_table(spark, tables_dir, "idf_terms")
    return ops.top_keywords(ops.remove_stop_words(tokens, word_lists), idf)


def new_lexicon_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = read_table(spark, tables_dir, "postings_raw").select(F.col("other_conditions").alias("text"))
    return lexicon.new_terms(texts, read_lexicon(spark, tables_dir))


def cloud_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cloud_weights(top_keywords(spark, tables_dir))


READ_LEXICON_SQL = r"""
SELECT DISTINCT list, term FROM (
  SELECT list, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS term
  FROM lexicon_lines) WHERE term <> ''
"""
