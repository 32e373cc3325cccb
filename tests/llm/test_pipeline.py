"""The stages on rows whose ids are missing or repeated."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobscope.llm.text import read_corpus


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_by_rules, corpus_pipeline.keep_by_classifier])
def test_documents_without_ids_are_judged_like_others(spark, sf0001, stage):
    docs = read_corpus(spark, sf0001, "documents")
    texts = lambda df: sorted((r.text or "", r.lang or "") for r in stage(spark, df, sf0001).collect())
    expected = texts(docs)
    assert 0 < len(expected) < docs.count()
    assert texts(docs.withColumn("doc_id", F.lit(None).cast("long"))) == expected


def test_one_row_is_left_of_repeated_ids_and_of_copies_without_id(spark):
    first, second, third = (" ".join(f"{word}{i}" for i in range(30)) for word in ("river", "stone", "cloud"))
    rows = [(1, first), (1, first), (2, first), (3, second), (None, second), (None, third), (None, third)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, first), (3, second), (None, third)} and len(kept) == 3
