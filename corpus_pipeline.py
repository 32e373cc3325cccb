"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads what the one before it has written, and every decision takes effect on the
documents that go on: rejected ones are gone, one of each group of near copies is left, and
sources appear as often as the mix takes them. The last stage returns where each piece of
each document stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobscope.llm import mixing, near_duplicates, packing, quality_rules, queries
from jobscope.llm.text import read_corpus
from jobscope.llm.vocabulary import read_vocabulary
from jobscope.session import new_run_dir


def _only(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``judge`` returns, whose verdict rests on text and language; ids may be NULL or repeated."""
    read = [part for name in ("doc_id", "text", "lang") for part in (F.isnull(name), F.col(name))]
    row = F.concat_ws("-", F.hex(F.xxhash64(*read)), F.hex(F.xxhash64(F.lit(1), *read)))
    kept = judge(docs.withColumn("doc_id", row)).select(F.col("doc_id").alias("_row"))
    return docs.withColumn("_row", row).join(kept, "_row", "left_semi").select(*docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _only(docs, lambda rows: quality_rules.judge_quality(rows).filter("kept"))


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _only(docs, lambda rows: queries.scored_documents(spark, rows, sf_dir).filter("predicted = 1"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies. Rows with the same id are one document; without an id, those with the same text."""
    by_text = F.xxhash64("text").bitwiseAND((1 << 62) - 1) + (1 << 62)  # above the ids there are
    named = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), by_text))
    kept = near_duplicates.near_duplicates(named, key="_id").filter("doc_id = class_id").select(F.col("doc_id").alias("_id"))
    nth = F.row_number().over(Window.partitionBy("_id").orderBy("text", "lang", "source"))
    return named.join(kept, "_id", "left_semi").withColumn("_nth", nth).filter("_nth = 1").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(mixing.mix_sources(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    vocabulary = read_vocabulary(queries.vocabulary_file())
    return packing.pack_documents(docs, *vocabulary, capacity=queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; their outputs stay in a new folder under the session's shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
