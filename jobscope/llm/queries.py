"""The corpus operators applied to the tables of a folder, with the parameters of production runs.

Tokenizer vocabularies are read from the folder named by the environment variable TOKENIZER_DIR,
unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import (byte_pairs, classifier, collocations, mixing, near_duplicates, packing, quality_rules,
                          resampling, sharding, token_counts, top_k, url_filter)
from jobscope.llm.text import read_corpus
from jobscope.llm.vocabulary import read_vocabulary

SHARD_BYTES = 64 << 20
SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.3
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """How many greedy word pieces each document has."""
    pieces, _ = read_vocabulary(vocabulary or vocabulary_file())
    return token_counts.token_counts(read_corpus(spark, tables_dir, "documents"), list(pieces))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth embedding, on components in 256ths."""
    sound = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = read_corpus(spark, tables_dir, "embeddings").filter(sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("long")).alias("vector"))
    return top_k.exact_top_k(vectors, "vec_id % 50 = 0", k=5)


def is_held_out(key: str = "doc_id"):
    """One document in five, by the checksum of its id, never serves to learn from labels."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def scored_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    labels = read_corpus(spark, tables_dir, "labels").filter(~is_held_out())
    model = classifier.fit_neighbours(read_corpus(spark, tables_dir, "documents"), labels)
    return classifier.score_quality(docs, model) \
        .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned quality of every document, and whether it was held out from learning."""
    return scored_documents(spark, read_corpus(spark, tables_dir, "documents"), tables_dir) \
        .select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    return packing.pack_documents(read_corpus(spark, tables_dir, "documents"),
                                  *read_vocabulary(vocabulary or vocabulary_file()), capacity=SEQUENCE_TOKENS)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to block by their URL. Pages whose document is labelled as poor or toxic are the bad examples."""
    pages = read_corpus(spark, tables_dir, "pages")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    examples = pages.join(read_corpus(spark, tables_dir, "labels"), F.col("page_id") == F.col("doc_id")) \
        .select("url", bad.alias("bad"))
    return url_filter.judge_urls(pages.select("page_id", "url"), examples, URL_RULES) \
        .select("page_id", "host", "path", "rule", "verdict")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document; no shard holds more than 64 MiB of text."""
    return sharding.assign_shards(read_corpus(spark, tables_dir, "documents"), SHARD_BYTES) \
        .select("doc_id", "shard", "shard_bytes")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weights 5, 2 and 1."""
    return mixing.mix_sources(read_corpus(spark, tables_dir, "documents"), keep=["doc_id"]) \
        .select("doc_id", "size", "source_size", "target", "taken")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge_quality(read_corpus(spark, tables_dir, "documents"))


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-equal texts of each document."""
    return near_duplicates.near_duplicates(read_corpus(spark, tables_dir, "documents"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that hold together best in each language."""
    return collocations.collocations(read_corpus(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts in single words."""
    return resampling.resample(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"),
                               pairs=False, seed="2024")


def encoded_documents(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the text that they decode to."""
    ranks = byte_pairs.read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode(read_corpus(spark, tables_dir, "documents"), ranks)
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
