"""Draw the documents of a corpus that look most like target texts, by importance resampling.

Words and word pairs fall into hash buckets. A bucket is worth more the more often the target uses it compared with the
corpus; a document's weight is the mean over its features, and a seeded draw without replacement prefers high weights.

A feature's bucket is the CRC-32 of its bytes, modulo the number of buckets. Most features are few frequent words and
pairs: their buckets are computed once and travel with the tasks, as does the CRC state after each frequent word and a
space, from which the CRC of a pair goes on. All others are computed where they occur. The head decides on speed only:
the totals are exact with any.
"""

from __future__ import annotations

import math
import string
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from jobscope.session import shared_dir
from jobscope.sources.python_tasks import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

HEAD_WORDS, HEAD_PAIRS = 1 << 15, 1 << 17
FREQUENT = 1 / 20_000  # share of a batch that makes a feature a candidate for the head

_KEPT = (string.ascii_lowercase + string.digits).encode() + bytes(range(0x80, 0x100))
# Letters in lower case, digits and bytes of other scripts stay; the rest becomes blanks.
_SHAPE = bytes(b if b in _KEPT else 0x20 for b in bytes(range(256)).lower())


def words(text: bytes) -> list[bytes]:
    return text.translate(_SHAPE).split()


class WordBuckets(dict):
    """Bucket of each word: known for the head, computed for the tail."""

    def __init__(self, head: list[bytes], n_buckets: int):
        self.n_buckets = n_buckets
        super().__init__((word, crc32(word) % n_buckets) for word in head)

    def __missing__(self, word: bytes) -> int:
        return crc32(word) % self.n_buckets


class PairBuckets(dict):
    """Bucket of each two neighbouring words, joined by a space."""

    def __init__(self, head: list[tuple[bytes, bytes]], frequent: list[bytes], n_buckets: int):
        self.n_buckets = n_buckets
        self.states = {word: crc32(word + b" ") for word in frequent}
        super().__init__((pair, self.__missing__(pair)) for pair in head)

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        first, second = pair
        state = self.states.get(first)
        return crc32(second, crc32(first + b" ") if state is None else state) % self.n_buckets


class Features:
    """The buckets of a text's features; with ``pairs``, those of its word pairs after those of its words."""

    def __init__(self, head: tuple[list, list], pairs: bool, n_buckets: int):
        self.of_word = WordBuckets(head[0], n_buckets).__getitem__
        self.of_pair = PairBuckets(head[1], head[0], n_buckets).__getitem__ if pairs else None

    def __call__(self, text_words: list[bytes]) -> np.ndarray:
        buckets = np.fromiter(map(self.of_word, text_words), np.int64, len(text_words))
        if self.of_pair and len(text_words) > 1:
            more = np.fromiter(map(self.of_pair, pairwise(text_words)), np.int64, len(text_words) - 1)
            buckets = np.concatenate([buckets, more])
        return buckets


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (value.as_buffer().to_pybytes() for value in column.cast(pa.binary()))


def head_vocabulary(texts: DataFrame, pairs: bool) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
    """The most frequent words and word pairs of ``texts`` (one string column): ``HEAD_WORDS`` and ``HEAD_PAIRS`` at most."""
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in (1, 2)[:1 + pairs]:
                seen: Counter = Counter()
                for text in _texts(batch.column(0)):
                    found = words(text)
                    seen.update(found if size == 1 else map(b" ".join, pairwise(found)))
                least = max(2, FREQUENT * seen.total())
                often = [(feature, n) for feature, n in seen.items() if n >= least]
                yield pa.record_batch({"size": pa.array([size] * len(often), pa.int32()),
                                       "feature": pa.array([feature for feature, _ in often], pa.binary()),
                                       "n": pa.array([n for _, n in often], pa.int64())})

    counted = texts.mapInArrow(frequent, "size int, feature binary, n long").groupBy("size", "feature") \
        .agg(F.sum("n").alias("n"))
    most = lambda size, limit: [bytes(row.feature) for row in counted.filter(F.col("size") == size)
                                .orderBy(F.desc("n"), "feature").limit(limit).select("feature").collect()]
    return most(1, HEAD_WORDS), [tuple(pair.split(b" ")) for pair in most(2, HEAD_PAIRS)] if pairs else []


def bucket_totals(texts: DataFrame, head, pairs: bool, n_buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, total = Features(head.value, pairs, n_buckets), np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                total += np.bincount(features(words(text)), minlength=n_buckets)
        filled = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(filled), "n": pa.array(total[filled])})

    found = texts.mapInArrow(totals, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(n_buckets, np.int64)
    total[[row.bucket for row in found]] = [row.n for row in found]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often the target uses each bucket, smoothed by one each."""
    n, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(corpus.astype(float), target.astype(float))], np.int64)


def noise(key: Column, seed: str) -> Column:
    """Thousandths of a draw from the Gumbel distribution, fixed by seed and key."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8),
                   16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, pairs: bool = True, n_buckets: int = 10_000, min_words: int = 20,
             percent: int = 10, seed: str = "0", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; ``rank`` is NULL for those not drawn.

    Drawn are ``percent`` of the documents with at least ``min_words`` words: the highest scores, ties to the smaller
    key. Words are runs of ASCII letters and digits, case aside, and of all other characters beyond ASCII. Texts without
    words, NULL included, have weight 0. Rows that repeat a key are documents of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts, goal = docs.select(text).dropna(), target.select(text).dropna()
    head = spark.sparkContext.broadcast(head_vocabulary(texts, pairs))
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_totals(texts, head, pairs, n_buckets),
                                                      bucket_totals(goal, head, pairs, n_buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, gain = Features(head.value, pairs, n_buckets), gains.value
        for batch in batches:
            rows = []
            for document in _texts(batch.column(1)):
                found = words(document)
                buckets = features(found)
                rows.append((len(found), len(buckets), int(gain[buckets].sum()) // max(len(buckets), 1)))
            n_words, n_features, weight = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column(0), *map(pa.array, (n_words, n_features, weight))],
                                  names=[key, "_words", "n_features", "weight"])

    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    weighed = rows.mapInArrow(weigh, StructType([rows.schema[key], *(StructField(name, LongType()) for name in
                                                                     ("_words", "n_features", "weight"))]))
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col(key), seed)) \
        .withColumn("_long", F.col("_words") >= min_words).checkpoint()
    # Scores are thousandths of logarithms: there are some ten thousand different ones whatever the number of documents.
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = scored.filter("_long").groupBy("score").agg(F.count("*").alias("_n")) \
        .withColumn("_above", F.coalesce(F.sum("_n").over(above), F.lit(0)))
    drawn = scored.filter("_long").count() * percent // 100
    place = F.col("_above") + F.row_number().over(Window.partitionBy("score", "_long").orderBy(key))
    return scored.join(levels, "score", "left") \
        .withColumn("rank", F.when(F.col("_long") & (place <= drawn), place).cast("long")) \
        .select(key, "n_features", "weight", "score", "rank")
