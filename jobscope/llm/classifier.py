"""Score the quality of texts by the votes of their nearest labelled neighbours.

A text's terms are its words, in hash buckets, triples of neighbouring byte kinds (vowels, other
letters, capitals, digits, blanks, punctuation, signs) and its repeated word pairs. Latent semantic analysis of
labelled texts turns term weights into short vectors. All labelled vectors go to the tasks;
each text is compared with every one of them by cosine, block by block, and the
nearest vote with their label, weighted by similarity.
"""

from __future__ import annotations

import sys
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from jobscope.sources.python_tasks import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

MAX_EXAMPLES = 3000  # labelled texts to learn from: the rows with the smallest hashes
DIMENSIONS = 48
NEIGHBOURS = 25
BLOCK = 1024
SHARPNESS = 8  # votes weigh as this power of the cosine

BYTE_KINDS = (b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n",
              b".,;:", b"!?", b"'\"()-", b"|", b"#*$%&<>=_/\\@+~^{}[]`", bytes(range(128, 256)))
KIND = np.full(256, len(BYTE_KINDS), np.int32)
for _number, _members in enumerate(BYTE_KINDS):
    KIND[list(_members)] = _number
N_KINDS = len(BYTE_KINDS) + 1
N_SHAPES = N_KINDS ** 3
WORD_BUCKETS = 1024
N_TERMS = N_SHAPES + WORD_BUCKETS + 1


def term_shares(text: str) -> np.ndarray:
    """The share of each term in a text: shapes, words, and last the share of word pairs seen before in it."""
    kinds = KIND[np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)]
    triples = (kinds[:-2] * N_KINDS + kinds[1:-1]) * N_KINDS + kinds[2:]
    counts = np.bincount(triples, minlength=N_TERMS) / max(1, len(triples))
    words = text.split()
    if words:
        used = Counter(words)
        buckets = [N_SHAPES + zlib.crc32(word.lower().encode("utf-8", "replace")) % WORD_BUCKETS for word in used]
        counts += np.bincount(buckets, np.fromiter(used.values(), float), N_TERMS) / len(words)
    if len(words) > 1:
        counts[-1] = 1 - len(set(zip(words, words[1:]))) / (len(words) - 1)
    return counts


@dataclass(frozen=True)
class NeighbourModel:
    """Latent vectors of the labelled texts, and what turns other texts into such vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, shares: np.ndarray, labels: np.ndarray) -> NeighbourModel:
        seen = np.flatnonzero(shares.any(axis=0))
        rarity = np.log((1 + len(shares)) / (1 + (shares[:, seen] > 0).sum(axis=0))) + 1
        weighted = np.sqrt(shares[:, seen]) * rarity.astype(np.float32)
        strength, directions = np.linalg.eigh(weighted.T @ weighted)
        projection = np.zeros((shares.shape[1], min(DIMENSIONS, len(seen))), np.float32)
        projection[seen] = rarity[:, None] * directions[:, np.argsort(-strength)[:DIMENSIONS]]
        model = cls(projection, np.empty((0, projection.shape[1]), np.float32), labels.astype(np.float32))
        return cls(projection, model.vectors(shares), model.labels)

    def vectors(self, shares: np.ndarray) -> np.ndarray:
        latent = np.sqrt(shares).astype(np.float32) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def scores(self, shares: np.ndarray) -> np.ndarray:
        """From 0 to 1: the weighted share of neighbours with label 1."""
        cosines = self.vectors(shares) @ self.examples.T
        k = min(NEIGHBOURS, len(self.examples))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.clip(np.take_along_axis(cosines, nearest, axis=1), 1e-3, 1).astype(np.float64) ** SHARPNESS
        return np.clip((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1), 0, 1)


def fit_neighbours(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                   text: str = "text") -> NeighbourModel | None:
    """Learn from at most ``MAX_EXAMPLES`` labelled texts; None if there are none. NULL labels are left out."""
    chosen = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key) \
        .agg(F.max(label).alias("label")).orderBy(F.xxhash64(key), key).limit(MAX_EXAMPLES)
    texts = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(chosen, key)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"].astype("float64"), "shares": [
                term_shares(t).astype(np.float32).tobytes() for t in batch["text"]]})

    rows = texts.mapInPandas(read, "label double, shares binary").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["shares", "label"])
    return NeighbourModel.fit(np.stack([np.frombuffer(s, np.float32) for s in rows["shares"]]), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: NeighbourModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` of every row: 0 to 1, higher where label 1 is likelier.

    NULL texts are scored as empty ones. Without a model every score is 0.5. Repeated rows get equal scores,
    other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    if model is None:
        return rows.select(key, F.lit(0.5).alias("score"))
    shipped = docs.sparkSession.sparkContext.broadcast((model.projection, model.examples, model.labels))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = NeighbourModel(*shipped.value)
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                block = batch.iloc[first:first + BLOCK]
                shares = np.stack([term_shares(t).astype(np.float32) for t in block["text"]])
                yield pd.DataFrame({key: block[key], "score": own.scores(shares)})

    return rows.mapInPandas(score, StructType([rows.schema[key], StructField("score", DoubleType())]))
