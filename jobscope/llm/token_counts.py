"""Count sub-word tokens without building them.

A text is divided before every space, unless a vocabulary piece with a space inside occurs in it, and each of these words is cut greedily: the longest vocabulary piece that matches comes off the
front until nothing is left. A trie with failure links finds the number of
pieces in one pass over a word's bytes: when the next byte does not continue the
current trie node, the node's failure link leads to the node of what remains
after the pieces that are certain by then, and a precomputed number tells how
many those are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from jobscope.sources.python_tasks import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

CACHED_WORDS, CACHED_LENGTH = 1 << 19, 32


class PieceCounter:
    """Greedy longest-match piece counts; every single byte counts as a piece."""

    def __init__(self, vocabulary: Iterable[bytes]):
        pieces = {bytes([b]) for b in range(256)} | {p for p in vocabulary if p}
        self.child: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in sorted(pieces):
            node = 0
            for byte in piece:
                if byte not in self.child[node]:
                    self.child[node][byte] = len(self.child)
                    self.child.append({})
                    ends.append(False)
                node = self.child[node][byte]
            ends[node] = True
        self.link = [0] * len(self.child)
        self.popped = [0] * len(self.child)
        level = [0]
        while level:
            deeper = []
            for parent in level:
                for byte, node in self.child[parent].items():
                    deeper.append(node)
                    if ends[node]:
                        self.popped[node] = 1
                    else:
                        self.link[node], more = self._follow(self.link[parent], byte)
                        self.popped[node] = self.popped[parent] + more
            level = deeper

    def _follow(self, node: int, byte: int) -> tuple[int, int]:
        """The node after one more byte, and how many pieces were completed on the way."""
        popped = 0
        while byte not in self.child[node]:
            popped += self.popped[node]
            node = self.link[node]
        return self.child[node][byte], popped

    def count(self, word: bytes) -> int:
        child, link, popped = self.child, self.link, self.popped
        node = total = 0
        for byte in word:
            following = child[node].get(byte)
            while following is None:
                total += popped[node]
                node = link[node]
                following = child[node].get(byte)
            node = following
        while node:
            total += popped[node]
            node = link[node]
        return total


class TextCounter(dict):
    """Piece counts of whole texts. Holds the counts of short words seen lately, each with the space before it."""

    def __init__(self, vocabulary: Iterable[bytes]):
        super().__init__()
        vocabulary = list(vocabulary)
        self.pieces = PieceCounter(vocabulary)
        self.spanning = [piece for piece in vocabulary if b" " in piece[1:]]

    def __missing__(self, word: str) -> int:
        n = self.pieces.count(b" " + word.encode("utf-8", "replace"))
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n
        return n

    def count(self, text: str) -> int:
        whole = text.encode("utf-8", "replace")
        if any(piece in whole for piece in self.spanning):
            return self.pieces.count(whole)
        first, *others = text.split(" ")
        return self.pieces.count(first.encode("utf-8", "replace")) + sum(map(self.__getitem__, others))


def token_counts(docs: DataFrame, vocabulary: Iterable[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``n_tokens`` of every row.

    NULL and empty texts have 0 tokens; repeated rows are counted each; other columns are ignored.
    The vocabulary travels with the tasks: its size does not depend on the data.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = TextCounter(pieces.value).count
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "n_tokens": [tokens(t) for t in batch["text"]]})

    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(count, StructType([rows.schema[key], StructField("n_tokens", LongType())]))
