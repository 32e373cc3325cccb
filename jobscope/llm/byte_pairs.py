"""Encode texts as byte-pair tokens and decode them again.

A text is split into words, and each word takes the tokens that merging its bytes pair by pair, lowest rank first,
would leave. No merging is done for that: a sequence of tokens is the right one exactly if each two neighbours, put
together and merged, give themselves. An Aho-Corasick automaton finds the longest token that ends at each byte; from
the word's end backwards the longest one is taken that goes with its right neighbour, and shorter ones where that leads
nowhere. Each position is given up at most once, so the time grows in proportion to the word's length.

The automaton works on characters: each byte stands for the Latin-1 character of its number.
"""

from __future__ import annotations

import base64
import re
import struct
import sys
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import count, groupby
from math import inf

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from jobscope.sources.python_tasks import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

# How texts are split before they are encoded; the vocabulary was made with this pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS, CACHED_LENGTH = 1 << 19, 32
CACHED_PAIRS = 1 << 19
ROWS = 64  # rows of one Arrow batch of results, which keeps it small where texts are long


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (one base64 token and its number a line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def newer_characters() -> str:
    """Letters and numbers of this machine's Unicode tables that the token library does not know as such yet, as ranges."""
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    known = tiktoken.Encoding("classes", pat_str=r"[\p{L}\p{N}]", special_tokens={},
                              mergeable_ranks={bytes([b]): b for b in range(256)})
    known = set(known.decode_bytes(known.encode_ordinary(every)).decode())
    newer = [ord(c) for c in regex.findall(r"[\p{L}\p{N}]", every) if c not in known]
    runs = [list(run) for _, run in groupby(newer, key=lambda c, place=count(): c - next(place))]
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


def splitter(newer: str) -> Callable[[str], list[str]]:
    """Splits a text by the pattern, with ``newer`` characters counted as neither letters nor numbers."""
    ascii_only = re.compile(SPLIT.replace(r"[^\s\p{L}\p{N}]", "[^\\sA-Za-z0-9]").replace(r"\p{L}", "[A-Za-z]")
                            .replace(r"\p{N}", "[0-9]"), re.ASCII).findall
    usual = regex.compile(SPLIT).findall
    if not newer:
        return lambda text: ascii_only(text) if text.isascii() else usual(text)
    newer = f"[{newer}]"
    holds_newer = regex.compile(newer).search
    other = regex.compile("(?V1)" + SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}]||{newer}]")
                          .replace(r"\p{L}+", rf"[\p{{L}}--{newer}]+").replace(r"\p{N}+", rf"[\p{{N}}--{newer}]+")).findall
    return lambda text: ascii_only(text) if text.isascii() else other(text) if holds_newer(text) else usual(text)


class WordEncoder(dict):
    """The token ids of words, as little-endian unsigned 32-bit integers. Holds those of short words seen lately."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if len(token) > 1:
                self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.go_together = lru_cache(CACHED_PAIRS)(self._go_together)
        self.endings, self.growth = cache(self._endings), cache(self._growth)

    def __missing__(self, word: str) -> bytes:
        text = word.encode("utf-8", "replace").decode("latin-1")
        ids = [self.ranks[text]] if text in self.ranks else self.backtrack(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def _endings(self, rank: int) -> list[tuple[int, int]]:
        """The tokens that a token ends with and their lengths: itself, then ever shorter ones."""
        token = self.tokens[rank]
        return [(self.ranks[token[i:]], len(token) - i) for i in range(len(token)) if token[i:] in self.ranks]

    def _growth(self, rank: int) -> list[tuple[float, str, str]]:
        """A token's bytes being merged: the rank of each coming merge, with the first and the last part before it.

        Empty for a token that merging never gives.
        """
        parts, steps = list(self.tokens[rank]), []
        while True:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            coming, i = min(ranked, default=(inf, 0))
            steps.append((coming, parts[0], parts[-1]))
            if not ranked:
                return steps if len(parts) == 1 else []
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _go_together(self, left: int, right: int | None) -> bool:
        """Whether merging the bytes of two neighbours leaves just these two tokens: never joins parts across the border.

        Of equal ranks the leftmost is merged first. Without a right neighbour any token will do.
        """
        if right is None:
            return True
        lefts, rights = self.growth(left), self.growth(right)
        if not lefts or not rights:
            return False
        i = j = 0
        while True:
            (left_rank, _, last), (right_rank, first, _) = lefts[i], rights[j]
            across = self.ranks.get(last + first, inf)
            if across < left_rank and across <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                i += 1
            else:
                j += 1

    def backtrack(self, text: str) -> list[int]:
        longest, found = list(map(self.ranks.__getitem__, text)), -1
        for end, rank in self.automaton.iter(text):  # the longest of several with the same end comes first
            if end != found:
                longest[end] = rank
                found = end
        given_up, endings, go_together = bytearray(len(text) + 1), self.endings, self.go_together
        chosen: list[int] = []
        end, right = len(text), None
        candidates = endings(longest[-1]) if text else []
        while end:
            for rank, length in candidates:
                if go_together(rank, right) and not given_up[end - length]:
                    chosen.append(rank)
                    end, right = end - length, rank
                    candidates = endings(longest[end - 1])
                    break
            else:
                given_up[end] = 1
                _, *candidates = endings(chosen.pop())
                end, right = end + len(self.tokens[right]), chosen[-1] if chosen else None
        return chosen[::-1]


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens`` and ``ids`` of every row: the token ids as little-endian unsigned 32-bit integers.

    ``ranks`` holds every single byte. NULL and empty texts have no tokens; repeated rows come out each; other columns
    are ignored. Strings of special tokens are ordinary text. The vocabulary travels with the tasks: its size does not
    depend on the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, newer_characters()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, newer = shared.value
        split, ids_of = splitter(newer), WordEncoder(vocabulary).__getitem__
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.slice(start, ROWS)
                ids = [b"".join(map(ids_of, split(t))) for t in rows.column(1).to_pylist()]
                yield pa.record_batch([rows.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()),
                                       pa.array(ids, pa.binary())], names=[key, "n_tokens", "ids"])

    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return rows.mapInArrow(encoded, StructType([rows.schema[key], StructField("n_tokens", LongType()),
                                                StructField("ids", BinaryType())]))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of ``encode`` with ``decoded``, the bytes that their ids stand for (NULL for NULL ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = {rank: token for token, rank in shared.value.items()}.__getitem__
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.slice(start, ROWS)
                texts = [None if ids is None else b"".join(map(bytes_of, struct.unpack(f"<{len(ids) // 4}I", ids)))
                         for ids in rows.column("ids").to_pylist()]
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.binary())],
                                      names=[*rows.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, StructType([*encoded.schema, StructField("decoded", BinaryType())]))
