"""Find word sequences that belong together, in each language, by exact counts over the whole corpus.

Words get 64-bit ids, so a phrase is a row of ids. Phrases are counted in quotient filters: a reversible permutation
mixes the first id with the others; its upper bits, the quotient, say which filter a phrase is in, and the rest is kept
in full beside a small counter. So nothing is lost, and ids can be read back. Tasks send sorted filters of the texts
they read, and filters with the same quotient are merged by adding the counters of equal phrases. Single words are
counted in the same way, spelt out; should two have the same id, all get new ones.

Phrases grow word by word. One can only be frequent if its parts are, so a bitmap of fixed size marks the frequent
phrases of each length, and longer ones are counted only where it marks both the first and the last part. It may mark too
many, which costs time, but never too few.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.session import shared_dir
from jobscope.sources.python_tasks import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

WINDOW_BYTES = 4_000_000
FILTER_BYTES = 1 << 24  # of text for each merged filter, which holds a phrase for each word at most
BITMAP_BITS = 1 << 26
BREAK = b"\xff"  # stands between pieces of text; no UTF-8 text holds this byte
_CUT = bytes(0xFF if b in b".,;:!?\n\v\f\r" else b for b in range(256))
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def permute(ids: np.ndarray) -> np.ndarray:
    """Phrases (one a row) with their first id mixed with the others. Doing it again restores them."""
    mask = np.zeros(len(ids), np.uint64)
    for column in ids.T[1:]:
        mask = (mask ^ column) * _MIX1
        mask = (mask ^ (mask >> np.uint64(31))) * _MIX2
        mask ^= mask >> np.uint64(29)
    mixed = ids.copy()
    mixed[:, 0] ^= mask
    return mixed


def _marks(mixed: np.ndarray) -> np.ndarray:
    """Place of each permuted phrase in the bitmap."""
    return mixed[:, 0] & np.uint64(BITMAP_BITS - 1)


def marked(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = _marks(permute(ids))
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def merged(phrases: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in order, with the sums of their counters."""
    order = np.lexsort(phrases.T[::-1])
    phrases = phrases[order]
    first = np.ones(len(phrases), bool)
    first[1:] = (phrases[1:] != phrases[:-1]).any(axis=1)
    starts = np.flatnonzero(first)
    return phrases[starts], np.add.reduceat(n[order], starts) if len(starts) else n[:0]


def pack_counters(n: np.ndarray) -> tuple[bytes, bytes]:
    """One byte for each counter, and eight more for those of 255 and above."""
    return np.minimum(n, 255).astype(np.uint8).tobytes(), n[n >= 255].astype(np.int64).tobytes()


def unpack_counters(small: bytes, large: bytes) -> np.ndarray:
    n = np.frombuffer(small, np.uint8).astype(np.int64)
    n[n == 255] = np.frombuffer(large, np.int64)
    return n


def _windows(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[tuple[str, list[bytes]]]:
    """Words of each language in bounded lists, each of which repeats the last ``overlap`` words of the one before."""
    def cut(lang: str, texts: list[bytes]) -> Iterator[tuple[str, list[bytes]]]:
        joined = BREAK.join(texts).lower().translate(_CUT).replace(BREAK, b" " + BREAK + b" ")
        start, before = 0, []
        while start < len(joined):
            end = joined.find(b" ", start + WINDOW_BYTES)
            end = len(joined) if end < 0 else end
            found = before + joined[start:end].split()
            yield lang, found
            start, before = end, found[max(len(found) - overlap, 0):]

    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            waiting[lang].append(text.as_buffer().to_pybytes())
            size += len(waiting[lang][-1])
            if size >= WINDOW_BYTES:
                for item in waiting.items():
                    yield from cut(*item)
                waiting, size = defaultdict(list), 0
    for item in waiting.items():
        yield from cut(*item)


def _numbered(found: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Each word's number in a list of the distinct ones, which the break leads."""
    numbers = defaultdict(count().__next__)
    numbers[BREAK]
    return np.fromiter(map(numbers.__getitem__, found), np.uint64, len(found)), list(numbers)


def _word_ids(distinct: list[bytes], lang: str, seed: int) -> np.ndarray:
    key = blake2b(f"{seed}:{lang}".encode(), digest_size=8).hexdigest()
    return pd.util.hash_array(np.array(distinct, object), hash_key=key, categorize=False)


def _runs(numbers: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal numbers."""
    borders = np.flatnonzero(numbers[1:] != numbers[:-1]) + 1
    return list(pairwise([0, *borders, len(numbers)])) if len(numbers) else []


def count_words(texts: DataFrame, quotient_bits: int, min_count: int) -> tuple[DataFrame, int]:
    """``id``, ``lang``, ``word`` and ``n`` of frequent words, and the seed with which all words have different ids.

    Rows without an id hold the occurrences of the other words.
    """
    shift = np.uint64(64 - quotient_bits)
    for seed in count():
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, found in _windows(batches, overlap=0):
                numbers, (_, *distinct) = _numbered(found)
                n = np.bincount(numbers.astype(np.int64), minlength=len(distinct) + 1)[1:]
                quotient = _word_ids(distinct, lang, seed) >> shift
                order = np.argsort(quotient, kind="stable")
                quotient, n, words = quotient[order], n[order], [distinct[i] for i in order]
                runs = _runs(quotient)
                counters = [pack_counters(n[a:b]) for a, b in runs]
                yield pa.record_batch({
                    "quotient": pa.array([int(quotient[a]) for a, _ in runs], pa.int64()),
                    "lang": pa.array([lang] * len(runs), pa.string()),
                    "words": pa.array([b"\n".join(words[a:b]) for a, b in runs], pa.binary()),
                    "small": pa.array([small for small, _ in counters], pa.binary()),
                    "large": pa.array([large for _, large in counters], pa.binary())})

        def merge(group: pa.Table) -> pa.Table:
            totals = defaultdict(lambda: defaultdict(int))
            for lang, words, small, large in zip(*(group.column(name).to_pylist() for name in
                                                   ("lang", "words", "small", "large"))):
                total = totals[lang]
                for word, n in zip(words.split(b"\n"), unpack_counters(small, large).tolist()):
                    total[word] += n
            rows, ids = [], []
            for lang, total in totals.items():
                ids.append(_word_ids(list(total), lang, seed).view(np.int64))
                rows += [(i, lang, word.decode(), n) for i, (word, n) in zip(ids[-1].tolist(), total.items())
                         if n >= min_count]
                rows.append((None, lang, None, sum(n for n in total.values() if n < min_count)))
            ids = np.concatenate(ids)
            if len(np.unique(ids)) < len(ids):
                rows.append((None, None, None, None))
            return pa.table([pa.array(column, kind) for column, kind in
                             zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.int64()))],
                            names=["id", "lang", "word", "n"])

        found = texts.mapInArrow(counted, "quotient long, lang string, words binary, small binary, large binary") \
            .groupBy("quotient").applyInArrow(merge, "id long, lang string, word string, n long").checkpoint()
        if found.filter("lang IS NULL").isEmpty():
            return found, seed


def _bitmap(marks: DataFrame) -> np.ndarray:
    """The bitmap with a bit set for each row's ``mark``: 8 MiB, whatever the number of rows."""
    parts = marks.groupBy(F.shiftright("mark", 15).alias("part")) \
        .agg(F.bitmap_construct_agg(F.col("mark").bitwiseAND(0x7FFF)).alias("bits")).collect()
    bitmap = np.zeros((BITMAP_BITS >> 15, 4096), np.uint8)
    for row in parts:
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def count_phrases(texts: DataFrame, length: int, frequent_parts: np.ndarray, seed: int, quotient_bits: int,
                  min_count: int) -> DataFrame:
    """``ids``, ``n`` and ``mark`` of the phrases of ``length`` words that occur ``min_count`` times or more."""
    parts = texts.sparkSession.sparkContext.broadcast(frequent_parts)
    bits = np.uint64(64 // length)
    shift = np.uint64(64 - quotient_bits)

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in _windows(batches, overlap=length - 1):
            numbers, distinct = _numbered(found)
            n_starts = max(len(numbers) - length + 1, 0)
            packed, whole = np.zeros(n_starts, np.uint64), np.ones(n_starts, bool)
            for i in range(length):
                packed = packed << bits | numbers[i:i + n_starts]
                whole &= numbers[i:i + n_starts] > 0
            packed, n = np.unique(packed[whole], return_counts=True)
            word_ids, lowest = _word_ids(distinct, lang, seed), (np.uint64(1) << bits) - np.uint64(1)
            ids = np.stack([word_ids[packed >> bits * np.uint64(length - 1 - i) & lowest] for i in range(length)], axis=1)
            likely = marked(parts.value, ids[:, :-1]) & marked(parts.value, ids[:, 1:])
            phrases, n = merged(permute(ids[likely]), n[likely])
            quotient = phrases[:, 0] >> shift
            runs = _runs(quotient)
            counters = [pack_counters(n[a:b]) for a, b in runs]
            yield pa.record_batch({
                "quotient": pa.array([int(quotient[a]) for a, _ in runs], pa.int64()),
                "remainders": pa.array([(phrases[a:b] << np.array([quotient_bits] + [0] * (length - 1), np.uint64))
                                        .tobytes() for a, b in runs], pa.binary()),
                "small": pa.array([small for small, _ in counters], pa.binary()),
                "large": pa.array([large for _, large in counters], pa.binary())})

    def merge(group: pa.Table) -> pa.Table:
        remainders = np.frombuffer(b"".join(group.column("remainders").to_pylist()), np.uint64).reshape(-1, length)
        n = np.concatenate([unpack_counters(*pair) for pair in
                            zip(group.column("small").to_pylist(), group.column("large").to_pylist())])
        phrases, n = merged(remainders, n)
        phrases, n = phrases[n >= min_count], n[n >= min_count]
        phrases[:, 0] = phrases[:, 0] >> np.uint64(quotient_bits) | np.uint64(group.column("quotient")[0].as_py()) << shift
        offsets = np.arange(0, phrases.size + 1, length, dtype=np.int32)
        return pa.table({"ids": pa.ListArray.from_arrays(offsets, permute(phrases).view(np.int64).ravel()),
                         "n": pa.array(n), "mark": pa.array(_marks(phrases).astype(np.int64))})

    return texts.mapInArrow(filters, "quotient long, remainders binary, small binary, large binary") \
        .groupBy("quotient").applyInArrow(merge, "ids array<long>, n long, mark long").checkpoint()


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Phrases with the lowest score of their cuts in two, and the counts of both parts there."""
    part = lambda side: counts.select(F.col("ids").alias(side), F.col("n").alias(side[0]))
    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")) \
        .withColumn("left", F.slice("ids", F.lit(1), F.col("k"))) \
        .withColumn("right", F.slice("ids", F.col("k") + 1, F.size("ids"))) \
        .join(part("left"), "left").join(part("right"), "right")
    whole = lambda name: f"CAST({name} AS DECIMAL(15, 0))"
    score = F.expr(f"({whole('a')} * {whole('a')} * 1000000) DIV ({whole('l')} * {whole('r')})")
    return cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")) \
        .select("ids", "a", "cut.score", "cut.l", "cut.r")


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, top: int = 2000, covered_percent: int = 50,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Phrases have two to ``longest`` words and occur ``a`` times, ``min_count`` or more. Cut in two, their parts occur
    ``l`` and ``r`` times; ``score`` is a*a / (l*r) in millionths, at the cut where it is lowest. A phrase is left out if
    a longer one that holds it occurs ``covered_percent`` as often or more. ``n`` counts all words of the language. Words
    are parted by spaces and tabs, phrases do not cross punctuation or line ends, and A-Z count as a-z. Repeated rows
    count each; NULL texts have no words; the language of rows without one is ``und``.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).dropna()
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    quotient_bits = max(6, math.ceil(math.log2(size / FILTER_BYTES + 1)))

    words, seed = count_words(texts, quotient_bits, min_count)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.filter(F.col("id").isNotNull())
    counts = [frequent.select(F.array("id").alias("ids"), "n", F.col("id").bitwiseAND(BITMAP_BITS - 1).alias("mark"))]
    for length in range(2, longest + 1):
        counts.append(count_phrases(texts, length, _bitmap(counts[-1]), seed, quotient_bits, min_count))

    phrases = counts[1]
    for longer in counts[2:]:
        phrases = phrases.union(longer)
    phrases = phrases.select("ids", F.col("n").alias("a"))
    starts = F.explode(F.sequence(F.lit(1), F.size("ids") - F.col("size") + 1))
    covers = phrases.filter(F.size("ids") > 2) \
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.size("ids") - 1))).withColumn("start", starts) \
        .groupBy(F.slice("ids", F.col("start"), F.col("size")).alias("ids")).agg(F.max("a").alias("longer"))
    lasting = phrases.join(covers, "ids", "left") \
        .filter(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))).drop("longer")
    scored = _scored(lasting, counts[0].select("ids", "n").union(phrases))

    spelt = scored.select("*", F.posexplode("ids").alias("place", "id")) \
        .join(frequent.select("id", "lang", "word"), "id").groupBy("ids", "lang", "a", "l", "r", "score") \
        .agg(F.concat_ws(" ", F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]))
             .alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return spelt.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(totals, "lang") \
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
