"""Group documents whose texts are nearly the same.

Texts are compared as multisets of five-word shingles, by weighted Jaccard similarity: the
shared occurrences divided by all. BagMinHash makes a signature whose slots agree between two
texts with just that probability: points of Poisson processes fall on each shingle's weight,
level by level (0-1, 1-2, 2-4, ...), and each slot keeps its earliest point among those within
the shingle's count.

Exact copies are merged first. Documents that share a band of slots are candidates; where
whole signatures agree well enough, they join a cluster. In each cluster the true multiset
overlap of every pair that is not yet connected decides. Buckets and clusters of any size are
compared in blocks of limited size: first in random ones, in proportion to the group, then, where
a group did not become one class, what is outside its largest class with all the rest.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.text import words
from jobscope.operators import linking
from jobscope.operators.linking import connected_in_groups, linked_members
from jobscope.session import shared_dir
from jobscope.sources.python_tasks import ship_with_tasks

ship_with_tasks(linking)
ship_with_tasks(sys.modules[__name__])

SHINGLE = 5
BAND_SLOTS = 4
BANDS = 20
SLOTS = BAND_SLOTS * BANDS
BATCH_WORDS = 400_000
BUCKET_BLOCK = 4096
CLUSTER_BLOCK = 512
BROADCAST_ROWS = 200_000  # of 40 bytes
COPY_PARTS = 64  # copies of one text are spread over so many join keys
# At similarity 0.8 fewer than 48 of 80 slots agree once in 100,000 pairs.
AGREEING_SLOTS = 0.6

_STEP, _MIX1, _MIX2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def scramble(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit number."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def shingles(word_hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle. A text of fewer than five words is one shingle; one without words has none."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(text))  # words from here to the text's end
    hashes = np.zeros(len(text), np.uint64)
    for i in range(SHINGLE):
        following = np.zeros(len(text), np.uint64)
        following[:len(text) - i] = word_hashes[i:].view(np.uint64)
        hashes = np.where(left > i, scramble(hashes ^ following), hashes)
    first = left == np.repeat(lengths, lengths)
    whole = (left >= SHINGLE) | first
    return text[whole], hashes[whole]


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """BagMinHash: for each text and slot the earliest Poisson point; infinity where a text has no elements."""
    earliest = np.full(n_texts * SLOTS, np.inf)
    total = np.bincount(text, weights=weight, minlength=n_texts)
    levels = 1 + np.ceil(np.log2(weight)).astype(np.int64)
    entry = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(low, 1)
    owner, count = text[entry], weight[entry]
    seed = scramble(element[entry] + level.astype(np.uint64) * _MIX1)
    # So many points fill every slot of 98 in 100 texts; the others go on for twice as long.
    horizon = SLOTS * (math.log(SLOTS) + 4) / np.maximum(total, 1)
    while len(owner):
        at, now, turn = np.arange(len(owner)), np.zeros(len(owner)), 0
        while len(at):
            turn += 1
            drawn = scramble(seed[at] + np.uint64(turn * int(_STEP) % 2 ** 64))
            now = now - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / width[at]
            within = now <= horizon[owner[at]]
            at, now, place = at[within], now[within], scramble(drawn[within])
            inside = low[at] + (place >> np.uint64(32)).astype(np.int64) % width[at] < count[at]
            slot = (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % SLOTS
            np.minimum.at(earliest, (owner[at] * SLOTS + slot)[inside], now[inside])
        unfilled = np.isinf(earliest).reshape(n_texts, SLOTS).any(axis=1)
        horizon = horizon * 2
        again = unfilled[owner]
        owner, seed, width, low, count = owner[again], seed[again], width[again], low[again], count[again]
    return earliest.reshape(n_texts, SLOTS)


def _counted(text: np.ndarray, element: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of each text and how often they occur."""
    order = np.lexsort((element, text))
    text, element = text[order], element[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (element[1:] != element[:-1])
    starts = np.flatnonzero(new)
    return text[starts], element[starts], np.diff(np.append(starts, len(text)))


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``bands``, one hash per band, and ``slots``, one byte per slot, to documents with word hashes."""
    for batch in batches:
        sizes = np.diff(batch.column("words").offsets.to_numpy())
        part = np.cumsum(sizes) // BATCH_WORDS
        for start in np.flatnonzero(np.diff(part, prepend=-1)):
            rows = batch.slice(start, np.searchsorted(part, part[start], side="right") - start)
            hashes, lengths = _lists(rows.column("words"))
            found = signatures(*_counted(*shingles(hashes, lengths)), len(lengths))
            slots = scramble(found.view(np.uint64))
            band = np.zeros((len(lengths), BANDS), np.uint64)
            for i in range(BAND_SLOTS):
                band = scramble(band ^ slots[:, i::BAND_SLOTS])
            band = scramble(band ^ np.arange(BANDS, dtype=np.uint64))
            yield pa.record_batch({
                **{name: rows.column(name) for name in ("doc_id", "copy", "copy2")},
                "bands": pa.ListArray.from_arrays(np.arange(0, band.size + 1, BANDS, dtype=np.int32),
                                                  band.view(np.int64).ravel()),
                "slots": pa.array([row.tobytes() for row in slots.astype(np.uint8)], pa.binary())})


def _alike_in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the documents of a bucket whose signatures agree in enough slots."""
    for batch in batches:
        ids, sizes = _lists(batch.column("ids"))
        slots = np.frombuffer(b"".join(batch.column("slots").flatten().to_pylist()), np.uint8).reshape(-1, SLOTS)
        links, first = [], 0
        for size in sizes:
            order = first + np.argsort(ids[first:first + size])  # buckets of the same documents then give the same links
            own, named = slots[order], ids[order]
            agree = lambda i, others: (own[others] == own[i]).mean(axis=1) >= AGREEING_SLOTS
            links += [(named[a], named[b]) for a, b in linked_members(size, agree)]
            first += size
        yield pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()),
                               "b": pa.array([b for _, b in links], pa.int64())})


def _verify(similarity: float):
    def verify(cluster: pd.DataFrame) -> pd.DataFrame:
        """Links between documents of which the multiset overlap is large enough."""
        lengths = cluster["words"].map(len).to_numpy()
        text, element, count = _counted(*shingles(np.concatenate(cluster["words"].to_numpy()), lengths))
        # The n-th occurrence of a shingle matches the n-th one elsewhere: multisets become sets.
        entry = np.repeat(np.arange(len(text)), count)
        nth = np.arange(len(entry)) - np.repeat(np.cumsum(count) - count, count)
        owner, unit = text[entry], np.unique(scramble(element[entry] ^ nth.astype(np.uint64)), return_inverse=True)[1]
        size = np.bincount(owner, minlength=len(lengths))
        by_unit = np.argsort(unit, kind="stable")
        holders, unit_start = owner[by_unit], np.append(0, np.cumsum(np.bincount(unit)))
        text_start = np.append(0, np.cumsum(size))

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            own = unit[text_start[i]:text_start[i + 1]]
            n = unit_start[own + 1] - unit_start[own]
            places = np.repeat(unit_start[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared = np.bincount(holders[places], minlength=len(size))[others]
            return shared >= similarity * (size[i] + size[others] - shared) - 1e-9

        ids = cluster["doc_id"].to_numpy()
        links = [(ids[a], ids[b]) for a, b in linked_members(len(ids), similar)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return verify


def _hashed_words(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``class_id``: the smallest id among the documents it is connected to by near-equal texts.

    Two documents are linked if their shingle similarity is at least ``similarity`` (0.8 or more); classes are the
    connected groups. Texts that are equal as strings always share a class, except that NULL texts and texts without
    words stay alone. Ids are long integers that tell documents apart; rows repeating an id come out once, NULL ids not
    at all. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("doc_id IS NOT NULL")
    signed = rows.select("doc_id", F.xxhash64("text").alias("copy"), F.xxhash64(F.lit(1), "text").alias("copy2"),
                         F.coalesce(_hashed_words(F.col("text")), F.array().cast("array<long>")).alias("words")) \
        .filter(F.size("words") > 0) \
        .mapInArrow(_sign, "doc_id long, copy long, copy2 long, bands array<long>, slots binary").checkpoint()
    parted = signed.select("doc_id", "copy", "copy2", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).alias("part"))
    firsts = parted.groupBy("copy", "copy2", "part").agg(F.min("doc_id").alias("first")) \
        .withColumn("first", F.min("first").over(Window.partitionBy("copy", "copy2")))
    copies = parted.join(firsts, ["copy", "copy2", "part"]).select("doc_id", "first").checkpoint()

    banded = signed.join(copies.filter("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi") \
        .select("doc_id", "slots", F.explode("bands").alias("bucket"))

    def alike(blocks: DataFrame) -> DataFrame:
        return blocks.groupBy("bucket", "block").agg(F.collect_list(F.struct("doc_id", "slots")).alias("members")) \
            .select(F.col("members.doc_id").alias("ids"), F.col("members.slots").alias("slots")) \
            .mapInArrow(_alike_in_buckets, "a long, b long").distinct()

    def equal(blocks: DataFrame) -> DataFrame:
        blocks = blocks.select("component", "block", "doc_id").checkpoint()
        if blocks.count() <= BROADCAST_ROWS:  # texts need not move to be joined then
            blocks = F.broadcast(blocks)
        compared = rows.join(blocks, "doc_id").select("component", "block", "doc_id",
                                                      _hashed_words(F.col("text")).alias("words"))
        return compared.groupBy("component", "block").applyInPandas(_verify(similarity), "a long, b long").distinct()

    clusters = connected_in_groups(banded, "doc_id", "bucket", BUCKET_BLOCK, alike).withColumnRenamed("node", "doc_id")
    classes = connected_in_groups(clusters, "doc_id", "component", CLUSTER_BLOCK, equal)
    found = copies.join(classes, copies["first"] == classes["node"], "left") \
        .select("doc_id", F.coalesce("component", "first").alias("class_id"))
    alone = rows.select("doc_id", F.col("doc_id").alias("class_id"))
    return alone.union(found).groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
