"""Reposted vacancies: other-conditions texts that differ only slightly.

Texts are sets of two-character sequences. MinHash bands bring similar texts into shared buckets, where
the exact similarity of the texts decides; texts connected by links form a group. Bands are made of many
hashes, so that texts which merely use the same phrases seldom share a bucket.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.operators import linking
from jobscope.operators.cleaning import drop_ads
from jobscope.operators.linking import connected_in_groups, linked_members
from jobscope.sources.python_tasks import ship_with_tasks

ship_with_tasks(linking)
ship_with_tasks(sys.modules[__name__])

BANDS, BAND_HASHES = 30, 7  # at similarity 0.8 one pair in 1,200 shares no band
BLOCK = 1024
_FACTORS = np.random.default_rng(0).integers(0, 2 ** 63, BANDS * BAND_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def character_pairs(text: Column) -> Column:
    """The distinct two-character sequences of a text, white space left out."""
    chars = F.split(F.regexp_replace(text, r"(?U)\s+", ""), "", -1)
    return F.array_distinct(F.zip_with(F.slice(chars, F.lit(1), F.greatest(F.size(chars) - 1, F.lit(0))),
                                       F.slice(chars, F.lit(2), F.size(chars)), lambda a, b: F.concat(a, b)))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per band for each text: of the smallest hashes that its pairs have under the band's functions."""
    for batch in batches:
        offsets = batch.column("pairs").offsets.to_numpy()
        pairs = batch.column("pairs").flatten().to_numpy().view(np.uint64)
        bands = np.zeros((batch.num_rows, BANDS), np.uint64)
        for i, factor in enumerate(_FACTORS if batch.num_rows else ()):
            least = np.minimum.reduceat(pairs * factor, offsets[:-1] - offsets[0])
            band = bands[:, i // BAND_HASHES]
            band[:] = (band ^ (least >> np.uint64(29)) ^ least) * _FACTORS[0] + np.uint64(i)
        yield pa.record_batch({"id": batch.column("id"), "bands": pa.ListArray.from_arrays(
            np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel())})


def _links(similarity: float):
    def linked(rows: pa.Table) -> pa.RecordBatch:
        """Links between texts of the same place that share enough of their pairs."""
        ids, place = rows.column("id").to_numpy(), rows.column("place").to_numpy()
        lists = rows.column("pairs").combine_chunks()
        pair = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        sizes, own, found = np.diff(ends), np.zeros(len(pair), bool), []
        starts = np.flatnonzero(np.diff(place, prepend=place[0] - 1))
        for first, end in zip(starts, np.append(starts[1:], len(place))):
            pairs, begin, size = pair[ends[first]:ends[end]], ends[first:end] - ends[first], sizes[first:end]

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                mine = pairs[begin[i]:begin[i] + size[i]]
                own[mine] = True
                shared = np.add.reduceat(own[pairs], begin, dtype=np.int64)[others]
                own[mine] = False
                return shared >= similarity * (size[i] + size[others] - shared) - 1e-9

            found += [(ids[first + a], ids[first + b]) for a, b in linked_members(end - first, similar)]
        return pa.record_batch({"a": pa.array([a for a, _ in found], pa.int64()),
                                "b": pa.array([b for _, b in found], pa.int64())})

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by place; the last place of a batch may go on in the next."""
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            place = rows.column("place").to_numpy()
            whole = int(np.searchsorted(place, place[-1])) if len(place) else 0
            if whole:
                yield linked(rows.slice(0, whole))
            rest = rows.slice(whole)
        if rest is not None and rest.num_rows:
            yield linked(rest)

    return links


def group_reposts(postings: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Every distinct other-conditions text with its number of postings and the smallest text of its group.

    Ads are left out and copies of a card count once. Texts of fewer than two characters stay alone.
    """
    texts = (drop_ads(postings).filter(F.col("other_conditions").isNotNull())
             .dropDuplicates(["keyword", "search_time", "page", "pos"])
             .groupBy("other_conditions").agg(F.count(F.lit(1)).alias("n_postings"))
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    paired = texts.select("id", F.transform(character_pairs(F.col("other_conditions")), lambda p: F.xxhash64(p))
                          .alias("pairs")).filter(F.size("pairs") > 0).checkpoint()
    banded = paired.mapInArrow(_bands, "id long, bands array<long>").checkpoint()

    def alike(blocks: DataFrame) -> DataFrame:
        return blocks.select("id", F.xxhash64("bucket", "block").alias("place")).join(paired, "id") \
            .repartition("place").sortWithinPartitions("place").mapInArrow(_links(similarity), "a long, b long").distinct()

    groups = connected_in_groups(banded.select("id", F.explode("bands").alias("bucket")), "id", "bucket", BLOCK, alike)
    grouped = texts.join(groups, texts["id"] == groups["node"], "left") \
        .select("other_conditions", "n_postings", F.coalesce("component", "id").alias("component"))
    first = grouped.groupBy("component").agg(F.min("other_conditions").alias("group_text"))
    return grouped.join(first, "component").select("other_conditions", "group_text", "n_postings")
