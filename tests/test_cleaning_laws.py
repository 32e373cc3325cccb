"""Laws of the cleaning job on the real tables: idempotence, independence, partition invariance."""

import os

from pyspark.sql import functions as F

from jobscope.operators import cleaning
from jobscope.schemas import POSTING_COLUMNS
from jobscope.sources.tables import read_table
from tests.conftest import data_root


def _raw(spark, folder="sf0.01"):
    return read_table(spark, os.path.join(data_root(), folder), "postings_raw")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_cleaning_is_idempotent(spark):
    once = cleaning.clean_postings(_raw(spark, "odd"))
    twice = cleaning.clean_postings(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_snapshots_clean_independently(spark):
    raw = _raw(spark)
    all_at_once = cleaning.clean_postings(raw).filter(F.col("keyword") == "python")
    alone = cleaning.clean_postings(raw.filter(F.col("keyword") == "python"))
    assert _sorted(all_at_once) == _sorted(alone)


def test_result_does_not_depend_on_partitioning(spark):
    raw = _raw(spark, "odd")
    base = cleaning.clean_postings(raw)
    shuffled = cleaning.clean_postings(raw.repartition(7, "title"))
    assert _sorted(base) == _sorted(shuffled)


def test_funnel_never_rises_and_final_matches_clean(spark):
    raw = _raw(spark, "odd")
    funnel = cleaning.cleaning_funnel(raw).collect()
    for r in funnel:
        assert r.raw >= r.no_ads >= r.deduplicated >= r.full_time >= r.domestic >= r.final
    finals = {(r.keyword, r.search_time): r.final for r in funnel}
    counts = {(r.keyword, r.search_time): r["count"]
              for r in cleaning.clean_postings(raw).groupBy("keyword", "search_time").count().collect()}
    assert {k: v for k, v in finals.items() if v} == counts


def test_filters_are_idempotent(spark):
    raw = _raw(spark, "odd").select(*POSTING_COLUMNS)
    for op in (cleaning.drop_ads, cleaning.drop_part_time, cleaning.drop_hourly,
               cleaning.keep_domestic, cleaning.drop_annual):
        once = op(raw)
        assert op(once).count() == once.count()
