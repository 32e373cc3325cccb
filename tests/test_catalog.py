"""Catalog listing, labels, run ids and the distributed global rank."""

import datetime as dt
import random

from pyspark.sql import functions as F

from jobscope.functions import parse_snapshot_label, snapshot_label, snapshot_time
from jobscope.operators import catalog, ordering
from jobscope.operators.ingest import search_requests


def test_global_rank_matches_sorted_position(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = [(f"k{rnd.randint(0, 30)}", base + dt.timedelta(hours=rnd.randint(0, 300)), i) for i in range(700)]
    rows = list({(k, t): (k, t, n) for k, t, n in rows}.values())
    df = spark.createDataFrame(rows, "keyword string, search_time timestamp_ntz, n_postings bigint").repartition(5)
    expected = sorted(rows, key=lambda r: (-r[1].timestamp(), r[0]))
    for ranked in (ordering.global_rank(df, [F.col("search_time").desc(), F.col("keyword").asc()]),
                   ordering.rank_by_day(df, [], "search_time", ["keyword"], alias="rank", newest_first=True)):
        got = sorted(ranked.collect(), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, len(rows) + 1))
        assert [(r.keyword, r.search_time) for r in got] == [(k, t) for k, t, _ in expected]


def test_latest_snapshot_ties_to_smallest_keyword(spark):
    t = dt.datetime(2024, 5, 1, 8, 0)
    df = spark.createDataFrame([("b", t, 3), ("a", t, 0), ("c", t - dt.timedelta(1), 9)],
                               "keyword string, search_time timestamp_ntz, n_postings bigint")
    row = catalog.latest_snapshot(df).collect()[0]
    assert (row.keyword, row.label) == ("a", "a - 2024-05-01 08:00:00 - 0筆職缺")


def test_label_round_trip_with_separators(spark):
    t = dt.datetime(2024, 10, 30, 21, 55, 0)
    keywords = ["data_eng - ETL", " - ", "  ", "a - 2024-01-01 00:00:00 - 3筆職缺", "UI/UX"]
    df = spark.createDataFrame([(k, t, i) for i, k in enumerate(keywords)],
                               "keyword string, search_time timestamp_ntz, n bigint")
    out = df.select("keyword", "search_time", "n", parse_snapshot_label(
        snapshot_label(F.col("keyword"), F.col("search_time"), F.col("n"))).alias("p")).collect()
    for r in out:
        assert (r.p.keyword, r.p.search_time, r.p.n) == (r.keyword, r.search_time, r.n)


def test_snapshot_time_from_run_id(spark):
    df = spark.createDataFrame([("data_eng - ETL_1730325300.txt",), ("x_12a.txt",), ("_1711117200.txt",)], "run_id string")
    out = {r.run_id: r.t for r in df.select("run_id", snapshot_time(F.col("run_id")).alias("t")).collect()}
    assert out["data_eng - ETL_1730325300.txt"] == dt.datetime(2024, 10, 30, 21, 55, 0)
    assert out["x_12a.txt"] is None
    assert out["_1711117200.txt"] == dt.datetime(2024, 3, 22, 14, 20, 0)


def test_rank_by_day_and_previous_with_a_hot_group(spark):
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    # One keyword holds most rows, as a dominant search term would.
    keys = {("hot" if rnd.random() < 0.7 else f"k{rnd.randint(0, 9)}", base + dt.timedelta(minutes=rnd.randint(0, 10**5)))
            for _ in range(1500)}
    df = spark.createDataFrame(sorted(keys), "keyword string, search_time timestamp_ntz").repartition(6)
    got = {(r.keyword, r.search_time): r.seq for r in ordering.rank_by_day(df, ["keyword"], "search_time").collect()}
    prev = {(r.keyword, r.search_time): r.prev for r in
            ordering.with_previous(df, ["keyword"], "search_time", "prev").collect()}
    _check_sequence(keys, got, prev)


def test_label_ignores_the_session_time_zone(spark):
    t = dt.datetime(2024, 3, 10, 2, 30)  # an hour that New York skips
    df = spark.createDataFrame([("k", t, 1)], "keyword string, search_time timestamp_ntz, n bigint")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        label = df.select(snapshot_label(F.col("keyword"), F.col("search_time"), F.col("n"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert label == "k - 2024-03-10 02:30:00 - 1筆職缺"


def test_no_requests_without_pages(spark):
    t = dt.datetime(2024, 3, 10)
    df = spark.createDataFrame([("a", "k", t, 0), ("b", "k", t, None), ("c", "k", t, 2)],
                               "run_id string, keyword string, search_time timestamp_ntz, max_page int")
    assert [(r.run_id, r.page) for r in search_requests(df).orderBy("page").collect()] == [("c", 1), ("c", 2)]


def _check_sequence(keys, got, prev):
    by_group = {}
    for k, t in sorted(keys):
        by_group.setdefault(k, []).append(t)
    for k, times in by_group.items():
        for i, t in enumerate(times):
            assert got[(k, t)] == i + 1
            assert prev[(k, t)] == (times[i - 1] if i else None)


def test_times_do_not_depend_on_the_session_time_zone(spark):
    from jobscope.functions import wall_clock
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("k_1710054600.txt", "2024-03-10 02:30:00")], "run_id string, t string")
        row = df.select(snapshot_time(F.col("run_id")).alias("a"), wall_clock(F.col("t")).alias("b")).first()
        assert row.a == dt.datetime(2024, 3, 10, 7, 10, 0)
        assert row.b == dt.datetime(2024, 3, 10, 2, 30, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_labels_of_every_crawl_decode_to_the_crawl(spark):
    import os
    from jobscope.plans import catalog as catalog_jobs
    from tests.conftest import data_root
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root(), folder)
        searches = {r.run_id: r for r in spark.read.parquet(os.path.join(tables, "searches.parquet")).collect()}
        rows = catalog_jobs.parse_snapshot_label(spark, tables).collect()
        assert len(rows) == sum(1 for r in searches.values() if r.keyword != "")
        for r in rows:
            s = searches[r.run_id]
            assert (r.keyword, r.search_time, r.n) == (s.keyword, s.search_time, s.max_page or 0)
