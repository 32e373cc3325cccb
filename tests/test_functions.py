"""Column functions and small helpers on hand-made values."""

import datetime as dt

from pyspark.sql import functions as F

from jobscope.functions import (absolute_url, city_prefix, clean_text, detail_request, join_labels,
                                search_url, unicode_trim)
from jobscope.operators.aggregates import drop_blank, explode_labels
from jobscope.operators.ingest import union_batches
from jobscope.operators.reports import disclosed_salaries


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


def test_clean_text_and_trim(spark):
    assert _one(spark, clean_text(F.col("v")), "\n 3/01 \n") == "3/01"
    assert _one(spark, clean_text(F.col("v")), "　R&D\t公司  ") == "R&D\t公司"
    assert _one(spark, unicode_trim(F.col("v")), "\t a b 　") == "a b"
    assert _one(spark, clean_text(F.col("v")), None) is None


def test_urls(spark):
    assert _one(spark, absolute_url(F.col("v")), "//h.example/job/1?x") == "https://h.example/job/1?x"
    req = _one(spark, detail_request(F.col("v")), "https://h.example/job/ab?c?d")
    assert (req.job_id, req.url) == ("ab?c", "https://www.jobboard.example/api/job-detail/ab?c")
    none = _one(spark, detail_request(F.col("v")), "https://h.example/job/?x")
    assert (none.job_id, none.url) == (None, None)
    url = spark.createDataFrame([("資料 分析+/", 2)], "k string, p int").select(
        search_url(F.col("k"), F.col("p")).alias("u")).first().u
    assert url.endswith("q=%E8%B3%87%E6%96%99%20%E5%88%86%E6%9E%90%2B%2F&days=30&shift=day&sort=date&page=2")


def test_labels_and_prefix(spark):
    arr = spark.createDataFrame([([{"description": "A"}, {"description": "B"}], [])],
                                "a array<struct<description:string>>, b array<string>")
    row = arr.select(join_labels(F.col("a"), "description").alias("x"), join_labels(F.col("b")).alias("y")).first()
    assert (row.x, row.y) == ("A,B", "")
    assert _one(spark, city_prefix(F.col("v")), " 台北市信義區") == " 台北"
    assert _one(spark, city_prefix(F.col("v")), "新竹縣竹北市") == "新竹縣"


def test_explode_and_blank_rules(spark):
    df = spark.createDataFrame([("a,,b,",), ("",), ("x",)], "v string")
    assert [r.value for r in explode_labels(df, "v").collect()] == ["a", "", "b", "", "", "x"]
    assert [r.v for r in drop_blank(df, "v").collect()] == ["a,,b,", "x"]


def test_union_batches_aligns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "page int, title string")
    b = spark.createDataFrame([("y", 2, "extra")], "title string, page int, note string")
    rows = sorted(union_batches(a, b, a).collect(), key=lambda r: (r.page, r.note or ""))
    assert [(r.page, r.title, r.note) for r in rows] == [(1, "x", None), (1, "x", None), (2, "y", "extra")]


def test_disclosed_salaries(spark):
    df = spark.createDataFrame([("k", dt.datetime(2024, 1, 1), "A", 0), ("k", dt.datetime(2024, 1, 1), "B", 5),
                                ("k", dt.datetime(2024, 1, 1), "C", None)],
                               "keyword string, search_time timestamp_ntz, categories string, salary bigint")
    out = disclosed_salaries(df)
    assert out.columns == ["keyword", "search_time", "categories", "salary"]
    assert [r.categories for r in out.collect()] == ["B"]
