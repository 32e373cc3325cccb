"""Downloaded responses as written by a downloader: one record per attempt, pages and details mixed.

A downloader appends JSON lines (or Parquet files) with the request kind
(``page`` or ``detail``), the snapshot key, the page number or job id, the
attempt and its outcome. They are read with a declared schema (no inference
pass over the folder) and split into the page and detail fetch tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.schemas import DETAIL_FETCHES, PAGE_FETCHES

RESPONSES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("search_time", T.TimestampNTZType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def read_responses(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """All response records under ``path`` (``json`` lines or ``parquet``)."""
    reader = spark.read.schema(RESPONSES)
    if fmt == "json":
        reader = reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    return getattr(reader, fmt)(path)


def split_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(page_fetches, detail_fetches) with the fetch tables' columns."""
    pages = responses.filter(F.col("kind") == "page").select(*[f.name for f in PAGE_FETCHES.fields])
    details = responses.filter(F.col("kind") == "detail").select(*[f.name for f in DETAIL_FETCHES.fields])
    return pages, details


def write_responses(page_fetches: DataFrame, detail_fetches: DataFrame, path: str, fmt: str = "json") -> None:
    """Write fetch tables in the downloader's one-record-per-attempt layout."""
    pages = page_fetches.select(F.lit("page").alias("kind"), *[f.name for f in PAGE_FETCHES.fields])
    details = detail_fetches.select(F.lit("detail").alias("kind"), *[f.name for f in DETAIL_FETCHES.fields])
    both = pages.unionByName(details, allowMissingColumns=True).select(*[f.name for f in RESPONSES.fields])
    writer = both.write.mode("errorifexists")
    if fmt == "json":
        writer = writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    getattr(writer, fmt)(path)
