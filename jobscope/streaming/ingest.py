"""Ingest crawls continuously from landing folders of page and detail responses.

Responses arrive in any order, repeated and days late. Each micro-batch:

1. appends its raw rows to a bronze table partitioned by crawl date and batch
   id (a replayed batch overwrites its own folders, so replays add nothing);
2. derives the requested snapshots that received rows once more from all of
   their bronze rows (pick, cut, parse, join, clean) -- a late response changes
   its snapshot exactly as if it had come in order;
3. appends their postings, and then their catalog rows, as a new version
   numbered by the batch. Earlier files stay as they are.

Readers take each snapshot's newest version in the catalog, which may have zero
postings. Once every response has arrived they see the batch ingest's result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jobscope.operators.cleaning import clean_postings
from jobscope.operators.ingest import assemble_postings
from jobscope.schemas import CATALOG, CLEAN_POSTING_COLUMNS, DETAIL_FETCHES, PAGE_FETCHES, POSTING_COLUMNS
from jobscope.sources.responses import RESPONSES
from jobscope.sources.store import STORED_POSTINGS, crawl_dates, read_or_empty

K = ["keyword", "search_time"]
FETCH_COLUMNS = ["kind", "keyword", "search_time", "page", "job_id", "url", "attempt", "ok", "status",
                 "fetched_at", "body"]
VERSION = T.StructField("version", T.LongType())
POSTING_VERSIONS = T.StructType([*STORED_POSTINGS.fields, VERSION])
CATALOG_VERSIONS = T.StructType([*CATALOG.fields, T.StructField("search_date", T.DateType()), VERSION])


def response_stream(spark: SparkSession, pages_dir: str, details_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Both landing folders as one stream of fetch rows tagged with ``kind``."""
    def read(schema, path):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(path)

    pages = read(PAGE_FETCHES, pages_dir).select(
        F.lit("page").alias("kind"), *K, "page", F.lit(None).cast("string").alias("job_id"),
        "url", "attempt", "ok", "status", "fetched_at", "body")
    details = read(DETAIL_FETCHES, details_dir).select(
        F.lit("detail").alias("kind"), *K, F.lit(None).cast("int").alias("page"), "job_id",
        "url", "attempt", "ok", "status", "fetched_at", "body")
    return pages.unionByName(details)


def downloader_stream(spark: SparkSession, path: str, fmt: str = "json",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Downloader output (one record per attempt, pages and details mixed) as a stream."""
    reader = spark.readStream.schema(RESPONSES)
    if fmt == "json":
        reader = reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(path).select(*FETCH_COLUMNS)


class SnapshotIngest:
    """The per-micro-batch work of the streaming ingest, bound to its folders.

    ``read_searches`` is called in every micro-batch, so searches requested while the
    stream runs count too. A search is recorded before its responses arrive.
    """

    def __init__(self, read_searches: Callable[[SparkSession], DataFrame], output_root: str):
        self.read_searches, self.output_root = read_searches, output_root

    def _write(self, rows: DataFrame, table: str, version: str, batch_id: int) -> None:
        """Add ``rows`` by crawl date and batch; a replayed batch replaces only its own folders."""
        (rows.withColumn("search_date", F.to_date("search_time")).withColumn(version, F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("search_date", version).parquet(f"{self.output_root}/{table}"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._write(batch, "bronze", "batch_id", batch_id)
        # The crawl dates this micro-batch touches: a handful of values.
        dates = crawl_dates(batch)
        if not dates:
            return
        # Only the touched date folders are listed and read, however long the stream has run.
        bronze = f"{self.output_root}/bronze"
        seen = spark.read.option("basePath", bronze).parquet(*[f"{bronze}/search_date={d.isoformat()}" for d in dates])
        snapshots = (seen.filter(F.col("batch_id") == batch_id).select(*K).distinct()
                     .join(self.read_searches(spark), K, "left_semi"))
        touched = seen.join(snapshots, K, "left_semi")
        pages = touched.filter(F.col("kind") == "page").select(*[f.name for f in PAGE_FETCHES.fields])
        details = touched.filter(F.col("kind") == "detail").select(*[f.name for f in DETAIL_FETCHES.fields])
        clean = clean_postings(assemble_postings(pages, details).select(*POSTING_COLUMNS))
        self._write(clean.select(*CLEAN_POSTING_COLUMNS).repartitionByRange(*K).sortWithinPartitions(*K, "page", "pos"),
                    "postings", "version", batch_id)
        stored = (read_or_empty(spark, POSTING_VERSIONS, f"{self.output_root}/postings")
                  .filter(F.col("search_date").isin(dates) & (F.col("version") == batch_id))
                  .groupBy(*K).agg(F.count(F.lit(1)).alias("n_postings")))
        counted = pages.select(*K).distinct().join(stored, K, "left")
        self._write(counted.select(*K, F.coalesce("n_postings", F.lit(0)).cast("bigint").alias("n_postings")),
                    "catalog", "version", batch_id)


def stream_ingest_snapshots(spark: SparkSession, pages_dir: str | None, details_dir: str | None,
                            read_searches: Callable[[SparkSession], DataFrame], output_root: str,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None,
                            responses: DataFrame | None = None) -> StreamingQuery:
    """Start the streaming ingest; store, catalog, bronze and checkpoint live under ``output_root``.

    Reads the two landing folders, or a prepared stream of fetch rows given as
    ``responses`` (for example ``downloader_stream``).
    """
    sink = SnapshotIngest(read_searches, output_root)
    stream = responses if responses is not None else response_stream(spark, pages_dir, details_dir,
                                                                       max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{output_root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_streamed_catalog(spark: SparkSession, output_root: str) -> DataFrame:
    """The newest ``version`` of every snapshot and how many postings it has."""
    newest = read_or_empty(spark, CATALOG_VERSIONS, f"{output_root}/catalog").groupBy(*K).agg(
        F.max("version").alias("version"), F.max_by("n_postings", "version").alias("n_postings"))
    return newest.select(*K, "n_postings", "version")


def read_streamed_postings(spark: SparkSession, output_root: str) -> DataFrame:
    """The postings of every snapshot's newest version."""
    return read_or_empty(spark, POSTING_VERSIONS, f"{output_root}/postings").join(
        read_streamed_catalog(spark, output_root), [*K, "version"], "left_semi").select(*CLEAN_POSTING_COLUMNS)
