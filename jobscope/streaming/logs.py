"""Follow crawl logs: parsed lines and per-crawl progress, updated as log files arrive."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobscope.functions import snapshot_time
from jobscope.operators.logs import crawl_progress, parse_log_lines
from jobscope.schemas import LOG_LINES

STORED_LINES = ("file_name string, line_no int, ts timestamp_ntz, level string, message string, "
                "crawl_date date")
PROGRESS = "file_name string, page int, done int, total int, finished boolean, last_ts timestamp_ntz"


def log_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LOG_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


class LineAppender:
    """Per micro-batch: parse, drop lines already stored, append the rest by crawl date.

    The output table is its own deduplication state: a batch reads back only
    the (file, line) keys stored under the crawl dates it touches, so nothing
    is kept in stream state and a replayed batch appends nothing twice.
    """

    def __init__(self, output_dir: str):
        self.output_dir = output_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = parse_log_lines(batch).withColumn("crawl_date", F.to_date(snapshot_time(F.col("file_name"))))
        dates = [r.crawl_date for r in rows.select("crawl_date").distinct().collect()]
        if not dates:
            return
        try:
            stored = spark.read.schema(STORED_LINES).parquet(self.output_dir)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            stored = None
        if stored is not None:
            known = [d for d in dates if d is not None]
            on_dates = F.col("crawl_date").isin(known) if known else F.lit(False)
            if None in dates:
                on_dates = on_dates | F.col("crawl_date").isNull()
            keys = stored.filter(on_dates).select("file_name", "line_no")
            rows = rows.join(keys, ["file_name", "line_no"], "left_anti")
        rows.write.mode("append").partitionBy("crawl_date").parquet(self.output_dir)


def follow_run_logs(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every parsed log line once to ``output_dir`` (Parquet, by crawl date) as files land.

    Lines delivered twice, in one batch or across batches, are stored once;
    the checkpoint records which files were processed, so a restart resumes
    without loss or duplicates.
    """
    writer = (log_line_stream(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(LineAppender(output_dir)).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def follow_crawl_progress(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the new progress of every crawl whose log has grown; ``read_crawl_progress`` gives the current one.

    The aggregates ignore repeated lines, so no deduplication state is needed. A replayed
    micro-batch replaces its own folder.
    """
    lines = log_line_stream(spark, landing_dir, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/version={batch_id}")

    writer = (crawl_progress(parse_log_lines(lines, deduplicate=False)).writeStream.outputMode("update")
              .foreachBatch(publish).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_crawl_progress(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest progress row of every crawl."""
    newest = spark.read.schema(f"{PROGRESS}, version long").parquet(output_dir).groupBy("file_name").agg(
        F.max_by(F.struct("page", "done", "total", "finished", "last_ts"), "version").alias("progress"))
    return newest.select("file_name", "progress.*")
