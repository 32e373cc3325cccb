"""Alert when a running crawl's log falls silent.

Time is told by the logs themselves: the latest line of any log is now. A micro-batch looks again at the logs that it
brought lines of, and at those whose last line has become too old by it, so an alert needs no further line of the
silent log. Late lines can end, split or take back a silence, which is published as a change.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobscope.functions import ntz_literal, snapshot_time
from jobscope.operators.logs import parse_log_lines, silences
from jobscope.streaming.logs import log_line_stream

LINES = "file_name string, line_no int, ts timestamp_ntz, message string, version long, crawl_date date"
CHANGES = ("file_name string, silent_since timestamp_ntz, resumed_at timestamp_ntz, last_message string, "
           "withdrawn boolean, version long")
CLOCK = "now timestamp_ntz, version long"
KEY = ["file_name", "silent_since"]


def _before(spark: SparkSession, folder: str, schema: str, version: int | None) -> DataFrame:
    """What earlier micro-batches wrote; nothing if there was none."""
    try:
        rows = spark.read.schema(schema).parquet(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return rows if version is None else rows.filter(F.col("version") < version)


def read_stalled_crawls(spark: SparkSession, output_dir: str, before: int | None = None) -> DataFrame:
    """The silences known now, each once in its latest form."""
    latest = _before(spark, f"{output_dir}/changes", CHANGES, before).groupBy(*KEY).agg(
        F.max_by(F.struct("resumed_at", "last_message", "withdrawn"), "version").alias("_last"))
    return latest.filter(~F.col("_last.withdrawn")).select(*KEY, "_last.resumed_at", "_last.last_message")


class StallWatcher:
    """Per micro-batch: store its lines, then publish the silences that are new, changed or taken back.

    Every write goes to a folder of the batch's own number and only earlier numbers are read, so a batch that runs
    again after a crash replaces its own output and repeats no alert. Logs are stored by crawl date, and only the
    dates of the logs looked at are read.
    """

    def __init__(self, output_dir: str, limit_seconds: int):
        self.output_dir, self.limit = output_dir, limit_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, out = batch.sparkSession, self.output_dir
        parse_log_lines(batch, deduplicate=False).filter("ts IS NOT NULL") \
            .select("file_name", "line_no", "ts", "message", F.to_date(snapshot_time(F.col("file_name"))).alias("crawl_date")) \
            .write.mode("overwrite").partitionBy("crawl_date").parquet(f"{out}/lines/version={batch_id}")
        lines = _before(spark, f"{out}/lines", LINES, batch_id + 1)
        arrived = lines.filter(F.col("version") == batch_id)
        earlier = _before(spark, f"{out}/clock", CLOCK, batch_id).agg(F.max("now")).first()[0]
        now = max(filter(None, (earlier, arrived.agg(F.max("ts")).first()[0])), default=None)
        if now is None:
            return

        limit = F.expr(f"INTERVAL {self.limit} SECONDS")
        grown_old = F.col("ts") < ntz_literal(now) - limit
        if earlier is not None:
            grown_old &= F.col("ts") >= ntz_literal(earlier) - limit
        logs = arrived.select("file_name", "crawl_date").union(
            lines.filter(grown_old).select("file_name", "crawl_date")).distinct().checkpoint()
        dates = [row.crawl_date for row in logs.select("crawl_date").distinct().collect()]
        dated = F.col("crawl_date").isin([d for d in dates if d]) | (F.col("crawl_date").isNull() & F.lit(None in dates))
        found = silences(lines.filter(dated).join(logs.select("file_name"), "file_name", "left_semi"), ntz_literal(now), self.limit)

        known = read_stalled_crawls(spark, out, before=batch_id).join(logs.select("file_name"), "file_name", "left_semi")
        same = [F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}")) for name in (*KEY, "resumed_at", "last_message")]
        changed = found.alias("a").join(known.alias("b"), same, "left_anti").withColumn("withdrawn", F.lit(False))
        gone = known.join(found, KEY, "left_anti").withColumn("withdrawn", F.lit(True))
        changed.unionByName(gone).write.mode("overwrite").parquet(f"{out}/changes/version={batch_id}")
        spark.range(1).select(ntz_literal(now).alias("now")).write.mode("overwrite").parquet(f"{out}/clock/version={batch_id}")


def follow_stalled_crawls(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                          limit_seconds: int = 600, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish silences of more than ``limit_seconds`` under ``output_dir/changes`` as log files land."""
    writer = log_line_stream(spark, landing_dir, max_files_per_trigger).writeStream \
        .foreachBatch(StallWatcher(output_dir, limit_seconds)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
