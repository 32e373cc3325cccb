"""Crawl run logs: parsing lines, live progress and failure counts per log file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.labels import wall_clock

# '[yyyy-MM-dd HH:mm:ss LEVEL   ] message'; the level is padded with spaces.
LINE_PATTERN = r"(?s)^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([A-Za-z]+) *\] (.*)$"
PROGRESS_PATTERN = r"^page (\d+): (\d+) / (\d+)$"
REQUEST_MARKER = "POST"                 # web-server access lines, not crawl messages
FINISHED = "finished"
ENDED_EARLY = "no more results, stopping"
RETRY_PREFIX = "download failed"


def parse_line(value: Column) -> list[Column]:
    """[ts, level, message] of one line; lines of another form give NULL ts and level."""
    matches = value.rlike(LINE_PATTERN)
    ts_text = F.regexp_extract(value, LINE_PATTERN, 1)
    ts = wall_clock(ts_text)
    return [F.when(matches, ts).alias("ts"),
            F.when(matches, F.regexp_extract(value, LINE_PATTERN, 2)).alias("level"),
            F.when(matches, F.regexp_extract(value, LINE_PATTERN, 3)).otherwise(value).alias("message")]


def parse_log_lines(lines: DataFrame, deduplicate: bool = True, exclude: str | None = REQUEST_MARKER) -> DataFrame:
    """(file_name, line_no, ts, level, message) without web-server request lines.

    Lines delivered twice share (file_name, line_no) and are kept once. Lines
    containing ``exclude`` are dropped; the test is case-sensitive, so a
    lower-case 'post' stays.
    """
    rows = lines.dropDuplicates(["file_name", "line_no"]) if deduplicate else lines
    if exclude:
        rows = rows.filter(~F.col("value").contains(exclude))
    return rows.select("file_name", "line_no", *parse_line(F.col("value")))


def _progress_struct() -> Column:
    is_progress = F.col("message").rlike(PROGRESS_PATTERN)
    part = lambda i: F.regexp_extract("message", PROGRESS_PATTERN, i).try_cast("int")
    return F.when(is_progress, F.struct(F.col("line_no").alias("line_no"), part(1).alias("page"),
                                        part(2).alias("done"), part(3).alias("total")))


def crawl_progress(parsed: DataFrame) -> DataFrame:
    """Per log file: the last progress line's page, done and total, whether it finished, last time.

    Every aggregate here (max, bool_or) ignores repeated rows, so the same
    aggregation also runs incrementally over a stream of lines.
    """
    agg = parsed.groupBy("file_name").agg(
        F.max(_progress_struct()).alias("_last"),
        F.coalesce(F.bool_or(F.col("message") == FINISHED), F.lit(False)).alias("finished"),
        F.max("ts").alias("last_ts"))
    return agg.select("file_name", F.col("_last.page").alias("page"), F.col("_last.done").alias("done"),
                      F.col("_last.total").alias("total"), "finished", "last_ts")


def crawl_failures(parsed: DataFrame) -> DataFrame:
    """Per log file: retries, warnings, errors, unparsed lines, finished and ended-early flags."""
    return parsed.groupBy("file_name").agg(
        F.count_if(F.col("message").startswith(RETRY_PREFIX)).alias("retries"),
        F.count_if(F.col("level") == "WARNING").alias("warnings"),
        F.count_if(F.col("level") == "ERROR").alias("errors"),
        F.count_if(F.col("level").isNull()).alias("unparsed"),
        F.coalesce(F.bool_or(F.col("message") == FINISHED), F.lit(False)).alias("finished"),
        F.coalesce(F.bool_or(F.col("message") == ENDED_EARLY), F.lit(False)).alias("ended_early"))


def silences(parsed: DataFrame, now: Column, limit_seconds: int = 600) -> DataFrame:
    """Times at which a log fell silent for longer than the limit before its crawl had finished.

    A silence lasts from one time of a log to its next one (``resumed_at``), or goes on at ``now``, the latest time of
    all logs. ``last_message`` is the one of the last line before it. Repeated lines change nothing.
    """
    timed = parsed.filter(F.col("ts").isNotNull())
    times = timed.groupBy("file_name", F.col("ts").alias("silent_since")).agg(
        F.max(F.struct("line_no", "message"))["message"].alias("last_message"),
        F.bool_or(F.col("message").eqNullSafe(FINISHED)).alias("_finished"))
    in_time = Window.partitionBy("file_name").orderBy("silent_since")
    seconds = lambda time: F.unix_micros(time.cast("timestamp")) / 1_000_000
    return (times.withColumn("resumed_at", F.lead("silent_since").over(in_time))
                 .withColumn("_finished", F.max("_finished").over(in_time))
                 .filter(~F.col("_finished") & (seconds(F.coalesce("resumed_at", now)) - seconds(F.col("silent_since"))
                                                > limit_seconds))
                 .select("file_name", "silent_since", "resumed_at", "last_message"))
