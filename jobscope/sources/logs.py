"""Run log files (one text file per crawl, named ``<keyword>_<epoch>.txt``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, value) from a folder of log files.

    Each file is one crawl's log, small and bounded by the crawl, so it is read
    whole and split into numbered lines (1-based) inside its task.
    """
    # File names arrive URI-encoded; a literal '+' must survive the decoding.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    files = spark.read.text(path, wholetext=True).select(name.alias("file_name"), "value")
    lines = files.select("file_name", F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n"))
                         .alias("_i", "_line"))
    return lines.select("file_name", (F.col("_i") + 1).cast("int").alias("line_no"),
                        F.col("_line").alias("value"))
