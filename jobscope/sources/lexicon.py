"""Word lists kept as text files: one term per line (user terms, stop words)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lexicon_files(spark: SparkSession, user_path: str | None = None,
                       stop_path: str | None = None) -> DataFrame:
    """(list, line_no, line) rows from word-list files, as in the lexicon_lines table.

    Each file is a small list read whole and split into numbered lines; feed
    the result to ``operators.text.read_lexicon`` to clean and deduplicate it.
    """
    parts = []
    for name, path in (("user", user_path), ("stop", stop_path)):
        if path is None:
            continue
        text = spark.read.text(path, wholetext=True)
        lines = text.select(F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("_i", "line"))
        parts.append(lines.select(F.lit(name).alias("list"), (F.col("_i") + 1).cast("int").alias("line_no"), "line"))
    if not parts:
        return spark.createDataFrame([], "list string, line_no int, line string")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
