"""Grouped counts, shares, supported means and per-group top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope import SNAPSHOT_KEY
from jobscope.functions import percent
from jobscope.operators.ordering import global_rank


def explode_labels(df: DataFrame, col: str, sep: str = ",", alias: str = "value") -> DataFrame:
    """One row per item of a ``sep``-joined list; items are not trimmed or deduplicated.

    The empty string gives one '' item, and a trailing separator gives a
    trailing '' item.
    """
    return df.withColumn(alias, F.explode(F.split(F.col(col), _regex_literal(sep), -1)))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def drop_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose whole value of ``col`` is the empty string (before any splitting)."""
    return df.filter(F.col(col) != "")


def share_of_total(df: DataFrame, col: str = "n", by=SNAPSHOT_KEY, alias: str = "pct") -> DataFrame:
    """Each row's percent of its group's total of ``col``.

    Used only on aggregated rows, where groups are one row per distinct value. With ``by=()`` the
    total is a one-row aggregate, so the rows stay where they are.
    """
    total = F.sum(col).over(Window.partitionBy(*by)) if by else df.agg(F.sum(col)).scalar()
    return df.withColumn(alias, percent(F.col(col), total))


def top_k(df: DataFrame, order: list[Column], k: int | None, by=SNAPSHOT_KEY,
          alias: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order`` and keep ``rank <= k``.

    ``k=None`` keeps every row. With a ``k``, the filter on ``row_number`` lets
    Spark limit each group on the map side before the shuffle. With ``by=()``
    the whole input is one group: the top ``k`` are taken with a distributed
    ``orderBy().limit()`` (each task keeps its own best ``k``), and without a
    cut positions come from a range-partitioned sort, never from one task.
    """
    if not by:
        if k is None:
            ranked = global_rank(df, order, alias)
            return ranked.withColumn(alias, F.col(alias).cast("int"))
        best = df.orderBy(*order).limit(k)
        return best.withColumn(alias, F.row_number().over(Window.orderBy(*order)))
    ranked = df.withColumn(alias, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked if k is None else ranked.filter(F.col(alias) <= k)


def frequency(df: DataFrame, value: Column, by=SNAPSHOT_KEY) -> DataFrame:
    """(by..., value, n, pct): count per value and its share of the group's rows."""
    counts = df.groupBy(*by, value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return share_of_total(counts, "n", by)


def multi_frequency(df: DataFrame, col: str, skip_blank: bool, by=SNAPSHOT_KEY) -> DataFrame:
    """``frequency`` over the items of a comma-joined column; shares are of items.

    With ``skip_blank`` rows whose whole value is '' are dropped before splitting.
    """
    rows = drop_blank(df, col) if skip_blank else df
    items = explode_labels(rows.select(*by, col), col)
    return frequency(items, F.col("value"), by)


def ranked_by_count(freq: DataFrame, k: int | None, by=SNAPSHOT_KEY) -> DataFrame:
    """Rank a frequency table by n descending, then value ascending by code point."""
    return top_k(freq, [F.col("n").desc(), F.col("value").asc()], k, by)


def supported_mean(df: DataFrame, value: Column, measure: str = "salary", min_n: int = 5,
                   by=SNAPSHOT_KEY) -> DataFrame:
    """(by..., value, mean_salary, n, pct) for values with at least ``min_n`` rows.

    The mean is truncated toward zero with exact integer arithmetic
    (``sum div count``). The share is of the kept values only.
    """
    stats = (df.groupBy(*by, value.alias("value"))
               .agg(F.sum(measure).alias("_sum"), F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") >= min_n)
               .select(*by, "value",
                       F.call_function("div", F.col("_sum"), F.col("n")).cast("bigint").alias("mean_salary"),
                       "n"))
    return share_of_total(stats, "n", by)


def ranked_by_mean(stats: DataFrame, k: int | None, by=SNAPSHOT_KEY) -> DataFrame:
    """Rank by truncated mean descending, then value ascending by code point."""
    return top_k(stats, [F.col("mean_salary").desc(), F.col("value").asc()], k, by)
