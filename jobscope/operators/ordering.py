"""Positions in a total order and within groups, without a task that holds a whole group.

Snapshots are numbered day by day: a window sees one day of a group, and a second one a row
for each day. Other orders are range-partitioned and numbered by per-partition counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.session import shared_dir


def global_rank(df: DataFrame, order: list[Column], alias: str = "rank") -> DataFrame:
    """1-based BIGINT position of every row in one total order.

    The rows are range-partitioned, sorted by ``order`` and checkpointed to the
    shared checkpoint folder, so the partitioning the offsets are computed
    from cannot change on recomputation. Each row then gets its partition index
    and position inside the partition; a table of row counts per partition (one
    row per partition, so bounded by the partition count) gives the offsets.
    """
    shared_dir(df.sparkSession)
    # Writing a reliable checkpoint computes its input a second time; keep the
    # sorted rows cached only until the checkpoint files are written.
    staged = df.orderBy(*order).persist(StorageLevel.MEMORY_AND_DISK)
    checkpointed = staged.checkpoint(eager=True)
    staged.unpersist()
    sorted_df = checkpointed.withColumn("_pid", F.spark_partition_id())
    # monotonically_increasing_id holds the partition index in the upper 31 bits.
    sorted_df = sorted_df.withColumn("_row", F.monotonically_increasing_id()
                                     .bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    ranked = sorted_df.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return (ranked.withColumn(alias, F.coalesce("_offset", F.lit(0)) + F.col("_row") + 1)
                  .drop("_pid", "_row", "_offset"))


def rank_by_day(df: DataFrame, group: list[str], time: str, ties: list[str] | None = None,
                alias: str = "seq", newest_first: bool = False) -> DataFrame:
    """1-based BIGINT position of each row within its group by ``time``, equal times by ``ties``.

    Group columns and ``time`` are never NULL. A row's position is its place in its day plus the
    rows of the group's days before.
    """
    direction = F.desc if newest_first else F.asc
    dated = df.withColumn("_day", F.to_date(time))
    days = dated.groupBy(*group, "_day").agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", F.sum("_n").over(
        Window.partitionBy(*group).orderBy(direction("_day")).rowsBetween(Window.unboundedPreceding, -1)))
    place = F.row_number().over(Window.partitionBy(*group, "_day").orderBy(direction(time), *(ties or [])))
    return (dated.withColumn("_place", place).join(days.drop("_n"), [*group, "_day"])
                 .withColumn(alias, F.coalesce("_before", F.lit(0)) + F.col("_place"))
                 .select(*df.columns, alias))


def with_previous(df: DataFrame, group: list[str], time: str, alias: str) -> DataFrame:
    """Add the group's previous value of ``time`` (NULL for the first row).

    ``df`` holds distinct (group, time) rows without NULLs. The first row of a day follows the last
    one of the group's day before.
    """
    dated = df.withColumn("_day", F.to_date(time))
    days = dated.groupBy(*group, "_day").agg(F.max(time).alias("_last")).withColumn(
        "_last", F.lag("_last").over(Window.partitionBy(*group).orderBy("_day")))
    earlier = F.lag(time).over(Window.partitionBy(*group, "_day").orderBy(time))
    return (dated.withColumn("_earlier", earlier).join(days, [*group, "_day"])
                 .withColumn(alias, F.coalesce("_earlier", "_last")).select(*df.columns, alias))
