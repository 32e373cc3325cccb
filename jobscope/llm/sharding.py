"""Divide documents into shards of limited size by extendible hashing.

Every row has its own hash bits. A shard is a prefix of hash bits; it starts as the empty
prefix with all rows, and a prefix of several rows that exceed the byte limit is split on
one more bit. A directory leads from the first bits of a hash to its shard. A row's shard
therefore depends on its key and on the sizes around it, never on a count of shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.session import shared_dir

KEY_BITS = 40
ALL_BITS = KEY_BITS + 64
SPARE_BITS = 4  # directory cells are about 2 ** SPARE_BITS times smaller than a shard


def row_bits(key: Column) -> Column:
    """``KEY_BITS`` binary digits from the key, then 64 that differ between any two rows, so that even copies can be split."""
    digits = lambda hashed: F.lpad(F.bin(hashed), 64, "0")
    return F.concat(F.left(digits(F.xxhash64(key)), F.lit(KEY_BITS)), digits(F.xxhash64(F.monotonically_increasing_id())))


def _directory(cells: DataFrame, first_level: int, depth: int, max_bytes: int) -> DataFrame:
    """The shard of each cell of ``depth`` bits: its shortest prefix within the limit or with a single row, if it has one."""
    prefixes = cells.withColumn("level", F.explode(F.sequence(F.lit(first_level), F.lit(depth)))) \
        .withColumn("shard", F.left("cell", F.col("level")))
    fitting = prefixes.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("n")) \
        .filter((F.col("shard_bytes") <= max_bytes) | (F.col("n") == 1))
    return prefixes.join(fitting.drop("n"), "shard").groupBy("cell") \
        .agg(F.min(F.struct("level", "shard", "shard_bytes")).alias("found")) \
        .select("cell", "found.shard", "found.shard_bytes")


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard``, its hash prefix in binary digits, and ``shard_bytes``, the text bytes in it.

    No shard holds more than ``max_bytes``, except for a single text larger than that, which gets a shard of
    its own size. NULL texts have no bytes, a NULL key is a key like others, and an empty table stays empty.
    Columns of ``docs`` named ``shard`` or ``shard_bytes`` are replaced.
    """
    shared_dir(docs.sparkSession)
    rows = docs.drop("shard", "shard_bytes") \
        .withColumn("_bits", row_bits(F.col(key))) \
        .withColumn("_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
    first_level, done = 0, None
    depth = _levels(rows.agg(F.sum("_bytes")).first()[0], max_bytes)
    while True:
        cell = F.left("_bits", F.lit(depth))
        open_rows = rows if done is None else done.filter("shard IS NULL").drop("shard", "shard_bytes")
        cells = open_rows.groupBy(cell.alias("cell")).agg(F.sum("_bytes").alias("bytes"), F.count("*").alias("n")).checkpoint()
        directory = _directory(cells, first_level, depth, max_bytes)
        placed = open_rows.withColumn("_cell", cell) \
            .join(directory.withColumnRenamed("cell", "_cell"), "_cell", "left").drop("_cell")
        done = placed if done is None else done.filter("shard IS NOT NULL").unionByName(placed)
        left, most = cells.filter((F.col("bytes") > max_bytes) & (F.col("n") > 1)).agg(F.sum("bytes"), F.max("n")).first()
        if not left:
            return done.drop("_bits", "_bytes")
        # First keys are told apart, and copies of one key divided. What is left then are single large texts among others.
        more = _levels(left, max_bytes) if depth < KEY_BITS else _levels(most, 1)
        first_level, depth = depth + 1, min(max(depth, KEY_BITS) + more, ALL_BITS)


def _levels(total: int | None, limit: int) -> int:
    return SPARE_BITS + math.ceil(math.log2(max(1.0, (total or 0) / max(1, limit))))
