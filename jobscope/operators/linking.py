"""Groups of rows connected by links, and the comparison of large groups in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of the edges ``a``, ``b``.

    Every node points to a smaller one around it or to itself. A round lets it point to where that one points, so that
    chains shorten by half, and moves the links to where their ends point. Links within a component vanish that way
    and equal ones become one. Rounds are cut by checkpoints; only counts reach the driver.
    """
    shared_dir(edges.sparkSession)
    between = lambda links: links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
        .filter("a <> b").distinct().checkpoint()
    links = between(edges)
    labels = links.select("a", "b").union(links.select("a", "a")).groupBy(F.col("b").alias("node")) \
        .agg(F.min("a").alias("component")).checkpoint()
    linked = True
    while True:
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = labels.join(further, "component").select("node", F.col("component").alias("before"),
                                                         F.col("next").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if linked:
            end = lambda name: labels.select(F.col("node").alias(name), F.col("component").alias(f"_{name}"))
            links = between(links.join(end("a"), "a").join(end("b"), "b").select(F.col("_a").alias("a"), F.col("_b").alias("b")))
            linked = not links.isEmpty()
        if linked:  # nodes that point to themselves now point to the smallest node linked to them
            smaller = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("nearby"))
            labels = labels.join(smaller, "node", "left").select("node", F.when(
                F.col("component") == F.col("node"), F.least("component", "nearby")).otherwise(F.col("component"))
                .alias("component")).checkpoint()
        elif moved.filter("component <> before").isEmpty():
            return labels


def _dealt(members: DataFrame, key: str, block: int) -> DataFrame:
    """Rows of each group in blocks for comparison: small groups whole, each row of large ones in two blocks at random.

    ``n`` is the group's size. Rows that meet in neither block are mostly connected by others that do.
    """
    parts = F.ceil(F.col("n") / block).cast("int")
    deal = lambda turn: F.struct(F.lit(turn).alias("turn"), F.pmod(F.xxhash64(key, F.lit(turn)), parts).cast("int")
                                 .alias("part"), F.lit(0).alias("other"))
    whole = F.array(F.struct(F.lit(0).alias("turn"), F.lit(0).alias("part"), F.lit(0).alias("other")))
    return members.withColumn("block", F.explode(F.when(parts == 1, whole).otherwise(F.array(deal(1), deal(2)))))


def _not_met(members: DataFrame, key: str, group: str, labels: DataFrame, block: int) -> DataFrame:
    """Blocks in which each row outside its group's largest class so far meets every other row of the group.

    No link can be missing within a class, and one between two classes has an end outside the largest.
    """
    found = labels.select(F.col("node").alias(key), F.col("component").alias("class"))
    classed = members.join(found, key, "left").withColumn("class", F.coalesce("class", key))
    largest = classed.groupBy(group, "class").agg(F.count("*").alias("size")).groupBy(group).agg(
        F.max_by("class", F.struct("size", "class")).alias("main"), (F.sum("size") - F.max("size")).alias("outside"))
    part = lambda n, turn: F.pmod(F.xxhash64(key, F.lit(turn)), F.ceil(F.col(n) / block)).cast("int")
    parts = lambda n: F.sequence(F.lit(0), F.ceil(F.col(n) / block).cast("int") - 1)
    pair = lambda outer, inner: F.struct(F.lit(3).alias("turn"), outer.alias("part"), inner.alias("other"))
    met = F.transform(parts("outside"), lambda outer: pair(outer, part("n", 3)))
    meeting = F.transform(parts("n"), lambda inner: pair(part("outside", 4), inner))
    return classed.join(largest.filter("outside > 0"), group).withColumn("block", F.explode(
        F.when(F.col("class") == F.col("main"), met).otherwise(F.array_distinct(F.concat(met, meeting))))) \
        .drop("class", "main", "outside")


def connected_in_groups(rows: DataFrame, key: str, group: str, block: int,
                        compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``component`` of rows that ``compare`` links within their groups, directly or through others."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("n")).filter("n > 1").checkpoint()
    labels = connected_components(compare(_dealt(rows.join(sizes, group), key, block)))
    large = sizes.filter(F.col("n") > block)
    if large.isEmpty():
        return labels
    apart = _not_met(rows.join(large, group), key, group, labels, block).checkpoint()
    if apart.isEmpty():
        return labels
    # Few links are found between classes now; the classes they join take the smallest class's name.
    of = lambda end: labels.select(F.col("node").alias(end), F.col("component").alias(f"_{end}"))
    joined = compare(apart).join(of("a"), "a", "left").join(of("b"), "b", "left") \
        .select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    if joined.isEmpty():
        return labels
    renamed = connected_components(joined).select("node", F.col("component").alias("_joined"))
    return labels.select(F.col("component").alias("node"), F.col("node").alias("member")) \
        .union(joined.select("a", "a")).union(joined.select("b", "b")).distinct().join(renamed, "node", "left") \
        .select(F.col("member").alias("node"), F.coalesce("_joined", "node").alias("component"))


def linked_members(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links (root, member) of groups connected by ``similar(i, candidates)``, which tells the candidates like i."""
    waiting = np.arange(n)
    while len(waiting) > 1:
        root, waiting = waiting[0], waiting[1:]
        reached = [root]
        while reached and len(waiting):
            like = similar(reached.pop(), waiting)
            for member in waiting[like]:
                yield root, member
            reached += waiting[like].tolist()
            waiting = waiting[~like]
