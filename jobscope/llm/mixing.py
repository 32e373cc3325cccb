"""Mix the sources of a corpus to target weights.

The words of the mix are counted in blocks of equal size. Each source's target becomes a
whole number of blocks by the Sainte-Laguë rule: block after block goes to the source with
the highest quotient of its target and 1, 3, 5, ... The same rule deals a source's blocks to
its shards. In a shard the source's documents stand in a seeded order, and the shard's
blocks are taken from its front, over and over if they exceed the words there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.session import shared_dir

BLOCK_WORDS = 16
SHARD_ROWS = 100_000
MOST_REPEATS = 3


def apportion(parties: DataFrame, by: Sequence[str], party: str, votes: str, seats: str) -> DataFrame:
    """``parties`` with ``quota``: how many of its group's ``seats`` each gets by the Sainte-Laguë rule.

    Party s holds a seat for each odd number whose quotient with its votes is high enough. Only a few quotients per
    party can lie near the last seat's: those below are lost and those above are won without comparing them.
    """
    group = Window.partitionBy(*by)
    share = F.col(votes) / F.sum(votes).over(group)
    margin = F.count("*").over(group) / 2 + 1
    bounds = parties.filter(F.col(votes) > 0) \
        .withColumn("_won", F.greatest(F.lit(0), F.floor(share * (F.col(seats) - margin) - 0.5))) \
        .withColumn("_most", F.floor(share * (F.col(seats) + margin) + 1.5))
    quotients = bounds.withColumn("_open", F.col(seats) - F.sum("_won").over(group)) \
        .withColumn("_seat", F.explode(F.sequence(F.col("_won") + 1, F.col("_most")))) \
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") - 1))
    best = Window.partitionBy(*by).orderBy(F.desc("_quotient"), F.asc_nulls_last(party), "_seat")
    ranked = quotients.withColumn("_won_now", F.row_number().over(best) <= F.col("_open"))
    return ranked.groupBy(*parties.columns).agg(
        (F.first("_won") + F.count_if(F.col("_won_now"))).alias("quota"))


def source_targets(sizes: DataFrame, weights: Sequence[int]) -> DataFrame:
    """``source``, ``source_size`` and the ``target`` of each source.

    Sources take the weights in turn, in code-point order with NULL last, and share the total size by them. A target
    ends at ``MOST_REPEATS`` times the source's size; the others share the rest by weight.
    """
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), position % len(weights))) \
        .withColumn("most", MOST_REPEATS * F.col("source_size"))
    # Ordered by how soon they reach their end: the level at which the sources from here on share what is left.
    by_end = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    capped = F.sum("most").over(by_end.rowsBetween(Window.unboundedPreceding, -1))
    sharing = F.sum("weight").over(by_end.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - F.coalesce(capped, F.lit(0))) / sharing
    levels = weighted.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.least(F.col("most").cast("double"), F.col("weight") * reached).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), seed: int = 0, key: str = "doc_id",
                keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``: the words the mix takes of each.

    ``size`` counts the words of ``text``; NULL and blank texts have none and give none. No row gives more than
    ``MOST_REPEATS`` times its size. A NULL source is a source of its own. Repeated rows are mixed each. The result
    depends on the rows and ``seed`` only. Columns of the same names are replaced. ``keep`` names the columns of ``docs`` to
    return, all by default; without ``text`` among them the texts are read once instead of twice.
    """
    shared_dir(docs.sparkSession)
    own = ["size", "source_size", "target", "taken"]
    kept = docs.drop(*own).columns if keep is None else list(keep)
    shards = max(1, -(-docs.count() // SHARD_ROWS))
    sized = docs.drop(*own).withColumn("size", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
                                       .cast("long")) \
        .withColumn("_order", F.xxhash64(F.lit(seed), F.col(key))) \
        .withColumn("_shard", F.pmod("_order", F.lit(shards))) \
        .select(*dict.fromkeys([*kept, "source", key]), "size", "_order", "_shard")
    if "text" not in kept:
        sized = sized.checkpoint()
    per_shard = sized.groupBy("source", "_shard").agg(F.sum("size").alias("shard_size")).checkpoint()
    targets = source_targets(per_shard.groupBy("source").agg(F.sum("shard_size").alias("source_size")), weights)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    quotas = apportion(targets.withColumn("blocks", blocks), [], "source", "target", "blocks") \
        .select("source", F.col("quota").alias("source_quota"))
    same_source = F.col("a.source").eqNullSafe(F.col("b.source"))
    dealt = apportion(per_shard.alias("a").join(quotas.alias("b"), same_source)
                      .select("a.*", "source_quota"), ["source"], "_shard", "shard_size", "source_quota")
    quota = dealt.select(F.struct("source", "_shard").alias("_dealt"), F.col("shard_size").alias("_shard_size"),
                         F.least(F.col("quota") * BLOCK_WORDS, MOST_REPEATS * F.col("shard_size")).alias("_words"))
    # Shards without words have no quota, but their documents belong to the source all the same.
    plan = per_shard.alias("a").join(targets.alias("b"), same_source) \
        .select(F.struct("a.source", "_shard").alias("_at"), "source_size", "target") \
        .join(quota, F.col("_at").eqNullSafe(F.col("_dealt")), "left").drop("_dealt")
    placed = sized.withColumn("_at", F.struct("source", "_shard"))
    before = F.sum("size").over(Window.partitionBy("_at").orderBy("_order", key, "size")
                                .rowsBetween(Window.unboundedPreceding, -1))
    front = F.expr("_words % _shard_size") - F.coalesce(before, F.lit(0))
    taken = F.expr("_words div _shard_size") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), front))
    mixed = placed.join(plan, placed["_at"].eqNullSafe(plan["_at"]), "left").drop(plan["_at"]) \
        .withColumn("taken", F.coalesce(taken, F.lit(0)))
    return mixed.select(*kept, "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
                        F.coalesce("target", F.lit(0.0)).alias("target"), "taken")


def _front(text: Column, n_words: Column) -> Column:
    """The text up to the end of its ``n_words``-th word."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)),
                                F.lit(1), n_words.cast("int")), "")


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The documents of the mix: each as often as it was taken whole, and once more cut short if a block ends in it."""
    whole, rest = F.expr("CAST(taken DIV size AS INT)"), F.expr("taken % size")
    copies = F.concat(F.array_repeat("text", whole),
                      F.when(rest > 0, F.array(_front(F.col("text"), rest))).otherwise(F.array().cast("array<string>")))
    kept = mixed.filter("taken > 0").withColumn("text", F.explode(copies))
    if "n_chars" in kept.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept.drop("size", "source_size", "target", "taken")
