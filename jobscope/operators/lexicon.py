"""Find terms that the word lists lack, from how Chinese characters keep company.

A string of Han characters is a term if its parts occur together far more often than by chance (cohesion) and if what
stands before and after it varies (freedom): part of a longer term always has the same neighbour.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.session import shared_dir

LONGEST_TERM = 7
BORDER, CUT = "\uffff", "\ufffe"  # code points that no text uses: where it begins or ends, and where it is divided


def _occurrences(texts: DataFrame, longest: int) -> DataFrame:
    """``term``, ``before`` and ``after`` for every string of up to ``longest`` consecutive Han characters.

    Texts are divided inside each other character, which goes to both sides, so every piece with Han characters is one
    run of them between its two neighbours.
    """
    bordered = F.concat(F.lit(BORDER), "text", F.lit(BORDER))
    doubled = F.regexp_replace(bordered, r"(?s)([^\p{IsHan}])", f"$1{CUT}$1")
    pieces = texts.select(F.explode(F.split(doubled, CUT)).alias("piece")).filter(F.col("piece").rlike(r"\p{IsHan}"))
    starts = pieces.select(F.split("piece", "", -1).alias("chars")).withColumn("n", F.size("chars")) \
        .withColumn("i", F.explode(F.sequence(F.lit(2), F.col("n") - 1)))
    lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.col("n") - F.col("i")))
    return starts.withColumn("length", F.explode(lengths)).select(
        F.array_join(F.slice("chars", F.col("i"), F.col("length")), "").alias("term"),
        F.element_at("chars", F.col("i") - 1).alias("before"),
        F.element_at("chars", F.col("i") + F.col("length")).alias("after"))


def new_terms(texts: DataFrame, lexicon: DataFrame, min_count: int = 20, min_cohesion: float = 2.0,
              min_freedom: float = 0.5, longest: int = LONGEST_TERM) -> DataFrame:
    """``term``, ``n``, ``cohesion`` and ``freedom`` of Han strings in ``text`` that ``lexicon`` (list, term) lacks.

    Equal texts count once, so that reused ones tell nothing. Occurrences may overlap. Cohesion is the smallest logarithm
    of how much more often the term occurs than two independent parts would; freedom is the smaller entropy of the
    characters before and after it, a text's border being one more character. Needs a shared checkpoint folder.
    """
    shared_dir(texts.sparkSession)
    found = _occurrences(texts.select("text").dropna().distinct(), longest)
    counts = found.groupBy("term").agg(F.count(F.lit(1)).alias("n")).filter(
        (F.col("n") >= min_count) | (F.length("term") == 1)).checkpoint()
    total = counts.filter(F.length("term") == 1).agg(F.sum("n")).first()[0] or 1

    known = lexicon.select("term").distinct()
    candidates = counts.filter((F.length("term") > 1) & (F.col("n") >= min_count)).join(known, "term", "left_anti")
    part = lambda side: counts.select(F.col("term").alias(side), F.col("n").alias(f"n_{side}"))
    surplus = F.log("n") + math.log(total) - F.log("n_left") - F.log("n_right")
    cohesive = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.length("term") - 1))) \
        .withColumn("left", F.substring("term", F.lit(1), F.col("k"))) \
        .withColumn("right", F.substring("term", F.col("k") + 1, F.length("term"))) \
        .join(part("left"), "left").join(part("right"), "right") \
        .groupBy("term", "n").agg(F.min(surplus).alias("cohesion")).filter(F.col("cohesion") >= min_cohesion) \
        .checkpoint()

    contexts = found.join(cohesive.select("term"), "term").groupBy("term", "before", "after") \
        .agg(F.count(F.lit(1)).alias("c"))

    def entropy(side: str) -> DataFrame:
        beside = contexts.groupBy("term", side).agg(F.sum("c").alias("c"))
        return beside.groupBy("term").agg(
            (F.log(F.sum("c")) - F.sum(F.col("c") * F.log("c")) / F.sum("c")).alias(f"_{side}"))

    free = F.least("_before", "_after")
    return cohesive.join(entropy("before"), "term").join(entropy("after"), "term") \
        .select("term", "n", "cohesion", free.alias("freedom")).filter(F.col("freedom") >= min_freedom)
