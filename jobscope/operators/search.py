"""Search jobs by words: an inverted index over their newest postings, ranked by BM25.

The index can be kept as a table and searched for any number of phrases at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.jobs import known_jobs, latest_postings
from jobscope.session import shared_dir

SEARCHED = ["title", "categories", "skills", "description", "other_conditions"]
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # the usual BM25 settings
_UPPER_AND_WIDE = "".join(map(chr, [*range(0x41, 0x5B), *range(0xFF01, 0xFF5F)]))
_PLAIN = "".join(map(chr, [*range(0x61, 0x7B), *range(0x21, 0x7F)])).translate({c: c + 32 for c in range(0x41, 0x5B)})


def search_terms(text: Column) -> Column:
    """Words of ASCII letters, digits, + and #, and all pairs of neighbouring Han characters; width and case aside."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER_AND_WIDE, _PLAIN)
    return F.concat(F.regexp_extract_all(plain, F.lit("[a-z0-9+#]+"), F.lit(0)),
                    F.regexp_extract_all(plain, F.lit(r"(?=(\p{IsHan}{2}))"), F.lit(1)))


def index_jobs(postings: DataFrame) -> DataFrame:
    """``job_id``, ``title`` and ``terms`` (with repeats) of every job, from its newest posting."""
    newest = latest_postings(known_jobs(postings), ["job_id"])
    return newest.select("job_id", "title", search_terms(F.concat_ws("\n", *SEARCHED)).alias("terms"))


def search_jobs(index: DataFrame, phrases: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` jobs for each distinct ``keyword`` of ``phrases``: ``keyword``, ``rank``, ``job_id``, ``title``, ``score``.

    A job scores for each distinct term of the phrase that it holds: rare terms more, repeated ones a little more, those
    in long postings less. Ranks compare scores to six decimals, then job ids. Phrases that come down to the same terms
    are searched once. Needs a shared checkpoint folder.
    """
    shared_dir(index.sparkSession)
    index = index.checkpoint()
    size = F.size("terms")
    n_jobs, mean_size = index.agg(F.count(F.lit(1)), F.avg(size)).first()
    wanted = phrases.select("keyword").distinct() \
        .withColumn("query", F.array_sort(F.array_distinct(search_terms(F.col("keyword")))))
    queries = wanted.select("query").distinct().withColumn("term", F.explode("query"))

    postings = index.select("job_id", size.alias("size"), F.explode("terms").alias("term")) \
        .join(queries.select("term").distinct(), "term", "left_semi") \
        .groupBy("job_id", "size", "term").agg(F.count(F.lit(1)).alias("f")).checkpoint()
    holders = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(n_jobs) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("size") / F.lit(mean_size)
    score = F.sum(rarity * F.col("f") * (SATURATION + 1) / (F.col("f") + SATURATION * length))
    scored = postings.join(queries.join(holders, "term"), "term").groupBy("query", "job_id").agg(score.alias("score"))
    order = Window.partitionBy("query").orderBy(F.round("score", 6).desc(), "job_id")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return wanted.join(best, "query").join(index.select("job_id", "title"), "job_id") \
        .select("keyword", "rank", "job_id", "title", "score")
