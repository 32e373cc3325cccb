"""Block pages by their URL: by given host and path rules, otherwise by rules learned from labels.

FP-growth finds combinations of URL words that often come with a bad label. Combinations with
enough support and confidence become rules. Words that are rules by themselves are taken out
first, and words that always stand together are mined as one, so that the many constant words
of a site's addresses do not multiply. An inverted index from words to rules finds the rules of
each distinct URL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.session import shared_dir

BAD = " bad"  # no token holds a space
MIN_PAGES = 20  # a rule rests on at least so many bad pages
MIN_CONFIDENCE = 0.5
MIN_LIFT = 1.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in small ASCII letters and the path; both empty without ``://`` and for NULL."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def url_tokens(url: Column) -> Column:
    """Distinct words of the URL, marked by where they stand: in the host, the path or behind it. Numbers count as one."""
    host, path = host_and_path(url)
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*(.*)", 1)

    def marked(text: Column, mark: str) -> Column:
        found = F.regexp_extract_all(text, F.lit(r"[^\s\p{Punct}]+"), F.lit(0))
        return F.transform(found, lambda t: F.concat(F.lit(mark), F.regexp_replace(t, r"^\d+$", "0")))

    return F.array_distinct(F.concat(marked(host, "host:"), marked(path, "path:"), marked(rest, "rest:")))


def learn_rules(examples: DataFrame) -> DataFrame:
    """Rules from ``url`` and ``bad`` (boolean): small sets of URL words that go with bad labels.

    Returns ``tokens``, ``confidence`` and ``support``. A token is a word, or several with spaces between them that stand
    on the same example pages, any of which will do. Words that are rules by themselves take no part in larger sets.
    """
    shared_dir(examples.sparkSession)
    pages = examples.filter("url IS NOT NULL AND bad IS NOT NULL").select(
        "bad", url_tokens(F.col("url")).alias("words"), F.monotonically_increasing_id().alias("page")).checkpoint()
    n_pages, n_bad = pages.agg(F.count("*"), F.count_if("bad")).first()
    if n_bad < MIN_PAGES:
        return examples.sparkSession.createDataFrame([], "tokens array<string>, confidence double, support double")
    tokens = pages.select("bad", "page", F.explode("words").alias("word")).groupBy("word") \
        .agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"), F.bit_xor(F.xxhash64("page")).alias("which")) \
        .filter(F.col("n_bad") >= MIN_PAGES) \
        .groupBy("n", "n_bad", "which").agg(F.array_join(F.sort_array(F.collect_list("word")), " ").alias("token")) \
        .select("token", (F.col("n_bad") / F.col("n")).alias("confidence"), (F.col("n_bad") / n_pages).alias("support")) \
        .checkpoint()
    alone = (F.col("confidence") >= MIN_CONFIDENCE) & (F.col("confidence") * n_pages / n_bad >= MIN_LIFT)
    single = tokens.filter(alone).select(F.array("token").alias("tokens"), "confidence", "support")

    # A token is mined by its first word.
    open_tokens = tokens.filter(~alone).select("token", F.substring_index("token", " ", 1).alias("word"))
    items = pages.select("page", "bad", F.explode("words").alias("word")).join(open_tokens.select("word"), "word") \
        .groupBy("page", "bad").agg(F.collect_list("word").alias("words"))
    baskets = items.select(F.when(F.col("bad"), F.array_append("words", BAD)).otherwise(F.col("words")).alias("items"))
    n_baskets = baskets.count()
    if not n_baskets:
        return single
    model = FPGrowth(itemsCol="items", minSupport=(MIN_PAGES - 0.5) / n_baskets, minConfidence=MIN_CONFIDENCE).fit(baskets)
    found = model.associationRules \
        .filter((F.get("consequent", F.lit(0)) == BAD) & (F.col("confidence") * n_pages / n_bad >= MIN_LIFT)) \
        .select(F.sort_array("antecedent").alias("words"), "confidence",
                (F.col("support") * n_baskets / n_pages).alias("support")).checkpoint()
    # Where a rule applies, one with a word less does too.
    with_less = F.explode(F.transform("words", lambda word: F.array_except("words", F.array(word))))
    implied = found.select(F.col("words").alias("_words"), with_less.alias("words")) \
        .join(found.select("words"), "words", "left_semi").select(F.col("_words").alias("words"))
    several = found.join(implied, "words", "left_anti").withColumn("word", F.explode("words")).join(open_tokens, "word") \
        .groupBy("words", "confidence", "support").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    return single.unionByName(several.drop("words"))


def blocked_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct values of ``url`` to which at least one rule applies."""
    index = rules.select(F.array_join("tokens", "|").alias("rule"), F.size("tokens").alias("n"), F.explode("tokens").alias("token")) \
        .withColumn("word", F.explode(F.split("token", " ")))
    words = urls.select("url").distinct().select("url", F.explode(url_tokens(F.col("url"))).alias("word"))
    return words.join(index, "word").groupBy("url", "rule", "n").agg(F.count_distinct("token").alias("found")) \
        .filter("found = n").select("url").distinct()


def judge_urls(pages: DataFrame, examples: DataFrame, given: Sequence[tuple[str, str]]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, ``block`` or ``allow``.

    ``given`` holds verdicts and rules such as ``("block", "example.com/de/")``: a host, which stands for its
    subdomains too, and the beginning of a path. The longest fitting rule decides; ``rule`` is NULL where none fits, and
    the rules learned from ``examples`` decide. A NULL URL is allowed. Repeated rows are judged alike; columns named
    like the results are replaced. Without examples only the given rules block.
    """
    shared_dir(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    read = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    by_length = sorted(given, key=lambda rule: -len(rule[1]))

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((F.col("host") == name) | F.endswith("host", F.lit("." + name))) & F.startswith("path", F.lit(slash + start))

    rule = F.coalesce(*(F.when(fits(rule), F.lit(rule)) for _, rule in by_length), F.lit(None).cast("string"))
    verdicts = [F.when(F.col("rule") == rule, F.lit(verdict)) for verdict, rule in by_length]
    blocked = blocked_urls(pages, learn_rules(examples).checkpoint()) \
        .select(F.col("url").alias("_url"), F.lit("block").alias("_learned"))
    judged = read.withColumn("rule", rule)
    return judged.join(blocked, judged["url"] == blocked["_url"], "left") \
        .withColumn("verdict", F.coalesce(*verdicts, "_learned", F.lit("allow"))).drop("_url", "_learned")
