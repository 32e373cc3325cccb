"""Reject documents that do not look like their language.

A document's share of each character class and of each common word is compared with
the language's typical shares by Jensen-Shannon distance. The typical shares are medians over
all documents of the language, so junk moves them little; its common words are those found in most documents. Too few words say little about a
distribution, so short texts may differ more, and each comparison starts at a minimum length. Simple counts (very short,
or mostly repeated passages) reject a document beforehand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.text import let, words
from jobscope.session import shared_dir

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_WORDS_FOR_COMMON = 100
MAX_CHARACTER_DISTANCE = 0.2
SHORT_TEXT_ALLOWANCE = 5  # this much more distance, divided by the number of words
MAX_COMMON_DISTANCE = 0.27

COMMON_WORDS = 16  # compared in each language: those that most documents use
MIN_DOCUMENTS = 20  # a language of its own has at least so many
LONGEST_COMMON = 20  # characters; texts without spaces hold whole sentences between blanks
# Capital letters, digits, punctuation of sentences, and signs that are rare in prose. What else there
# is in words, small letters mostly, makes up the last class.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{Nd}", r"[.,;:!?'\"()-]", r"[^\p{L}\p{M}\p{Nd}.,;:!?'\"()-]")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PLAIN = r"[\p{Ll}\x20\x09-\x0D]+"


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` (8) words that occur at least twice in the text."""
    joined = lambda a, b: F.xxhash64(a, b)
    pairs = lambda distance: lambda h: F.zip_with(h, F.slice(h, distance + 1, F.size(h)), joined)
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = F.slice(let(let(let(hashes, pairs(1)), pairs(2)), pairs(4)), F.lit(1), F.size(words) - WINDOW + 1)
    none = F.lit(0).cast("long")
    return F.when(F.size(words) < WINDOW, none).otherwise(let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), none).otherwise(_covered_words(w))))


def _covered_words(windows: Column) -> Column:
    """The number of words in the windows whose hash is not unique.

    Hash and place share 64 bits, so that sorting brings equal windows together.
    """
    bits = F.length(F.bin(F.size(windows)))
    left, right = (lambda x, n, name=name: F.call_function(name, x, n) for name in ("shiftleft", "shiftright"))
    placed = F.transform(windows, lambda x, i: left(x, bits).bitwiseOR(i.cast("long")))

    def repeated(ordered: Column) -> Column:
        same = lambda x, y: right(x, bits) == right(y, bits)
        return F.filter(ordered, lambda x, i: same(F.get(ordered, i - 1), x) | same(F.get(ordered, i + 1), x))

    def covered(starts: Column) -> Column:
        to_next = F.zip_with(starts, F.slice(starts, F.lit(2), F.size(starts)),
                             lambda x, following: F.least(F.lit(WINDOW).cast("long"), following - x))
        return F.aggregate(to_next, F.lit(0).cast("long"), lambda total, n: total + n)

    place = left(F.lit(1).cast("long"), bits) - 1
    return let(F.sort_array(F.transform(let(F.sort_array(placed), repeated), lambda x: x.bitwiseAND(place))), covered)


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The words found in most documents of each language that has enough documents, at most ``COMMON_WORDS`` each."""
    languages = docs.filter("lang IS NOT NULL").groupBy("lang").agg(F.count("*").alias("n")) \
        .filter(F.col("n") >= MIN_DOCUMENTS).select("lang").collect()
    short = F.filter(F.array_distinct(words(F.col("text"))), lambda w: F.length(w) <= LONGEST_COMMON)
    used = docs.select("lang", F.explode(short).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")) \
        .filter((F.col("n") >= MIN_DOCUMENTS) & F.col("word").rlike(r"^[\p{L}\p{M}]+$"))
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    found = {row["lang"]: [] for row in languages}
    for row in used.withColumn("rank", F.row_number().over(most)).filter(F.col("rank") <= COMMON_WORDS) \
            .orderBy("lang", "rank").collect():
        if row["lang"] in found:
            found[row["lang"]].append(row["word"])
    return found


def measure(docs: DataFrame, common: Mapping[str, Sequence[str]], key: str = "doc_id") -> DataFrame:
    """Counts of each text, and its shares of each character class (``chars``) and common word (``common``), others last."""
    lists = [F.when(F.col("lang") == lang, F.array(*map(F.lit, own)).cast("array<string>")) for lang, own in common.items()]
    text, longest = F.coalesce("text", F.lit("")), max(map(len, common.values()), default=0)
    usual = sorted({word for own in common.values() for word in own})
    read = docs.select(key, F.when(F.col("lang").isin(list(common)), F.col("lang")).alias("lang"), text.alias("text"),
                       words(text).alias("words"), F.regexp_replace(text, PLAIN, "").alias("signs"),
                       F.coalesce(*lists, F.array().cast("array<string>")).alias("list"))
    hits = F.filter("words", lambda w: w.isin(usual))
    uses = lambda found: F.transform("list", lambda word: F.size(found) - F.size(F.array_remove(found, word)))
    with_rest = lambda counts, total: let(counts, lambda c: F.concat(c, F.array(
        total - F.aggregate(c, F.lit(0), lambda a, n: a + n))))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = read.select(
        key, "lang", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("signs", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.array(*(F.regexp_count("signs", F.lit(pattern)) for pattern in CHARACTER_CLASSES)).alias("classes"),
        let(hits, uses).alias("uses"))
    return counted.select(
        key, "lang", *(F.col(name).cast("long").alias(name) for name in COUNTS),
        _shares(with_rest(F.col("classes"), F.col("word_chars"))).alias("chars"),
        _shares(with_rest(F.col("uses"), F.col("n_words"))).alias("common"))


def language_references(measured: DataFrame, lengths: Mapping[str, int]) -> dict[str | None, dict[str, list[float]]]:
    """The median shares in each language; key None: in all documents of other languages."""
    medians = [F.array(*(F.percentile_approx(F.get(name, F.lit(i)), 0.5) for i in range(n))).alias(name)
               for name, n in lengths.items()]
    found = measured.filter(F.col("n_words") >= MIN_WORDS).groupBy("lang").agg(*medians).collect()
    return {row["lang"]: {name: _normalised([x for x in row[name] if x is not None]) for name in lengths}
            for row in found}


def _shares(counts: Column) -> Column:
    return let(counts, lambda c: let(F.aggregate(c, F.lit(0.0), lambda total, n: total + n), lambda total: F.transform(
        c, lambda n: F.when(total > 0, n / total).otherwise(F.lit(0.0)))))


def jensen_shannon(shares: Column, reference: Column) -> Column:
    """The distance of two distributions, from 0 (equal) to 1 (nothing in common)."""
    def part(p: Column, q: Column) -> Column:
        half = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(F.lit(0.0))
        return (half(p) + half(q)) / 2

    total = F.aggregate(F.zip_with(shares, reference, part), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(total, F.lit(0.0)))


def judge_quality(docs: DataFrame, common: Mapping[str, Sequence[str]] | None = None, key: str = "doc_id") -> DataFrame:
    """The counts, distances and verdict of every document, from ``key``, ``text`` and ``lang``.

    Returns ``key``, ``COUNTS``, ``base_failed``, ``character_distance``, ``common_distance`` and ``kept``. NULL texts have
    no words and fail like other short texts. ``common`` holds the words to compare in each language; they are learned
    from ``docs`` if it is not given. Documents of other, rare or NULL languages are compared with one another, by character
    classes only. Repeated rows are judged each, other columns are ignored, an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    common = common_words(docs) if common is None else common
    measured = measure(docs, common, key).checkpoint()
    references = language_references(measured, {
        "chars": len(CHARACTER_CLASSES) + 1, "common": max(map(len, common.values()), default=0) + 1})

    def distance(name: str) -> Column:
        usual = [F.when(F.col("lang").eqNullSafe(F.lit(lang)), F.array(*map(F.lit, own[name])))
                 for lang, own in references.items()]
        return jensen_shannon(F.col(name), F.coalesce(*usual, F.lit(None).cast("array<double>")))

    over = lambda distance, most: F.coalesce(F.col(distance) > most, F.lit(False))
    unlike = over("character_distance", MAX_CHARACTER_DISTANCE + SHORT_TEXT_ALLOWANCE / F.col("n_words")) | \
        (F.col("n_words") >= MIN_WORDS_FOR_COMMON) & over("common_distance", MAX_COMMON_DISTANCE)
    failed = (F.col("n_words") < MIN_WORDS) | \
        (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.select(key, *COUNTS, failed.alias("base_failed"), distance("chars").alias("character_distance"),
                           distance("common").alias("common_distance")) \
        .withColumn("kept", ~F.col("base_failed") & ~F.when(F.col("base_failed"), False).otherwise(unlike))


def _normalised(shares: list[float]) -> list[float]:
    total = sum(shares) or 1.0
    return [x / total for x in shares]
