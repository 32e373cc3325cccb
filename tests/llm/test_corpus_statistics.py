"""Collocations, resampling and byte-pair encoding against plain versions, on small rows made up here."""

import hashlib
import math
import random
import re
import struct
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import tiktoken

from jobscope.llm import byte_pairs, collocations, resampling

DOCS = "doc_id long, text string, lang string, n long, score double, word string"


def corpus(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, lang, 1, .5, "x") for i, (text, lang) in enumerate(texts)], DOCS).repartition(3)


def plain_collocations(texts, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in texts:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < min_count:
                continue
            if len(phrase) == 2 and any(100 * n >= 50 * a for longer, n in f.items()
                                        if len(longer) == 3 and n >= min_count and phrase in (longer[:2], longer[1:])):
                continue
            cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("window", [40, 4_000_000])
def test_collocations_equal_plain_counting(spark, monkeypatch, window):
    monkeypatch.setattr(collocations, "WINDOW_BYTES", window)
    rnd = random.Random(4)
    words = ["New", "york", "city", "is", "in", "the", "ünion", "State", "\x1f", "of."]
    texts = [("".join(rnd.choice(words[:rnd.randint(2, 10)]) + rnd.choice([" ", " ", "\t ", ", ", "\n"])
                      for _ in range(rnd.randint(0, 60))), rnd.choice(["en", "de", None])) for _ in range(90)]
    texts += [(None, "en"), ("", "en"), ("one two three " * 300, "en"), ("one two", "xx")]
    found = collocations.collocations(corpus(spark, texts), min_count=5, top=40).collect()
    assert sorted(map(tuple, found)) == plain_collocations(texts, 5, 40)


def test_collocations_of_empty_tables(spark):
    assert collocations.collocations(corpus(spark, [("a b", "en")]).limit(0)).count() == 0
    assert collocations.collocations(corpus(spark, [(None, None)])).count() == 0


def test_phrase_filters_lose_nothing():
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 1 << 63, (500, 3)).astype(np.uint64)
    assert (collocations.permute(collocations.permute(ids)) == ids).all()
    n = rng.integers(1, 600, 500)
    assert (collocations.unpack_counters(*collocations.pack_counters(n)) == n).all()


def plain_resampling(docs, target, pairs, percent):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, words + [" ".join(p) for p in zip(words, words[1:])] * pairs

    bucket = lambda feature: crc32(feature.encode()) % 10000
    s, t = (Counter(bucket(f) for text in texts for f in features(text)[1]) for texts in (docs, target))
    rows = []
    for i, text in enumerate(docs):
        words, found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
                 for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296)))
        rows.append([i, len(found), weight, score, None, len(words) >= 20])
    eligible = sorted((row for row in rows if row[5]), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[:percent * len(eligible) // 100], 1):
        row[4] = rank
    return [tuple(row[:5]) for row in rows]


@pytest.mark.parametrize("pairs,head", [(False, 1 << 15), (True, 1 << 15), (True, 2)])
def test_resampling_equals_plain_scores(spark, monkeypatch, pairs, head):
    monkeypatch.setattr(resampling, "HEAD_WORDS", head)
    monkeypatch.setattr(resampling, "HEAD_PAIRS", head)
    rnd = random.Random(5)
    words = ["River", "stone", "été", "a1", "x-y", "of", "THE", "\x7f", "日本", "[z]"]
    make = lambda n: " ".join(rnd.choices(words, k=n))
    docs = [make(rnd.randint(0, 60)) for _ in range(200)] + [None, "", "of the " * 4000]
    target = [make(30) for _ in range(5)] + [None]
    found = resampling.resample(corpus(spark, [(d, "en") for d in docs]), corpus(spark, [(d, "en") for d in target]),
                                pairs=pairs, percent=30, seed="7")
    assert sorted(map(tuple, found.collect())) == plain_resampling(docs, target, pairs, 30)


def test_resampling_of_empty_tables(spark):
    none = corpus(spark, [("a", "en")]).limit(0)
    assert resampling.resample(none, none).count() == 0
    assert [tuple(r) for r in resampling.resample(corpus(spark, [(None, None)]), none).select("n_features", "weight", "rank")
            .collect()] == [(0, 0, None)]


@pytest.fixture(scope="module")
def ranks():
    """A made-up vocabulary: all bytes, then merges of pieces there are."""
    rnd, pieces = random.Random(6), [bytes([b]) for b in range(256)]
    common = [*b"ab \n'", *"é日".encode()]
    pieces += [bytes([a, b]) for a in common for b in rnd.sample(common, 4)]
    while len(pieces) < 400:
        piece = rnd.choice(pieces[256:]) + rnd.choice([rnd.choice(pieces[256:]), bytes([rnd.choice(common)])])
        if piece not in pieces and len(piece) < 9:
            pieces.append(piece)
    return {piece: i for i, piece in enumerate(pieces)}


def test_byte_pairs_equal_merging(spark, ranks):
    library = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(7)
    alphabets = ["ab", "ab \n", "aé日b 's", "b՘́ 1　\U0003d000a"]
    texts = ["".join(rnd.choices(rnd.choice(alphabets), k=rnd.randint(0, 50))) for _ in range(1500)] + [None, "", "<|endoftext|>"]
    encoded = byte_pairs.encode(corpus(spark, [(t, "en") for t in texts]), ranks)
    rows = {row.doc_id: row for row in byte_pairs.decode(encoded, ranks).collect()}
    for i, text in enumerate(texts):
        expected = library.encode_ordinary(text or "")
        assert list(struct.unpack(f"<{len(expected)}I", rows[i].ids)) == expected
        assert rows[i].n_tokens == len(expected)
        assert rows[i].decoded == (text or "").encode()
    assert byte_pairs.encode(corpus(spark, [("a", "en")]).limit(0), ranks).count() == 0


def test_byte_pairs_of_very_long_words(ranks):
    encoder = byte_pairs.WordEncoder(ranks)
    for word in (" " * 2_000_000, "\n" * 3_000_000, "ab" * 100_000):
        ids = encoder[word]
        assert b"".join(encoder.tokens[i].encode("latin-1") for i in struct.unpack(f"<{len(ids) // 4}I", ids)) == word.encode()
        assert word not in encoder
