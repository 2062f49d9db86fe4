"""Collocation mining against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from flightlens.llm.collocations import find_collocations, phrase_counts
from flightlens.llm.jobs import phrases
from tests.conftest import data_root


def plain_collocations(rows, least=30, most=2_000):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        own = counts["und" if lang is None else lang]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            said = re.findall(r"[^\x20\x09]+", piece)
            words["und" if lang is None else lang] += len(said)
            for size in range(1, 5):
                own.update(zip(*(said[i:] for i in range(size))))
    out = []
    for lang, own in counts.items():
        frequent = {p: n for p, n in own.items() if len(p) > 1 and n >= least}
        around = Counter()
        for phrase, n in frequent.items():
            for start in range(len(phrase)):
                for end in range(start + 2, len(phrase) + 1):
                    if end - start < len(phrase):
                        around[phrase[start:end]] = max(around[phrase[start:end]], n)
        best = []
        for phrase, n in frequent.items():
            if 100 * around[phrase] < 80 * n:
                score, _, l, r = min((2_000_000 * n // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                     for k in range(1, len(phrase)))
                best.append((-score, -n, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, phrase.decode(), -n, l, r, words[lang], -score)
                for rank, (score, n, phrase, l, r) in enumerate(sorted(best)[:most], 1)]
    return sorted(out)


def test_equals_plain_counting(spark):
    rng = random.Random(8)
    bits = ["New", "york", "CITY", "the", "of", "a", "été", "É", "日本", "|", "\0", "x y", ",", ".", "\n", "\r\x0b", "\t", "  ", "\x1f"]
    rows = [(" ".join(rng.choices(bits, [9, 8, 7] + [3] * 16, k=rng.randint(0, 60))), rng.choice(["en", "fr", None, "und"])) for _ in range(900)]
    rows += [(None, "en"), ("", "xx"), ("to be or not " * 20_000, "en"), ("New York City " * 3, "")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    for most in (5, 2_000):
        found = find_collocations(docs.selectExpr("text as words", "lang as n", "'a' as phrase", "1 as rank"), "words", "n", most=most)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, most=most)


def test_given_and_odd_documents(spark):
    for folder in ("odd", "sf0.01"):
        docs = spark.read.parquet(f"{data_root()}/{folder}/documents.parquet").select("text", "lang").collect()
        assert sorted(map(tuple, phrases(spark, f"{data_root()}/{folder}").collect())) == plain_collocations(docs)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert find_collocations(empty).count() == 0 and phrase_counts(empty).count() == 0
