"""Phrases against a plain count of all word sequences."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from waypoint.llm import phrases


def plain(rows, least, n_best):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {
            q[i : i + size]
            for q, a in found.items() for size in range(2, len(q)) for i in range(len(q) - size + 1)
            if 100 * a >= 80 * f[q[i : i + size]]
        }
        scored = []
        for p in found.keys() - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:n_best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def odd_rows(rnd):
    vocabulary = ["the", "The", "of", "a", "é", "漢字", "x y", "<b>", " ", *(f"w{n}" for n in range(20))]
    glue = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\r\n", "?!"]
    prose = lambda n: "".join(rnd.choice(vocabulary[: rnd.randint(3, 29)]) + rnd.choice(glue) for _ in range(n))
    rows = [(None, "en"), ("", None), (" \n", "en"), ("a " * 200, "en"), ("a a b a a b " * 40, None), ("one", "xx"), ("New York City Hall. " * 50, "und")]
    return rows + [(prose(rnd.randint(1, 200)), rnd.choice(["en", "en", "de", None])) for _ in range(120)]


@pytest.mark.parametrize("tile", [2, 1024])
def test_phrases_equal_a_plain_count(spark, monkeypatch, tile):
    monkeypatch.setattr(phrases, "TILE", tile)
    monkeypatch.setattr(phrases, "BUCKET_WORDS", 100 * tile)
    rows = odd_rows(random.Random(tile))
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "text string, lang string, word string").repartition(5)
    found = phrases.best(phrases.mine(docs), 40).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    assert sorted(map(tuple, found.collect())) == plain(rows, phrases.LEAST_COUNT, 40)
    assert phrases.mine(docs.limit(0)).count() == 0


def test_pairs_are_counted_once_in_dense_and_sparse_tiles():
    rnd = np.random.default_rng(3)
    left, right = (np.minimum(rnd.zipf(1.2, 50_000), 9_000).astype(np.int64) - 1 for _ in range(2))
    first, second, counts, of = phrases.count_pairs(left, right)
    assert Counter(zip(left.tolist(), right.tolist())) == Counter(dict(zip(zip(first.tolist(), second.tolist()), counts.tolist())))
    assert (first[of] == left).all() and (second[of] == right).all()


def test_scores_stay_exact_beyond_64_bits(spark):
    many = 6 * 10**12 + 1
    row = spark.createDataFrame([(["a", "b"], [many + 2, many], [many + 1, many], many)], "words array<string>, heads array<long>, tails array<long>, count long")
    assert row.select(phrases._weakest_cut()["score"]).first()[0] == 2_000_000 * many // (2 * many + 3)
