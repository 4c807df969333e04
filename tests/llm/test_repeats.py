"""Removal of repeated passages against a plain count of all 200-byte strings."""

import random
from collections import Counter

import numpy as np

from waypoint.llm import repeats

W = repeats.WINDOW


def plain(texts):
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + W] for t in raw for i in range(len(t) - W + 1))
    rows = []
    for t in raw:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - W + 1):
            if counts[t[i : i + W]] > 1:
                gone[i : i + W] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        rows.append((len(t), len(t) - len(kept), int(np.count_nonzero(gone[:-1] & ~gone[1:])), kept))
    return rows


def odd_texts(rnd):
    prose = lambda n: "".join(rnd.choices("abcde é漢", k=n))
    passage, page = prose(260), prose(1500)
    texts = [None, "", "short", "short", "a" * 500, "ab" * 300, "a" * 199, "b" * 200, "b" * 200, page, page, page + "x"]
    texts += [prose(rnd.randint(0, 300)) + passage[rnd.randint(0, 50) : rnd.randint(150, 260)] + prose(rnd.randint(0, 300)) for _ in range(25)]
    for _ in range(15):  # near copies: a letter changed at one to four places
        edited = list(page)
        for at in rnd.sample(range(len(page)), rnd.randint(1, 4)):
            edited[at] = "Z"
        texts.append("".join(edited))
    return texts + [prose(90) * 5, "漢" * 150]


def test_removed_bytes_equal_a_plain_count(spark):
    texts = odd_texts(random.Random(11))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "key long, text string, start string")
    found = repeats.without_repeats(docs).select("key", "left.*").collect()
    assert [tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r[1:])) for r in sorted(found)] == plain(texts)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_runs_hold_every_window_once_across_chunks(monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 700)
    raw = [(t or "").encode() for t in odd_texts(random.Random(12))]
    data, ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(t) for t in raw])
    document, start, windows, back, *_ = repeats.find_runs(data, ends)
    covered = [(d, s + w) for d, s, n in zip(document.tolist(), start.tolist(), windows.tolist()) for w in range(n)]
    assert sorted(covered) == [(d, s) for d, t in enumerate(raw) for s in range(len(t) - W + 1)]
    assert (back - windows + 1 >= 0).all() and (back < repeats.OFFSETS).all()
