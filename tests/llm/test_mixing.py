"""Source mix: targets against plain water-filling, and what is taken against the targets."""

import random

import pytest

from waypoint.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, copies int"


def filled(sizes, weights, most):
    """Hand out all words by weight; clamp sources above their limit and hand out the excess again."""
    target, free, left = {}, dict(weights), float(sum(sizes.values()))
    while free:
        level = left / sum(free.values())
        over = [s for s in free if level * free[s] > most * sizes[s]]
        if not over:
            return target | {s: level * w for s, w in free.items()}
        for s in over:
            target[s] = float(most * sizes[s])
            left -= target[s]
            del free[s]
    return target


def test_targets_and_taken_words(spark):
    rnd = random.Random(8)
    sources = ["b", "a", "é", "", None, "tiny", "Z"]
    rows = [(i, " w" * rnd.randint(0, 30), "b" if rnd.random() < 0.4 else rnd.choice(sources[:5] + ["Z"]), "clash", 1) for i in range(6000)]
    rows += [(7000, "one two", "tiny", "", 1), (None, None, "a", "", 1), (None, "x", None, "", 1), rows[0], (7001, "", "nothing", "", 1)]
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sizes(docs).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mixing.mix_sizes(docs.repartition(3)).collect()))
    by_target = {}
    for r in got:
        assert r["taken"] <= 3 * r["size"]
        by_target.setdefault((r["source_size"], round(r["target"], 6)), []).append(r["taken"])
    assert set(by_target) == {(sizes[s], round(want[s], 6)) for s in sizes}
    for (size, target), taken in by_target.items():
        assert sum(taken) == pytest.approx(target, abs=60)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in got)


def test_empty_table(spark):
    assert mixing.mix_sizes(spark.createDataFrame([], SCHEMA)).count() == 0
