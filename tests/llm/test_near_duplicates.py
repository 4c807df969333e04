"""SimHash groups against comparing all pairs."""

import random
import re

import xxhash

from waypoint.llm import simhash

SCHEMA = "doc_id long, text string, bits string, component_id int"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """Smallest index reachable over values within two bits, for each value."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints_and_groups(spark):
    rnd = random.Random(5)
    prose = lambda n: " ".join("".join(rnd.choices("abcdeÉ", k=3)) for _ in range(n))
    long = prose(20000)
    texts = [None, "", " \n", "One", "one", "a b", "a b c", "x\x1cy z", long, long + " end", *(prose(n) for n in range(1, 40))]
    texts += [t and t.upper() for t in texts[10:20]]
    rows = simhash.near_duplicates(spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert {r["doc_id"]: r["bits"] % 2**64 for r in rows} == dict(enumerate(prints))
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(plain_groups(prints)))


def test_crowded_buckets_lose_no_link(spark):
    """Chains and clouds of close values overfill the buckets, so both ways of linking are at work."""
    rnd = random.Random(6)
    values = [0, 2**64 - 1, 2**63]
    for _ in range(6):
        centre = rnd.getrandbits(64)
        values += [centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.choice([1, 2, 3, 5]))) for _ in range(90)]
        for _ in range(30):
            centre ^= sum(1 << b for b in rnd.sample(range(64), 2))
            values.append(centre)
    values = list(dict.fromkeys(values))
    nodes = spark.createDataFrame([(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(values)], "node long, bits long")
    component = dict(simhash.connected_components(simhash.near_links(nodes)).collect())
    assert [component.get(i, i) for i in range(len(values))] == plain_groups(values)


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks()
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_one_of_each_and_empty_table(spark):
    docs = spark.createDataFrame([(3, "a b c d", "x", 1), (2, "A b c d", "y", 2), (None, "a b c d", "z", 3), (5, "q r s t", "w", 4)], SCHEMA)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["bits"] for r in kept.collect()) == ["w", "y"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    groups = {"a b c d": [4, 4, 9], "e f g h": [None, None], "i j k l": [9], "m n o p": [None, 6, 6], "q r s t": [4]}
    docs = spark.createDataFrame([(i, t, "clash", 1) for t, ids in groups.items() for i in ids], SCHEMA)
    kept = sorted((r["text"], r["doc_id"]) for r in simhash.one_of_each(docs).collect())
    assert kept == [("a b c d", 4), ("e f g h", None), ("i j k l", 9), ("m n o p", 6), ("q r s t", 4)]


def test_rows_without_an_id_link_the_others(spark, monkeypatch):
    """A chain of fingerprints two bits apart, of which every other row has no id."""
    values = [0b1, 0b111, 0b11111, 0b1111111, 1 << 40 | 1 << 50 | 1 << 60 | 1 << 20]
    monkeypatch.setattr(simhash, "fingerprint", lambda text: simhash.F.col(text).cast("long"))
    docs = spark.createDataFrame([(i if i % 2 else None, str(v)) for i, v in enumerate(values)], "doc_id long, text string")
    rows = simhash.near_duplicates(docs).collect()
    assert {r["bits"]: r["component_id"] for r in rows} == dict(zip(values, [1, 1, 1, 1, None]))
