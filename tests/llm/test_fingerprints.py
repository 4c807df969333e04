"""I-Match fingerprints on small made-up texts, and the order of neighbouring documents."""

import random

from pyspark.sql import functions as F

from waypoint.llm import imatch, neighbours, queries

SCHEMA = "doc_id long, text string, term string, s0 int"


def test_equal_edited_and_unrelated_texts(spark):
    rnd = random.Random(9)
    vocabulary = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(2000)]
    prose = lambda: rnd.choices(vocabulary, k=120)
    texts = [prose() for _ in range(300)]
    rows = [(i, " ".join(t), "clash", 1) for i, t in enumerate(texts)]
    rows += [(1000 + i, " ".join(reversed(t)), "", 1) for i, t in enumerate(texts[:50])]
    rows += [(2000 + i, " ".join(t[:90] + prose()[:30]), "", 1) for i, t in enumerate(texts[:50])]
    rows += [(3000, None, "", 1), (3001, " ", "", 1), (3002, "odd ones", "", 1), (3003, "ones odd odd", "", 1), (3004, "other", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    prints = imatch.fingerprints(docs.select(F.col("doc_id").alias("id"), "text"), imatch.lexicon(docs))
    found = dict(prints.collect())
    assert len(found) == len(rows) and all(len(f) == 256 for f in found.values())
    assert all(found[i] == found[1000 + i] for i in range(50)), "order and repeats do not count"
    assert found[3000] == found[3001] == "0" * 256 and found[3002] == found[3003] != found[3004]
    pairs = spark.createDataFrame([(found[i], found[2000 + i], found[i + 100]) for i in range(50)], "a string, near string, far string")
    like = pairs.select(imatch.likeness(F.col("a"), F.col("near")), imatch.likeness(F.col("a"), F.col("far")), imatch.likeness(F.col("a"), F.col("a"))).collect()
    assert sum(r[0] for r in like) / 50 > 0.3 > 0.1 > sum(r[1] for r in like) / 50 and all(r[2] == 1 for r in like)


def test_copies_keep_their_words_in_the_lexicon(spark):
    rnd = random.Random(11)
    vocabulary = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(2000)]
    texts = [" ".join(rnd.choices(vocabulary, k=60)) for _ in range(200)]
    once = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    copied = once.union(spark.createDataFrame([(1000 + i, texts[0], "clash", 1) for i in range(100)], SCHEMA))
    terms = lambda docs: {r["term"] for r in imatch.lexicon(docs).collect()}
    assert terms(copied) == terms(once) >= set(texts[0].split())


def test_next_document_and_edited_text(spark):
    texts = {7: "abcdefg", 3: None, 12: "🙂🙂xyz", 900: "k", 5: "", 4: "0123456789"}
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], SCHEMA).repartition(3)
    order = neighbours.next_ids(docs)
    ids = sorted(texts, reverse=True)
    following = dict(zip(ids, ids[1:] + ids[:1]))
    assert {r["doc_id"]: r["next_id"] for r in order.collect()} == following
    half = lambda t: len(t or "") // 2
    edited = {i: (t or "")[: len(t or "") - half(t)] + (texts[following[i]] or "")[: half(t)] for i, t in texts.items()}
    assert dict(neighbours.edited_texts(docs, order).collect()) == edited


def test_every_row_has_one_result_whatever_its_id(spark, tmp_path):
    rnd = random.Random(13)
    ids = [1, 2, 2, None, None, *[7] * 20, *range(10, 30)]
    rows = [(i, " ".join("".join(rnd.choices("abcd", k=3)) for _ in range(n + 1)), "clash", 1) for n, i in enumerate(ids)]
    rows += rows[:4]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_fingerprints(spark, str(tmp_path)).select("doc_id", "n_chars").collect()
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=key) == sorted(((r[0], len(r[1])) for r in rows), key=key)


def test_a_large_lexicon_gives_the_same_fingerprints(spark, monkeypatch):
    texts = [f"w{n} w{n + 1} w{n % 7} common" for n in range(60)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    lexicon = imatch.lexicon(docs)
    broadcast = sorted(imatch.fingerprints(docs, lexicon).collect())
    monkeypatch.setattr(imatch, "BROADCAST_TERMS", 0)
    assert sorted(imatch.fingerprints(docs, lexicon).collect()) == broadcast
