"""The quality and language models: held-out accuracy on made-up texts, and odd rows."""

import random

from pyspark.sql import functions as F

from waypoint.llm import language_id, quality_model


def test_quality_on_held_out_texts(spark):
    rnd = random.Random(10)
    word = lambda: "".join(rnd.choices("etaoinshr", k=rnd.randint(1, 8)))

    def text(good):
        words = [word() for _ in range(rnd.randint(5, 300))]
        return " ".join(words) if good else rnd.choice([" ".join(f"{w}##" for w in words), " ".join(words[:3] * 40), " ".join(words).upper() + "!!"])

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0), 1) for i in range(800)]
    measured = quality_model.measure(spark.createDataFrame(rows, "doc_id long, text string, label int, score int"))
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:500]] + [(1, None), (2, 7)], "doc_id long, label int")
    model = quality_model.fit(measured.join(labels, "doc_id"))
    score = {r["doc_id"]: r["score"] for r in quality_model.with_score(measured, model).collect()}
    assert sum((score[i] >= 0.5) == (label == 1) for i, _, label, _ in rows[500:]) > 285
    odd = quality_model.measure(spark.createDataFrame([(1, None), (2, ""), (3, "a" * 200000)], "doc_id long, text string"))
    assert all(0 <= r["score"] <= 1 for r in quality_model.with_score(odd, model).collect())
    assert quality_model.fit(measured.join(labels.limit(0), "doc_id")) is None
    assert {r["score"] for r in quality_model.with_score(odd, None).collect()} == {0.5}


def test_language_on_held_out_texts(spark):
    rnd = random.Random(11)
    for n_languages in (2, 4, 9):
        syllables = {f"l{n}": ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyzéñß", k=2)) for _ in range(12)] for n in range(n_languages)}
        text = lambda lang: " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(25))
        rows = [(i, text(lang), lang, "clash") for i, lang in enumerate(rnd.choices(list(syllables), k=600))]
        docs = spark.createDataFrame([*rows, (None, None, "l0", ""), (900, "12 !", None, ""), (901, "x", None, "")], "doc_id long, text string, lang string, score string")
        code = language_id.fit(docs.filter("doc_id < 400"))
        found = {r["doc_id"]: r for r in language_id.predict(docs, code).collect()}
        assert sum(found[i]["lang_pred"] == lang for i, _, lang, _ in rows[400:]) > 195
        assert found[None]["lang_pred"] == found[900]["lang_pred"] == "und" and found[901]["lang_pred"] in syllables
    assert language_id.fit(docs.limit(0)) is None
    assert {r["lang_pred"] for r in language_id.predict(docs, None).collect()} == {"und"}
    one = language_id.fit(docs.filter("lang = 'l1'"))
    assert {r["lang_pred"] for r in language_id.predict(docs.filter(F.col("doc_id") < 400), one).collect()} == {"l1"}
