"""The whole pipeline over rows that the test makes up: copies, secrets, junk, nulls and an empty table."""

import os
import random

import corpus_pipeline
from waypoint.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=120):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("etaoinshrdlu", k=rnd.randint(2, 8))) for _ in range(words))


def test_each_stage_takes_effect(spark, tmp_path):
    clean = {n: prose(n) for n in range(40)}
    secret = f"{prose(77)} password=made-up-for-this-test {prose(78)}"
    rows = [(n, t) for n, t in clean.items()] + [(100, clean[0]), (100, clean[0]), (None, clean[1]), (101, None), (102, ""), (103, "too short"), (104, "buy now " * 90), (105, secret)]
    spark.createDataFrame([(n, t, "en", "one", len(t or "")) for n, t in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "lang", "source", "tokens"]
    found = result.collect()
    # With one source, the mix takes every document once. Copies, junk and empty texts are gone.
    assert sorted(r["doc_id"] for r in found) == [*range(40), 105]
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    letters = {i: token for token, i in ranks.items()}
    text = {r["doc_id"]: b"".join(letters[i] for i in r["tokens"]).decode() for r in found}
    assert {n: text[n] for n in clean} == clean
    assert text[105] == secret.replace("password=made-up-for-this-test", "[secret]")


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
