"""BPE ids against the tokenizer library, and an exact round trip."""

import os
import random

import tiktoken

from waypoint.llm import bpe


def test_ids_and_round_trip(spark):
    rnd = random.Random(7)
    letters = "abcdeinst  \n'sé ßà漢字🙂 12\t\x1c\x85\u3000ABZ.-=\0"
    texts = [None, "", " ", "  ", "a\n b", "a \u3000b", "<|endoftext|>", "a" * 5000, "-" * 999, "é" * 300, " it's  's"]
    texts += ["".join(rnd.choices(letters, k=rnd.choice([1, 5, 50, 900]))) for _ in range(500)]
    texts += ["".join(rnd.choices("abcin ", k=3)) * rnd.randint(1, 40) for _ in range(300)]
    tokenizer = bpe.Tokenizer(spark)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = docs.select("doc_id", tokenizer.encode("text").alias("ids")).select("*", tokenizer.decode("ids").alias("back")).collect()
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text) and bytes(r["back"]) == text.encode()
    assert docs.limit(0).select(tokenizer.encode("text")).count() == 0


def test_a_worker_forgets_long_units(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_LETTERS", 5000)
    encoder = bpe.TextEncoder(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)))
    # Two spaces in a row make a whole text one unit.
    texts = [f"{n}  " + "word " * 600 for n in range(9)]
    ids = [encoder.encode(bpe.pa.array([t])).to_pylist()[0] for t in texts]
    assert sum(map(len, encoder.unit)) < 10_000
    assert ids == bpe.TextEncoder(encoder.replay.ranks).encode(bpe.pa.array(texts)).to_pylist()
