"""Quality rules against a plain Python count, and their verdict on odd and on made-up junk texts."""

import random
import re
from collections import defaultdict

import pytest

from waypoint.llm import divergence

SCHEMA = "doc_id long, text string, lang string, kept string, judged int"
WORDS = "the of and to in is that it was for on are with as by at from this have be".split()


def counted(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words by the plain definition."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    at = defaultdict(list)
    for i in range(len(words) - 7):
        at[tuple(words[i : i + 8])].append(i)
    repeated = {i + k for starts in at.values() if len(starts) > 1 for i in starts for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    prose = lambda n: " ".join(rnd.choice(WORDS) + rnd.choice(["", "", "", rnd.choice("abcdefgh")]) for _ in range(n)) + "."
    passage = prose(12)
    return [
        None, "", " \n\t ", "one", "é 漢字 🙂 #|<\n\n é", passage, f"{passage} {passage}", f"{passage} so {passage}\n{passage}\n{passage}",
        "la " * 9, "la " * 5000, " x y z", "a\x0bb\x0cc\rd\x1ce", *(prose(n) for n in (7, 8, 9, 150, 400, 20000)),
        *("".join(rnd.choice("ab \n") for _ in range(300)) for _ in range(20)),
    ]


def test_counts_match_plain_definition(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc"]["doc_id"]: r["judged"] for r in divergence.judge(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, chars, symbols, lines, repeats = want = counted(text)
        j = got[i]
        assert (j["n_words"], j["word_chars"], j["n_symbols"], j["n_dup_lines"], j["n_repeat_words"]) == want, text
        assert j["base_failed"] == (n < 20 or 100 * repeats > 30 * n)
        assert not (j["base_failed"] and j["kept"])


def test_keeps_prose_and_rejects_texts_unlike_their_language(spark):
    rnd = random.Random(4)
    prose = lambda: " ".join(rnd.choice(WORDS) if rnd.random() < 0.5 else "".join(rnd.choices("etaoinshr", k=6)) for _ in range(200))
    good = [(i, prose(), rnd.choice(["en", None]), None, None) for i in range(60)]
    # Made-up junk: symbols between all letters, and prose without any common word.
    bad = [(100, " ".join("#%4" for _ in range(9)) + " " + " ".join(f"{i}|$" for i in range(200)), "en", None, None),
           (101, " ".join("".join(rnd.choices("etaoinshr", k=6)) for _ in range(300)), "en", None, None)]
    kept = {r[0] for r in divergence.judge(spark.createDataFrame(good + bad, SCHEMA)).filter("judged.kept").select("doc.doc_id").collect()}
    assert kept == {r[0] for r in good}


def test_copies_of_a_junk_page_do_not_become_the_measure(spark):
    rnd = random.Random(8)
    prose = lambda: " ".join(rnd.choice(WORDS) if rnd.random() < 0.5 else "".join(rnd.choices("etaoinshr", k=6)) for _ in range(200))
    good = [(i, prose(), "en", None, None) for i in range(60)]
    # A made-up junk page that holds a third of all rows.
    junk = " ".join(f"{i}|$#%" for i in range(600))
    docs = spark.createDataFrame(good + [(100 + i, junk, "en", None, None) for i in range(30)], SCHEMA)
    kept = {r[0] for r in divergence.judge(docs).filter("judged.kept").select("doc.doc_id").collect()}
    assert kept == {r[0] for r in good}


def test_language_without_common_words_is_judged_by_its_characters(spark):
    rnd = random.Random(10)
    clause = lambda: "".join(chr(rnd.randrange(0x4E00, 0x9000)) for _ in range(9))
    good = [(i, " ".join(clause() for _ in range(150)), "zh", None, None) for i in range(20)]
    # Made-up junk: symbols and digits only.
    junk = (100, " ".join(f"{i}|$#%" for i in range(150)), "zh", None, None)
    rows = divergence.judge(spark.createDataFrame([*good, junk], SCHEMA)).select("doc.doc_id", "judged.*").collect()
    assert {r["doc_id"] for r in rows if r["kept"]} == {r[0] for r in good}
    assert all(r["word_distance"] is None for r in rows)


def test_empty_table(spark):
    assert divergence.judge(spark.createDataFrame([], SCHEMA)).count() == 0
