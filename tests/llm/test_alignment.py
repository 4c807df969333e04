"""Token alignment against plain loops over byte ranges."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers

from waypoint.llm import alignment


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = tokenizers.Tokenizer.from_file(f"{folder}/{alignment.BYTE_BPE_FILE}")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_FILE}")
    letters = alignment.byte_letters()
    of_a = lambda i: bytes(letters[c] for c in byte_level.id_to_token(i))
    of_b = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    rows, links = [], []
    for text in texts:
        a = byte_level.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if b"".join(map(of_a, a)) != f" {text}".encode() or b"".join(map(of_b, b)) != f" {text}".encode():
            a, b = [], []
        ranges = []
        for ids, size in ((a, of_a), (b, of_b)):
            ends = np.cumsum([len(size(i)) for i in ids]).tolist()
            ranges.append(list(zip(ids, [0, *ends], ends)))
        links.append([(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e])
        cuts = sorted({e for *_, e in ranges[0]} & {e for *_, e in ranges[1]})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if begin < e <= end) for side in ranges)
            for begin, end in zip([0, *cuts], cuts)
        ]
        rows.append([len(a), len(b), len(cuts), len(links[-1]), ";".join(groups)])
    counts = Counter(pair for of_doc in links for pair in of_doc)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (*row, sum(counts[p] == most[p[1]] for p in of_doc), sum(counts[p] for p in of_doc)) for row, of_doc in zip(rows, links)
    ]


def test_alignment_equals_plain_loops(spark):
    rnd = random.Random(3)
    texts = [None, "", " ", "a▁b", "x\0y", "<s> <0x41> <|endoftext|>", "naïve café 漢字 🙂", " " * 12000 + "x", "Straße\r\n\tend "]
    texts += ["".join(rnd.choices("aetinosh  .,\nßé漢1", k=rnd.choice([1, 9, 200]))) for _ in range(60)]
    texts += ["the other other thing"] * 3
    docs = spark.createDataFrame([(i // 2, t, "clash", i) for i, t in enumerate(texts)], "doc_id long, text string, groups string, pairs int")
    expected = sorted((i // 2, *row) for i, row in enumerate(plain_alignment(texts)))
    assert sorted(map(tuple, alignment.align(docs).collect())) == expected
    assert alignment.align(docs.limit(0)).count() == 0
    assert alignment.align(docs.filter("text is null")).collect() == [(0, 0, 0, 0, 0, "", 0, 0)]


def test_pieces_of_the_merge_path_give_the_same_links():
    rnd = random.Random(4)
    for _ in range(200):
        last = rnd.randint(1, 60)
        a, b = (np.array(sorted({last, *(rnd.randint(1, last) for _ in range(rnd.randint(0, 40)))})) for _ in range(2))
        whole = alignment.overlaps(a, b, 1000)
        parts = alignment.overlaps(a, b, rnd.randint(1, 9))
        assert sorted(zip(*map(np.ndarray.tolist, whole[:2]))) == sorted(zip(*map(np.ndarray.tolist, parts[:2])))
        assert all((p == q).all() for p, q in zip(whole[2:], parts[2:]))
