"""Language ID by error-correcting output codes.

Every language gets a codeword of bits. For each bit, a binary classifier over
hashed letter pairs and triples tells the languages with a 1 there from those
with a 0. A text's predicted bits need not be a codeword: the language whose
codeword has the least loss wins, where a bit counts by how reliably its
classifier tells that language. A close runner-up marks the text as ambiguous.

Fitting uses a bounded sample of labelled documents, at most about
`docs_per_language` of each language, chosen by a hash of their id.
Defined results for odd input: texts that are null or have no letter are `und`
with score 0, and so is every text if there is nothing to learn from; rows
without a language are not learned from.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.sources.tables import stored

GRAM_BITS = 14
UNKNOWN = "und"
# Letters as they are (A-Z lower-cased), bytes of other scripts too; all else separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def gram_counts(text: bytes) -> np.ndarray:
    """How often each hashed pair and triple of bytes occurs in a text."""
    b = np.frombuffer(b" " + b" ".join(text.translate(_FOLD).split()) + b" ", np.uint8).astype(np.uint32)
    pairs = (b[:-1] << np.uint32(8)) | b[1:]
    triples = ((pairs[:-1] << np.uint32(8)) | b[2:]) + np.uint32(1 << 24)
    hashed = np.concatenate([pairs, triples]) * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)
    return np.bincount(hashed, minlength=1 << GRAM_BITS)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """n codewords of -1 and 1: all ways to part few languages in two, else the best spread of random ones."""
    if n <= 5:
        splits = [s for s in itertools.product((1, -1), repeat=n) if s[0] == 1 and -1 in s]
        return np.array(splits, float).reshape(-1, n).T
    random = np.random.default_rng(seed)
    drawn = [random.choice((-1.0, 1.0), (n, 10 * int(np.ceil(np.log2(n))))) for _ in range(50)]
    return max(drawn, key=lambda code: -(code @ code.T - 1e9 * np.eye(n)).max())


@dataclass(frozen=True)
class LanguageCode:
    languages: tuple[str, ...]
    code: np.ndarray  # languages x bits
    reliability: np.ndarray  # languages x bits, each language's sum to 1
    weights: np.ndarray  # grams x bits: log-odds of a 1

    # Evidence stops growing after so many grams; neighbouring grams are far from independent.
    most_grams = 60
    clear_margin = 0.1

    def decide(self, text: bytes) -> tuple[str, float, bool]:
        """Language, score (0 to 1) and whether another language is about as close."""
        counts = gram_counts(text)
        n = max(counts.sum(), 1)
        bits = counts @ self.weights / n * min(n, self.most_grams)
        loss = (self.reliability * np.logaddexp(0, -self.code * bits)).sum(axis=1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = int(share.argmax())
        runner_up = max(np.delete(share, best), default=0.0)
        return self.languages[best], float(share[best]), bool(share[best] - runner_up < self.clear_margin)


def fit(docs: DataFrame, docs_per_language: int = 5000) -> LanguageCode | None:
    """The code of (doc_id, text, lang) rows; None without any labelled text."""
    labelled = docs.select("doc_id", "text", "lang").filter("lang is not null and text is not null")
    # One row per language, stored so that Spark sees its size and need not move texts to join it.
    sizes = stored(labelled.groupBy(F.col("lang").alias("of")).agg((docs_per_language / F.count("*")).alias("part")), "language-sizes")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.join(sizes, F.col("lang") == F.col("of")).filter(draw < F.col("part")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                totals[lang] = totals.get(lang, 0) + gram_counts(text)
        for lang, total in totals.items():
            used = np.nonzero(total)[0]
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "gram": used, "n": total[used]})

    grams = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    profiles: dict[str, np.ndarray] = {}
    for row in grams.groupBy("lang").agg(F.collect_list(F.struct("gram", "n")).alias("grams")).toLocalIterator():
        profiles[row["lang"]] = profile = np.full(1 << GRAM_BITS, 0.5)
        profile[[g["gram"] for g in row["grams"]]] += [g["n"] for g in row["grams"]]
        profile /= profile.sum()
    if not profiles:
        return None
    languages = tuple(sorted(profiles))
    shares = np.array([profiles[lang] for lang in languages])
    code = codewords(len(languages))
    ones, zeros = code > 0, code < 0
    weights = np.log((shares.T @ ones) / ones.sum(axis=0)) - np.log((shares.T @ zeros) / zeros.sum(axis=0)) if code.size else np.zeros((1 << GRAM_BITS, 0))
    right = np.maximum(code * (shares @ weights), 1e-6)
    return LanguageCode(languages, code, right / np.maximum(right.sum(axis=1, keepdims=True), 1e-6), weights)


def predict(docs: DataFrame, code: LanguageCode | None) -> DataFrame:
    """doc_id, lang_pred, score, ambiguous of every document."""
    if code is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))

    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def decide(texts: pa.Array) -> pa.Array:
        decided = [code.decide(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array([dict(zip(("lang", "score", "ambiguous"), d)) for d in decided], pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]))

    has_letter = F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False))
    found = docs.select("doc_id", has_letter.alias("has_letter"), decide("text").alias("d"))
    known = lambda value, other: F.when(F.col("has_letter"), F.col(f"d.{value}")).otherwise(F.lit(other))
    return found.select(
        "doc_id", known("lang", UNKNOWN).alias("lang_pred"), known("score", 0.0).alias("score"), known("ambiguous", False).alias("ambiguous")
    )
