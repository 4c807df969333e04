"""Quality rules: reject documents whose characters or common words are unlike their language.

The references are measured on the corpus itself: for every value of `lang`,
the shares of character classes and of the words that make up at least
`common_share` of all its words (so at most 1 / common_share of them). Each
distinct text counts once there, so a page with many copies is no measure for the others. A
document is compared with its language's references by Jensen-Shannon
distance (0 alike, 1 disjoint). Short documents have ragged histograms, so each
comparison needs a least number of words; below it, only the base rules count.

Defined results for odd input: null texts have no words and fail the base
rules; documents without a language form one language; a language without
common words is compared by its characters only; repeated rows get equal
results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypoint.llm.text import SPACE, let, whole, with_weights, words
from waypoint.sources.tables import stored

CHARACTER_CLASSES = (r"\p{L}&&[^\p{Lu}]", r"\p{Lu}", r"\p{N}", r"""\p{P}&&[.,;:!?'"()-]""")  # and all others


@dataclass(frozen=True)
class QualityRules:
    least_words: int = 20
    most_repeated_percent: int = 30
    window: int = 8
    common_share: float = 0.01
    least_words_for_characters: int = 20
    farthest_characters: float = 0.35
    least_words_for_common_words: int = 100
    farthest_common_words: float = 0.27


def repeated_words(of: Column, width: int) -> Column:
    """How many words lie in a window of `width` words that occurs twice or more in the same text."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))

        def repeats(rows: Column) -> Column:
            same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
            return F.array_sort(F.transform(
                F.filter(rows, lambda r, i: same(r, F.get(rows, i - 1)) | same(r, F.get(rows, i + 1))), lambda r: r["at"]
            ))

        def total(starts: Column) -> Column:
            fresh = F.transform(starts, lambda s, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - s, F.lit(width))))
            return F.aggregate(fresh, F.lit(0), lambda a, b: a + b)

        return let(let(ordered, repeats), total)

    # Hashes of longer and longer windows, each from two shorter ones. Where no shorter window repeats, no longer one does.
    differ = lambda h: F.size(F.array_distinct(h)) == F.size(h)
    half = width // 2
    shorter = let(F.transform(of, lambda w: F.xxhash64(w)), _windows(half))
    full = lambda h: F.slice(F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + width - half))), F.lit(1), F.size(of) - width + 1)
    return F.when(F.size(of) < width, 0).otherwise(
        let(shorter, lambda h: F.when(differ(h), 0).otherwise(let(full(h), lambda f: F.when(differ(f), 0).otherwise(covered(f)))))
    )


def _windows(width: int) -> Callable[[Column], Column]:
    """Hashes of single words to hashes of windows; the last ones, cut short by the end, hash what is there."""

    def build(hashes: Column, length: int = 1) -> Column:
        if length >= width:
            return hashes
        apart = min(length, width - length)
        pairs = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + apart)))
        return let(pairs, lambda longer: build(longer, length + apart))

    return lambda hashes: build(hashes)


def _without(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def _without_small_letters(text: Column) -> Column:
    """What few characters most texts have besides; searching it for others costs little."""
    return F.regexp_replace(text, f"[{CHARACTER_CLASSES[0]}]+", "")


def class_counts(text: Column, rest: Column | None = None) -> Column:
    """Characters of each class in a text without white space; the last count is of all others.

    `rest` is the text without small letters, if at hand.
    """

    def counts(t: Column, rest: Column) -> Column:
        named = F.array(F.length(t) - F.length(rest), *(F.length(rest) - _without(rest, c) for c in CHARACTER_CLASSES[1:]))
        return let(named, lambda n: F.concat(n, F.array(F.length(t) - F.aggregate(n, F.lit(0), lambda a, b: a + b))))

    if rest is not None:
        return counts(text, rest)
    return let(text, lambda t: let(_without_small_letters(t), lambda r: counts(t, r)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of counts or shares, to base 2."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    total = lambda h: F.aggregate(h, F.lit(0.0), lambda a, b: a + b)
    shares = lambda h: let(total(h), lambda n: F.transform(h, lambda v: F.coalesce(F.try_divide(v, n), F.lit(0.0))))
    parts = F.zip_with(let(p, shares), let(q, shares), lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(total(parts) / 2, F.lit(0.0)))


def language_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """language, classes (characters per class), common (words), shares (per common word, then all others)."""
    found = with_weights(docs, "lang").select("lang", "weight", F.explode(F.split(whole(F.col("text")), f"{SPACE}+")).alias("word"))
    counts = stored(found.filter("word <> ''").groupBy("lang", "word").agg(F.round(F.sum("weight")).alias("count")), "language-words")
    n_classes = range(len(CHARACTER_CLASSES) + 1)
    # One row per language, stored so that Spark sees its size and need not move words to join it.
    totals = stored(
        counts.withColumn("classes", class_counts(F.col("word")))
        .groupBy(F.col("lang").alias("language"))
        .agg(
            F.sum("count").alias("n_words"),
            F.array(*(F.sum(F.col("classes")[i] * F.col("count")).cast("double") for i in n_classes)).alias("classes"),
        ),
        "language-classes",
    )
    by_word = counts.groupBy("lang", F.lower("word").alias("word")).agg(F.sum("count").alias("count"))
    common = (
        by_word.join(totals, F.col("lang").eqNullSafe(F.col("language")))
        .filter(F.col("count") >= rules.common_share * F.col("n_words"))
        .groupBy(F.col("language").alias("of"))
        .agg(F.sort_array(F.collect_list(F.struct("word", (F.col("count") / F.col("n_words")).alias("share")))).alias("top"))
    )
    top = F.coalesce(F.col("top.share"), F.array().cast("array<double>"))
    rest = F.lit(1.0) - F.aggregate(top, F.lit(0.0), lambda a, b: a + b)
    return stored(
        totals.join(common, F.col("language").eqNullSafe(F.col("of")), "left").select(
            "language", "classes", F.coalesce(F.col("top.word"), F.array().cast("array<string>")).alias("common"),
            F.concat(top, F.array(F.greatest(rest, F.lit(0.0)))).alias("shares"),
        ),
        "language-references",
    )


def _measures(text: Column, width: int) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(f"[^{SPACE[1:]}")))

    def of(w: Column) -> Column:
        return let(F.array_join(w, ""), lambda joined: let(_without_small_letters(joined), lambda rest: F.struct(
            w.alias("words"),
            F.size(w).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            (F.length(rest) - _without(rest, "#*$%&|<>")).cast("long").alias("n_symbols"),
            let(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"),
            repeated_words(w, width).cast("long").alias("n_repeat_words"),
            F.transform(class_counts(joined, rest), lambda n: n.cast("double")).alias("classes"),
        )))

    return let(words(text), of)


def _common_counts(w: Column, common: Column) -> Column:
    """How often each common word occurs, then all other words together."""
    hits = F.filter(w, lambda word: F.array_contains(common, F.lower(word)))
    return let(F.transform(hits, F.lower), lambda h: F.concat(
        F.transform(common, lambda c: F.size(F.filter(h, lambda word: word == c)).cast("double")),
        F.array((F.size(w) - F.size(h)).cast("double")),
    ))


def judge(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """doc (the whole row) and judged: its counts, distances, base_failed and kept."""
    references = language_references(docs.select("lang", "text"), rules)
    rows = docs.select(F.struct("*").alias("doc")).join(references, F.col("doc.lang").eqNullSafe(F.col("language")), "left")
    m = lambda name: F.col(f"m.{name}")
    characters = F.when(m("n_words") >= rules.least_words_for_characters, distance(m("classes"), F.col("classes")))
    common = F.when(
        (m("n_words") >= rules.least_words_for_common_words) & (F.size("common") > 0), distance(_common_counts(m("words"), F.col("common")), F.col("shares"))
    )
    base_failed = (m("n_words") < rules.least_words) | (100 * m("n_repeat_words") > rules.most_repeated_percent * m("n_words"))
    unlike = lambda d, most: F.coalesce(F.col(d) > most, F.lit(False))
    measured = rows.select("doc", "classes", "common", "shares", F.explode(F.array(_measures(whole(F.col("doc.text")), rules.window))).alias("m"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select(
        "doc", *(m(c) for c in counts), characters.alias("character_distance"), common.alias("word_distance"), base_failed.alias("base_failed")
    ).select(
        "doc",
        F.struct(
            *counts, "character_distance", "word_distance", "base_failed",
            (~F.col("base_failed") & ~unlike("character_distance", rules.farthest_characters)
             & ~unlike("word_distance", rules.farthest_common_words)).alias("kept"),
        ).alias("judged"),
    )
