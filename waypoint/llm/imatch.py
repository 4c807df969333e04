"""I-Match fingerprints: hash the telling terms of a document, over many random parts of the lexicon.

The lexicon keeps terms of middling document frequency: words in nearly every
text say nothing, and words in next to none are typing slips. Copies of a text
count once there, so that they do not push their own words out. A fingerprint has
64 slots. Slot 0 hashes all of a document's distinct lexicon terms; the others
hash those within a random part of the lexicon, from a quarter down to 1/256
of it, so that for short and long documents alike some parts hold one or two
terms and survive an edit elsewhere. A slot XORs its terms' hashes, which
gives a sorted list of distinct terms the same value as any other order does.

Defined results for odd input: a document without lexicon terms is
fingerprinted by the hash of all its distinct words, and one without words
(null, empty or white space) by zeros; rows that share an id are fingerprinted
as one document; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypoint.llm.text import with_weights, words
from waypoint.sources.tables import stored

# One in so many lexicon terms belongs to the slot.
SLOT_RATES = (1, *[4] * 7, *[16] * 16, *[64] * 20, *[256] * 20)

# A term and its slots take some 250 bytes of memory, so this many take 50 MB.
BROADCAST_TERMS = 200_000


@dataclass(frozen=True)
class Band:
    """Shares of distinct texts that a lexicon term occurs in.

    The lower share bounds the lexicon: its terms number at most the mean of
    distinct words per text divided by `least`, at any corpus size.
    """

    least: float = 0.002
    most: float = 0.1


def lexicon(docs: DataFrame, band: Band = Band(), text: str = "text") -> DataFrame:
    """term, slots (16 integers, each with the term's part of four slots) of every term in the band."""
    texts = with_weights(docs.select(F.col(text).alias("text")))
    distinct = F.round(F.sum("weight")).alias("count")
    n_texts = texts.agg(distinct).first()["count"] or 0
    held = F.col("count").between(band.least * n_texts, band.most * n_texts)
    found = texts.select("weight", F.explode(F.array_distinct(words(F.lower("text")))).alias("term"))
    terms = found.groupBy("term").agg(distinct).filter(held)

    def slot(n: int) -> Column:
        member = F.pmod(F.xxhash64(F.lit(n), "term"), F.lit(SLOT_RATES[n])) == 0
        value = F.shiftright(F.xxhash64("term", F.lit(n)), 7).bitwiseAND(F.lit(0xFFFF))
        return F.when(member, F.shiftleft(value, 48 - n % 4 * 16)).otherwise(F.lit(0).cast("bigint"))

    def four(n: int) -> Column:
        return slot(n).bitwiseOR(slot(n + 1)).bitwiseOR(slot(n + 2)).bitwiseOR(slot(n + 3))

    return stored(terms.select("term", *(four(n).alias(f"s{n // 4}") for n in range(0, len(SLOT_RATES), 4))), "imatch-lexicon")


def fingerprints(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """id, fingerprint (256 hex digits) of every (id, text).

    A lexicon of up to `BROADCAST_TERMS` is broadcast, and a text's slots are
    combined in the task that reads it; a larger one is joined by Spark's own choice.
    """
    slots = [c for c in terms.columns if c != "term"]
    if terms.count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    rows = texts.select("id", F.explode_outer(F.array_distinct(words(F.lower("text")))).alias("term"))
    combined = (
        rows.join(terms, "term", "left")
        .groupBy("id")
        .agg(*(F.bit_xor(s).alias(s) for s in slots), F.bit_xor(F.when(F.col("term").isNotNull(), F.xxhash64("term"))).alias("all_terms"))
    )
    digits = [F.lpad(F.hex(F.coalesce(F.col(s), F.col("all_terms"), F.lit(0))), 16, "0") for s in slots]
    return combined.select("id", F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal).

    Slots of one rate agree about as often as the documents share terms, if the
    rate leaves them few terms each. So the best rate counts; with fewer than
    four filled slots, agreement says little and is held down.
    """
    rates = sorted(set(SLOT_RATES[1:]))
    of_rate = [F.array(*(F.lit(4 * n + 1) for n, r in enumerate(SLOT_RATES) if r == rate)) for rate in rates]

    def agreement(slots: Column) -> Column:
        pairs = F.transform(slots, lambda at: F.struct(F.substring(a, at, F.lit(4)).alias("a"), F.substring(b, at, F.lit(4)).alias("b")))
        filled = F.filter(pairs, lambda p: (p["a"] != "0000") | (p["b"] != "0000"))
        return F.size(F.filter(filled, lambda p: p["a"] == p["b"])) / F.greatest(F.size(filled), F.lit(4))

    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(*map(agreement, of_rate)))
