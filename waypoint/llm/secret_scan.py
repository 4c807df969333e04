"""Secret scans: find credentials in documents through a trigram index.

For each rule, the trigrams that any match must contain are derived from its
regular expression as a Boolean query (alternatives of trigrams that all must
occur). Only those trigrams are indexed; intersecting their postings leaves
the documents worth checking, and the rule's expression runs on these alone.
Rules without mandatory trigrams run on every document.

Defined results for odd input: null and empty texts have no secrets; rows that
share an id, or have none, share their postings, but each row's own text is
what decides, so every row gets its own right result.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypoint.llm.text import let, running, whole
from waypoint.sources.tables import stored

# More alternatives than this say little; the rule then scans every document.
MAX_ALTERNATIVES = 64
# Texts are cut into blocks of so many characters to find positions in them.
CUT_BLOCK = 1000


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. With `value_group`, that group of a match needs `least` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    least: int = 0


# In the order in which spans with the same start are listed.
ASSIGNED = SecretRule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    value_group=2,
    least=6,
)
# A run that is long enough from its first possible start is the same run without a lower limit.
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]{16,}")
HEX_STRING = SecretRule("hex", r"[0-9a-f]{24,}")
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_STRING)

# A private key runs from its header to its END line, unless another dashed line comes first. Without an END line it
# runs through its header fields and long runs of key characters, then up to two shorter ones. Line breaks may be escaped.
_KEY_NAME = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_BREAK = r"(?:\s|\\[nr])++"
_TO_END_LINE = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_NAME}"
_KEY_CHARACTERS = (
    rf"(?:{_BREAK}[A-Za-z-]++:\x20(?:(?!\\[nr])[^\r\n])*+)*+(?:{_BREAK}[A-Za-z0-9+/=]{{16,}}+)++"
    rf"""(?:{_BREAK}(?:[A-Za-z]*+[0-9+/=][A-Za-z0-9+/=]*+|[A-Za-z]++(?![^\r\n"'\\]))){{0,2}}+"""
)

# Published formats of other credentials.
MORE_RULES = (
    SecretRule("pem", rf"-----BEGIN {_KEY_NAME}(?>{_TO_END_LINE}|{_KEY_CHARACTERS}|)"),
    SecretRule("github", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _literals(parsed: Iterable) -> list[tuple[str, ...]]:
    """Alternatives of literal runs that a match contains; the last run may still grow."""
    found: list[tuple[str, ...]] = [("",)]

    def then(more: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        joined = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in itertools.product(found, more)]
        return joined if len(joined) <= MAX_ALTERNATIVES else [("", "")]

    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            found = then([(chr(value),)])
        elif name == "SUBPATTERN":
            found = then(_literals(value[-1]))
        elif name == "BRANCH":
            found = then([a for branch in value[1] for a in _literals(branch)])
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            found = then([("",), *_literals(value[2])])
        elif name == "MAX_REPEAT" and value[0] > 0:
            found = then([(*a, "") for a in _literals(value[2])])
        elif name != "AT":
            found = then([("", "")])
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, all of which a matching text contains; empty if a match needs none."""
    alternatives = {
        frozenset(run.lower()[i : i + 3] for run in runs for i in range(len(run) - 2))
        for runs in _literals(re._parser.parse(pattern))
    }
    return [] if frozenset() in alternatives else sorted(alternatives, key=sorted)


def postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """trigram, doc_id: which of the trigrams the lower-cased text of which document contains."""
    all_of_them = F.array(*map(F.lit, trigrams))
    contained = let(F.lower(whole(F.col("text"))), lambda t: F.filter(all_of_them, lambda g: F.contains(t, g)))
    return docs.select("doc_id", F.explode(contained).alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """doc_id, kinds: the indexed rules whose trigram query a document satisfies."""
    terms, full = [], []
    for rule in rules:
        for n, trigrams in enumerate(trigram_query(rule.pattern)):
            terms += [(f"{rule.kind}/{n}", rule.kind, g, 1 << bit) for bit, g in enumerate(sorted(trigrams))]
            full.append((f"{rule.kind}/{n}", (1 << len(trigrams)) - 1))
    spark = docs.sparkSession
    query = spark.createDataFrame(terms, "alternative string, kind string, trigram string, bit long")
    wanted = spark.createDataFrame(full, "alternative string, every long")
    index = stored(postings(docs, sorted({t[2] for t in terms})), "secret-postings")
    return (
        index.join(query, "trigram")
        .groupBy("doc_id", "alternative", "kind")
        .agg(F.bit_or("bit").alias("seen"))
        .join(wanted, "alternative")
        .filter("seen = every")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans_of(text: Column, rule: SecretRule, order: int) -> Column:
    """Code-point spans of a rule's leftmost non-overlapping matches, long enough ones only.

    Matches and the text between them take turns, so running lengths give the positions.
    """

    def located(matches: Column) -> Column:
        between = F.split(text, rule.pattern, -1)
        # From the end of one match to the end of the next.
        steps = F.zip_with(F.slice(between, F.lit(1), F.size(matches)), matches, lambda gap, m: F.length(gap) + F.length(m))
        ends = running(steps, lambda so_far, step: so_far + step)
        return F.filter(
            F.zip_with(matches, ends, lambda m, end: F.struct(
                (end - F.length(m)).alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"),
                F.length(F.regexp_extract(m, rule.pattern, rule.value_group)).alias("value_length"),
            )),
            lambda s: s["value_length"] >= rule.least,
        )

    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value_length:int>>")
    return let(
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
        lambda matches: F.when(F.size(matches) > 0, located(matches)).otherwise(none),
    )


def with_spans(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """doc (the whole row) and spans: array of start, order, end, kind, value_length, by start, then rule order."""
    indexed = [r for r in rules if trigram_query(r.pattern)]
    found = candidates(docs, indexed).select(F.col("doc_id").alias("of"), "kinds")
    rows = docs.select(F.struct("*").alias("doc")).join(found, F.col("doc.doc_id").eqNullSafe(F.col("of")), "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value_length:int>>")
    text = whole(F.col("doc.text"))
    spans = [
        F.when(F.array_contains("kinds", rule.kind), _spans_of(text, rule, n)).otherwise(none)
        if rule in indexed
        else _spans_of(text, rule, n)
        for n, rule in enumerate(rules)
    ]
    return rows.select("doc", F.array_sort(F.concat(*spans)).alias("spans"))


def scan(docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """doc_id and spans of every document."""
    return with_spans(docs.select("doc_id", "text"), rules).select("doc.doc_id", "spans")


def redact(docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + MORE_RULES, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by `mark`; all other columns and texts stay as they are."""
    text = F.col("doc.text")

    def between(blocks: Column, begin: Column, end: Column) -> Column:
        """The text between two positions, from the blocks that hold them alone."""
        first = F.floor(begin / CUT_BLOCK).cast("int")
        part = F.array_join(F.slice(blocks, first + 1, F.floor(end / CUT_BLOCK).cast("int") - first + 1), "")
        return F.substring(part, begin - first * CUT_BLOCK + 1, end - begin)

    def replaced(blocks: Column) -> Column:
        covered = running(F.transform("spans", lambda s: s["end"]), F.greatest)  # where the spans so far end
        pieces = lambda covered: F.transform("spans", lambda s, n: F.when(
            s["start"] >= F.coalesce(F.get(covered, n - 1), F.lit(0)),
            F.concat(between(blocks, F.coalesce(F.get(covered, n - 1), F.lit(0)), s["start"]), F.lit(mark)),
        ).otherwise(""))
        return let(covered, lambda covered: F.concat(
            F.array_join(pieces(covered), ""), between(blocks, F.get(covered, F.size(covered) - 1), F.length(text))
        ))

    clean = let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CUT_BLOCK}}}"), F.lit(0)), replaced)
    text_now = F.when(F.size("spans") > 0, clean).otherwise(text)
    return with_spans(docs, rules).select(F.col("doc").withField("text", text_now).alias("doc")).select("doc.*")
