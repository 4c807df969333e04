"""URL filters: judge web addresses by wildcard rules, all rules in one pass over each address.

Every rule is a glob over the canonical address `.host/path` (`*` stands for
any characters but `/`, `**` for any). The states of all globs are packed into
the bits of a few 64-bit words (Shift-And); each character of the address
moves all of them at once by a shift, two masks and an OR.

Defined results for odd input: an address that is null or lacks `://` has an
empty host and path, fits no host rule and gets the default verdict unless a
glob fits the empty address; repeated rows are judged alike.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypoint.llm.text import whole


@dataclass(frozen=True)
class HostRule:
    """Fits `host` and all its subdomains when the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


# Rules of the crawl: which sites and sections are wanted.
SITE_RULES = (
    HostRule("allow", "org"),
    HostRule("block", "example.org", "/es/"),
    HostRule("block", "example.org", "/en/1"),
    HostRule("allow", "com", "/fr/"),
    HostRule("block", "com", "/de/"),
)

# Addresses to block where no site rule decides: spam hosts and files that are not pages.
BLOCKED_GLOBS = (
    "*.*spam*.**", "*.*cheap-*.**", "*.*casino*.**", "*.*pills*.**", "*.*free-money*.**",
    "**.exe", "**.zip", "**.jpg", "**.png", "**.mp4",
)

# When so few addresses are left after so many characters, each is finished alone, which then takes less time.
LONG_ADDRESS, FEW_ADDRESSES = 1000, 20


class GlobAutomaton:
    """All globs as bits of one state vector; `first` gives the first glob that fits each address."""

    def __init__(self, globs: Sequence[str]):
        steps, free, no_slash, starts, ends = [], set(), set(), [], []
        for glob in globs:
            starts.append(len(steps))
            steps.append(None)  # the state before any character
            rest = glob.encode()
            while rest:
                if rest.startswith(b"**"):
                    free.add(len(steps) - 1)
                    rest = rest[2:]
                elif rest.startswith(b"*"):
                    no_slash.add(len(steps) - 1)
                    rest = rest[1:]
                else:
                    steps.append(rest[0])
                    rest = rest[1:]
            ends.append(len(steps) - 1)
        n_words = len(steps) // 64 + 1
        self.enter = np.zeros((256, n_words), np.uint64)  # states that a byte leads into
        self.stay = np.zeros((256, n_words), np.uint64)  # states that a byte leaves as they are
        self.start = np.zeros(n_words, np.uint64)
        for state, byte in enumerate(steps):
            word, bit = state // 64, np.uint64(1 << state % 64)
            if byte is not None:
                self.enter[byte, word] |= bit
            if state in free or state in no_slash:
                self.stay[:, word] |= bit
            if state in no_slash and state not in free:
                self.stay[ord("/"), word] &= ~bit
        for state in starts:
            self.start[state // 64] |= np.uint64(1 << state % 64)
        self.ends = ends

    def _finish(self, state: np.ndarray, rest: bytes) -> np.ndarray:
        """The state after the rest of one address: the same steps on a single large integer."""
        whole = lambda words: int.from_bytes(words.astype("<u8").tobytes(), "little")
        enter, stay, now = [whole(w) for w in self.enter], [whole(w) for w in self.stay], whole(state)
        for byte in rest:
            now = (now << 1) & enter[byte] | now & stay[byte]
        return np.frombuffer(now.to_bytes(8 * len(state), "little"), "<u8")

    def first(self, addresses: Sequence[bytes]) -> np.ndarray:
        """Index of the first glob that fits each address, -1 for none."""
        lengths = np.fromiter((len(a) for a in addresses), np.int64, len(addresses))
        order = np.argsort(-lengths, kind="stable")  # long first, so the unfinished ones are a leading slice
        text = np.frombuffer(b"".join(addresses), np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        unfinished = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state = np.tile(self.start, (len(addresses), 1))
        for at, n in enumerate(unfinished):
            if at >= LONG_ADDRESS and n <= FEW_ADDRESSES:
                for i in range(n):
                    state[i] = self._finish(state[i], addresses[order[i]][at:])
                break
            byte, now = text[begins[:n] + at], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.enter[byte]) | (now & self.stay[byte])
        found = np.full(len(addresses), -1)
        for glob in reversed(range(len(self.ends))):
            end = self.ends[glob]
            found[order[(state[:, end // 64] >> np.uint64(end % 64)) & np.uint64(1) == 1]] = glob
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address, without query and fragment; both empty without `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return whole(host), whole(F.regexp_extract(url, parts, 2))


def judge_urls(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    site_rules: Sequence[HostRule] = SITE_RULES,
    blocked: Sequence[str] = BLOCKED_GLOBS,
    default: str = "allow",
) -> DataFrame:
    """key, host, path, rule, glob, verdict of every address.

    The longest fitting site rule decides (`rule` names it); else a fitting
    blocked glob (`glob`); else the default.
    """
    rules = sorted(site_rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([*(r.glob for r in rules), *blocked])

    @F.pandas_udf("int")
    def first_glob(address: pd.Series) -> pd.Series:
        return pd.Series(automaton.first([a.encode() for a in address]))

    def by_glob(values: Sequence[str | None]) -> Column:
        return F.get(F.array(*(F.lit(v).cast("string") for v in values)), F.col("found"))

    none = [None] * len(rules)
    host, path = host_and_path(F.col(url))
    return (
        pages.select(F.col(key), host.alias("host"), path.alias("path"))
        .withColumn("found", first_glob(F.concat(F.lit("."), "host", "path")))
        .select(
            key, "host", "path",
            by_glob([r.name for r in rules]).alias("rule"),
            by_glob([*none, *blocked]).alias("glob"),
            F.coalesce(by_glob([*(r.verdict for r in rules), *("block" for _ in blocked)]), F.lit(default)).alias("verdict"),
        )
    )
