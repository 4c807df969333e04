"""URL rules against plain string tests."""

import random
import re

from waypoint.llm import url_globs


def test_automaton_agrees_with_regular_expressions():
    rnd = random.Random(1)
    globs = ["*.ab/**", "**a*b", "a", "**", "*", "*/b**a", "ab**ab", ".é/**"] + ["".join(rnd.choices(["a", "b", "/", "*", "**"], k=9)).replace("***", "**") for _ in range(40)]
    texts = ["", "a", ".é/x", "ab" * 9] + ["".join(rnd.choices("ab/.", k=rnd.randint(0, 12))) for _ in range(400)]
    as_regex = lambda g: re.compile("".join({"**": ".*", "*": "[^/]*"}.get(p) or re.escape(p) for p in re.split(r"(\*\*|\*)", g) if p), re.S)
    patterns = [as_regex(g) for g in globs]
    for subset in (range(len(globs)), range(3, len(globs)), range(8, 20)):
        automaton = url_globs.GlobAutomaton([globs[i] for i in subset])
        want = [next((n for n, i in enumerate(subset) if patterns[i].fullmatch(t)), -1) for t in texts]
        assert automaton.first([t.encode() for t in texts]).tolist() == want


def judged_plainly(url):
    host = path = ""
    if url and "://" in url:
        rest = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [r for r in url_globs.SITE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_site_rules(spark):
    urls = [
        None, "", "no scheme", "http://", "http://ORG/", "https://a.org", "https://a.org/x?y#z", "https://Example.org/es/1", "http://example.org/en/1",
        "http://m.example.org/en/12", "http://notexample.org/es/", "http://a.com/fr/", "http://a.com/fr", "x://b.com/de/?://c", "http://a.com?q=/de/",
        "http://É.com/de/é\n", "http://a.org.net/x.org/", "http://a.com/" + "de/" * 30000, "http://cheap-pills.example.com/en/",
    ]
    docs = spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls * 2)], "page_id long, url string, host string, found int")
    rows = url_globs.judge_urls(docs).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        *want, verdict = judged_plainly(urls[r["page_id"] % len(urls)])
        assert [r["host"], r["path"], r["rule"]] == want
        assert r["verdict"] == (verdict or ("block" if r["glob"] else "allow"))
    assert next(r for r in rows if r["page_id"] == len(urls) - 1)["verdict"] == "block"


def test_a_long_address_is_judged_like_a_short_one():
    automaton = url_globs.GlobAutomaton([f"**{n}.exe" for n in range(30)] + ["**/end", "a**"])
    ends = [b"7.exe", b"/end", b"", b"12.exe", b"/x"]
    for body in (b"b", b"b/" * 1500, b"b" * 300_000):
        assert automaton.first([body + end for end in ends]).tolist() == [7, 30, -1, 2, -1]
