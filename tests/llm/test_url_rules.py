"""Published rules against plain Python, and mined rules on URLs with a known pattern."""

from __future__ import annotations

from tenderlens.llm.url_rules import PUBLISHED_RULES, judge_urls

ODD = [
    None, "", "no scheme.org/fr/", "http://", "HTTP://EXAMPLE.Org/es/1", "http://a.example.org/en/12?x=/es/", "ftp://org",
    "http://org/", "http://xorg/fr/", "http://example.com/fr/?q", "http://É.com/de/#a", "a://b://c.com/de/", "http://m.com?/fr/",
    "http://example.org\n/es/", "x" * 100_000 + "://org/" + "y" * 100_000,
]


def judged(url: str | None) -> tuple:
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in PUBLISHED_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path


def test_published_rules(spark):
    pages = spark.createDataFrame(list(enumerate(ODD)), "page_id long, url string")
    verdict = {r.host + r.path: r.verdict for r in PUBLISHED_RULES}
    for r in judge_urls(pages).collect():
        assert (r["host"], r["path"], r["rule"]) == judged(ODD[r["page_id"]])
        assert r["verdict"] in ("allow", "block") and (r["rule"] is None or r["verdict"] == verdict[r["rule"]])


def test_mined_rules_carry_over(spark):
    urls = [f"http://h{i % 7}.com/{'de' if i % 2 else 'fr'}/{i}" for i in range(200)] + ["http://h.net/de/1", "http://h.net/fr/1"]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    rows = judge_urls(pages).collect()
    found = {r["page_id"]: r for r in rows}
    assert len(rows) == 203 and found[200]["verdict"] == "block" and found[201]["verdict"] == "allow"
    assert "path:de" in found[200]["mined_tokens"]


def test_no_labelled_pages_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x"), (None, None)], "page_id long, url string")
    assert [r["verdict"] for r in judge_urls(pages).collect()] == ["allow", "allow"]
    assert judge_urls(pages.limit(0)).count() == 0
