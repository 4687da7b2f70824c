"""URL verdicts against plain Python."""

import random
from urllib.parse import quote

import pytest

from plyframe.llm import url_filters
from plyframe.llm.url_filters import Rule, judge_urls

RULES = [Rule(True, "org"), Rule(False, "site.org", "/es/"), Rule(False, "site.org", "/en/1"), Rule(False, "com", "/de/")]


def expected(url, listed):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        rule = max(fits, key=lambda r: len(r.host + r.path))
        return host, path, rule.host + rule.path, "allow" if rule.allow else "block"
    labels = host.split(".")
    return host, path, None, "block" if any(".".join(labels[i:]) in listed for i in range(len(labels))) else "allow"


def made_up_urls(count):
    rng = random.Random(1)
    hosts = [f"{quote(w)}{i % 7}.{rng.choice(['site', f'h{i}', 'Shop'])}.{rng.choice(['org', 'com', 'net', 'io'])}" for i, w in enumerate("abcdefgh" * (count // 8))]
    return [f"http{rng.choice(['', 's'])}://{h}{rng.choice(['', '/', '/es/1', '/en/12', '/de/3?x=/es/', '#/de/'])}" for h in hosts]


@pytest.mark.parametrize("max_bits", [1 << 28, 1 << 13])
def test_verdicts_match_plain_python(spark, monkeypatch, max_bits):
    monkeypatch.setattr(url_filters, "MAX_BITS", max_bits)
    odd = [None, "", "no scheme/es/", "://", "x://?a/b", "http://ORG/", "http://É.Site.ORG/es/?q", "http://a..com//", "ftp://h1.io://x/", "http://" + "a." * 400 + "io/" + "p" * 9000]
    urls = odd + made_up_urls(4000)
    listed = {f"h{i}.{t}" for i in range(0, 4000, 3) for t in ("io", "net", "com")} | {"a.io", "never.seen"}
    pages = spark.createDataFrame([(i // 2 * 2, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    blocked = spark.createDataFrame([(d,) for d in [*listed, None, "a.io"]], "domain string")
    rows = judge_urls(pages.repartition(3), RULES, blocked).collect()
    want = [(i // 2 * 2, *expected(u, listed)) for i, u in enumerate(urls)]
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, want))
    assert {r.verdict for r in rows if r.rule is None} == {"allow", "block"}


def test_no_pages_and_no_list(spark):
    nothing = spark.createDataFrame([], "domain string")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES, nothing).count() == 0
    page = spark.createDataFrame([(1, "http://a.io/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(page, [], nothing).collect()] == ["allow"]
