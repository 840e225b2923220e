"""URL rules against a plain longest-match, and mined rules on made-up hosts."""

import re

from strata.llm import url_rules

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def brute(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if c < "\x80" else c for c in host)
    fits = [h + p for _, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, key=len, default=None)


def test_rules_equal_plain_matching(spark):
    urls = [
        "https://a.Example.NET/en/1", "http://example.net/de/", "http://example.net", "http://net/", "http://xnet/", "https://x.example.com/de/1?q=/fr/",
        "https://x.org/fr/2#top", "http://a.org?x=/fr/", "http://É.net/\nb", "ftp://a://b.net/", "no scheme", "", None, "://", "http://example.com/de/a?b#c",
    ]
    pages = spark.createDataFrame([(i, u, u) for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_rules.judge(pages, RULES).collect()}
    verdicts = {h + p: v for v, h, p in RULES}
    for i, url in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == brute(url)
        assert got[i].verdict == verdicts.get(got[i].rule, got[i].verdict)
    assert got[12].verdict == "allow"
    assert url_rules.judge(pages.where("false"), RULES).count() == 0


def test_mined_tokens_block_unknown_hosts(spark):
    urls = [f"http://pills{i % 3}.spam.site{i}.net/shop/{i}" for i in range(60)]  # blocked by a rule
    urls += [f"http://news.site{i}.example.net/en/{i}" for i in range(60)]  # allowed by a rule
    urls += ["http://any.spam.org/shop/1", "http://news.org/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(pages, RULES, least_support=0.1).collect()}
    assert got[120] == (None, "block") and got[121] == (None, "allow")


def test_rules_own_tokens_condemn_nobody(spark):
    urls = [f"http://www.shop{i}.example.com/de/{i}" for i in range(100)]  # the only labelled .com pages, all blocked
    urls += [f"http://www.shop{i}.example.org/fr/{i}" for i in range(100)]
    urls += ["http://www.shop.example.com/en/1", "http://other.com/news"]
    got = url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()
    assert {r.page_id: r.verdict for r in got if r.page_id >= 200} == {200: "allow", 201: "allow"}


def test_mined_rules_hold_on_unseen_addresses(spark):
    # made-up addresses: 'casino' always goes with blocked ones, 'daily' with four in five
    rows = [("net" if i % 5 else "org", "casino" if i % 5 and i % 2 else "daily", i) for i in range(1000)]
    places = [(f"{word}{i}.{host}", f"/{word}/{i}", [f"path:{word}", f"path:{i}xx"], "block" if host == "net" else "allow") for host, word, i in rows]
    labelled = spark.createDataFrame(places, "host string, path string, tokens array<string>, verdict string")
    rules = url_rules.proven_rules(labelled, 0.002, 0.9, 20)
    assert [r.tokens for r in rules.collect()] == [["path:casino"]]
    judged = url_rules.matches(labelled, rules).collect()
    assert len(judged) == 400 and all(r.verdict == "block" for r in judged)
