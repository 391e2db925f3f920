import re

from ledgertide.llm.queries import URL_RULES
from ledgertide.llm.url_rules import judge_urls


def by_hand(url):
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for verdict, rule in URL_RULES:
        own, start = rule.split("/", 1)
        if (host == own or host.endswith("." + own)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, max(fits)[1:] if fits else None


def test_written_rules_and_mined_ones(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/es/1?x=://y", "a://org", "a://org?/", "a://org/", "a://xorg/"]
    urls += ["a://b.com/de", "a://example.org/en/1", "a://example.org/en/12#f", "a://example.org/en/2", "a://É.com/fr/\n2"]
    urls += [f"http://h{i % 7}.com/{lang}/{i}?ref=x" for i in range(60) for lang in ("fr", "de")]
    urls += ["http://h1.net/de/5", "http://h1.net/fr/5"]
    pages = spark.createDataFrame([(i, u, "r", "h", 1) for i, u in enumerate(urls)], "page_id int, url string, row string, host string, judged int")
    got = {r.page_id: r.judged for r in judge_urls(pages, URL_RULES).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule = by_hand(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule[0] if rule else None), url
        assert got[i].verdict == rule[1] if rule else got[i].verdict in ("allow", "block")
    # Nothing is written about .net: what goes with /de/ and /fr/ elsewhere decides.
    assert (got[len(urls) - 2].verdict, got[len(urls) - 1].verdict) == ("block", "allow")


def test_no_labels_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x"), (1, None)], "page_id int, url string")
    assert {r.judged.verdict for r in judge_urls(pages, URL_RULES).collect()} == {"allow"}
    assert judge_urls(pages.where("false"), URL_RULES).count() == 0


def test_query_keys_that_always_come_together_count_as_one(spark):
    keys = "&".join(f"k{chr(97 + i)}=1" for i in range(25))
    urls = [f"http://h.com/{lang}/{i}{f'?{keys}' * (lang == 'de')}" for i in range(100) for lang in ("fr", "de")]
    # Nothing is written about .net, and one of the keys is enough to tell.
    urls += ["http://x.net/?kc=1", f"http://x.net/?{keys}", "http://x.net/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: r.judged.verdict for r in judge_urls(pages, URL_RULES).collect()}
    assert [got[i] for i in range(200, 203)] == ["block", "block", "allow"]
