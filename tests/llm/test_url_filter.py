import random

from wordtide.llm.url_filter import judge_urls, page_links

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/bad/", "block")]


def by_hand(host, path):
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else None


def test_longest_rule_wins_and_aliases_inherit(spark):
    urls = ["http://A.Example.com/en/1?x#y", "https://www.example.com/en/2", "https://x.com", "http://example.com/de/", "http://bad.net/bad/1",
            "http://mirror.org/1", "http://mirror.org/2", "http://free.org/", None, "no scheme", "http://example.com/en", "", "http://notcom/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, host string")
    links = spark.createDataFrame([
        ("http://mirror.org/1", "http://bad.net/bad/1"),
        # Also an alias of a blocked page, but a rule allows the other one.
        ("http://mirror.org/2", "http://hop.org/"), ("http://hop.org/", "http://bad.net/bad/2"), ("http://hop.org/", "https://x.com/"),
    ], "source string, target string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: r for r in judge_urls(pages, rules, links).collect()}
    assert len(found) == len(urls)
    for r in found.values():
        expected = by_hand(r.host, r.path)
        if expected:
            assert (r.rule, r.verdict) == expected
        else:
            assert r.rule is None and r.verdict == ("block" if r.url == "http://mirror.org/1" else "allow")
    assert (found[0].host, found[0].path, found[8].host, found[9].path) == ("a.example.com", "/en/1", "", "")
    assert judge_urls(pages.limit(0), rules, links.limit(0)).count() == 0


def test_rules_reach_pages_through_addresses_that_are_no_pages(spark):
    pages = spark.createDataFrame([("http://mirror.org/1",), ("http://mirror.org/2",)], "url string")
    links = spark.createDataFrame([("http://mirror.org/1", "http://hop.org/"), ("http://hop.org/", "http://bad.net/bad/1")],
                                  "source string, target string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.url: (r.rule, r.verdict) for r in judge_urls(pages, rules, links).collect()}
    assert found == {"http://mirror.org/1": (None, "block"), "http://mirror.org/2": (None, "allow")}


def test_links_declared_by_pages(spark):
    pages = spark.createDataFrame([
        ("http://m.a.org/x.html?utm_source=f", '<head><link href="http://a.org/x" rel="canonical"></head>'),
        ("http://b.org/", """<meta http-equiv='refresh' content='0; url=http://c.org/'>"""), (None, None), ("http://d.org/?p=1&ref=x", None),
    ], "url string, html string")
    found = {(r.source, r.target) for r in page_links(pages).collect()}
    assert {("http://m.a.org/x.html?utm_source=f", "http://a.org/x"), ("http://m.a.org/x.html?utm_source=f", "a.org/x"),
            ("http://b.org/", "http://c.org/"), ("http://d.org/?p=1&ref=x", "d.org?p=1")} <= found


def test_declared_targets_are_resolved_against_their_page(spark):
    targets = {'/': "http://bad.net/", '//cdn.org/x': "http://cdn.org/x", '../up': "http://bad.net/up", '?a=1&amp;b=2': "http://bad.net/es/1?a=1&b=2",
               '&#x2F;y&#47;z#part': "http://bad.net/y/z", 'HTTPS://Other.org/': "HTTPS://Other.org/", 'http://[bad/': None, 'mailto:a@b.org': None}
    pages = [("http://bad.net/es/1", f'<link rel="canonical" href="{t}">') for t in targets]
    found = {r.target for r in page_links(spark.createDataFrame(pages, "url string, html string")).collect() if "://" in r.target}
    assert found == {t for t in targets.values() if t}


def test_sites_with_the_same_relative_link_stay_apart(spark):
    pages = spark.createDataFrame([(u, '<link rel=canonical href="/">') for u in ("http://bad.net/bad/1", "http://good.org/x", "http://www.bad.net")],
                                  "url string, html string")
    rules = spark.createDataFrame([("net", "/bad/", "block")], "host string, path string, verdict string")
    found = {r.url: r.verdict for r in judge_urls(pages, rules, page_links(pages)).collect()}
    assert found == {"http://bad.net/bad/1": "block", "http://good.org/x": "allow", "http://www.bad.net": "block"}


def test_random_link_graphs_equal_a_walk_over_all_links(spark):
    rng = random.Random(8)
    hosts = ["a.com", "b.org", "c.net", "d.example.com", "e.org", "f.net"]
    urls = [f"http://{h}/{p}/{i}" for h in hosts for p in ("en", "bad", "x") for i in range(12)]
    links = [tuple(rng.sample(urls, 2)) for _ in range(110)]
    near = {u: {u} for u in urls}
    for a, b in links:
        whole = near[a] | near[b]
        for u in whole:
            near[u] = whole
    rules = RULES[:2] + RULES[3:]
    own = {u: by_hand(*u[7:].replace("/", " /", 1).split(" ")) for u in urls}
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(rules, "host string, path string, verdict string"),
                       spark.createDataFrame(links, "source string, target string")).collect()
    for r in found:
        inherited = {own[u][1] for u in near[r.url] if own[u]}
        assert r.verdict == (own[r.url][1] if own[r.url] else "block" if inherited == {"block"} else "allow")
