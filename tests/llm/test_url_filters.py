"""URL rules against a plain search through all rules."""

from storelens.llm.url_filters import ALLOW, BLOCK, RuleIndex, UrlRule, filter_urls

RULES = [
    UrlRule("com/", ALLOW),
    UrlRule("Example.com/en/", BLOCK),
    UrlRule("www.example.com/en/", ALLOW),
    UrlRule("net", BLOCK),
    UrlRule("org/a*/z", BLOCK),
]
URLS = [
    None, "", "no scheme", "http://example.com", "http://EXAMPLE.com/en/x?q=/fr/", "https://www.example.com/en/",
    "http://badexample.com/en/", "ftp://a b.net", "http://net/x", "http://internet/x", "http://x.org/a/b/z1",
    "http://x.org/b/z", "http://a.com://b.net/en/", "http://x.com/" + "y/" * 50_000, "http://x.com#net/", "http://x.com/#/en/",
]


def slow_rule(url):
    """The longest rule that fits, found without an index."""
    if url is None or "://" not in url:
        return None
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    host, fitting = host.lower(), []
    for rule in RULES:
        rule_host, _, rule_path = rule.pattern.partition("/")
        first, *more = rule_path.split("*")
        fits = (host == rule_host.lower() or host.endswith("." + rule_host.lower())) and (slash or "/" not in rule.pattern)
        if fits and path.startswith(first) and all(m in path[len(first):] for m in more):
            fitting.append(rule.pattern)
    return max(fitting, key=len, default=None)


def test_same_as_trying_every_rule(spark):
    rows = [(i, u, "old") for i, u in enumerate(URLS + URLS)]
    urls = spark.createDataFrame(rows, "id int, url string, host string")
    found = {r["id"]: r for r in filter_urls(urls, RULES).collect()}
    assert len(found) == len(rows)
    verdicts = {r.pattern: r.verdict for r in RULES}
    for i, url, _ in rows:
        assert found[i]["rule"] == slow_rule(url), url
        assert found[i]["verdict"] == verdicts.get(found[i]["rule"], ALLOW)
    assert (found[1]["host"], found[1]["path"]) == ("", "")


def test_rules_are_filed_by_their_rarest_token():
    index = RuleIndex(RULES, {"com": 100, "Example": 0, "example": 5, "en": 50, "www": 70})
    assert {t: [index.rules[n].pattern for n in at] for t, at in index.by_token.items()} == {
        "example": ["www.example.com/en/", "Example.com/en/"], "com": ["com/"], "org": ["org/a*/z"], "net": ["net"],
    }


def test_no_urls_and_no_rules(spark):
    none = spark.createDataFrame([], "url string")
    assert filter_urls(none, RULES).count() == 0
    one = spark.createDataFrame([("http://a.net/",)], "url string")
    assert filter_urls(one, [], default=BLOCK).first()["verdict"] == BLOCK
