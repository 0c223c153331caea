"""Verdicts on urls against a plain search through all rules."""

import random

from roadlake.llm import urls

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]


def slow(url, rules, otherwise="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = rest[:min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])]
        path = rest[len(host):]
        path = path[:min([path.find(c) for c in "?#" if c in path] or [len(path)])]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, otherwise))
    return host, path, best[2], best[3]


def check(spark, addresses, rules):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(addresses)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, rules).collect()}
    assert got == {i: slow(u, rules) for i, u in enumerate(addresses)}


def test_equals_plain_search(spark):
    rng = random.Random(8)
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "x.net", "net", "com", "É.com", "com.", "", ".com", "a.b.org"]
    rest = ["", "/", "/en", "/en/", "/EN/", "/en/1?x=/es/", "/es/", "/fr/#a", "?/en/", "#/en/", "/a://b.com/en/"]
    addresses = [None, "", "no url", "://", "http:/x.net/es/"] + [rng.choice(["http://", "://", "HTTPS://"]) + h + r for h in hosts for r in rest]
    check(spark, addresses + addresses[:9] + ["http://" + "a." * 50_000 + "net/es/"], RULES)


def test_many_rules(spark):
    rng = random.Random(2)
    name = lambda: ".".join(rng.choice("abcdefgh") * rng.randrange(1, 3) for _ in range(rng.randrange(1, 4)))
    rules = list({(h, p): (rng.choice(["allow", "block"]), h, p) for h, p in ((name(), rng.choice(["", "/", "/x"])) for _ in range(500))}.values())
    check(spark, [f"http://{name()}{rng.choice(['', '/', '/x', '/y'])}" for _ in range(3000)], rules)


def test_empty_table_and_no_rules(spark):
    assert urls.judge(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
    check(spark, ["http://a.com/"], [])
