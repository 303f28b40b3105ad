import random

from topiclens.llm import urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"), ("EXAMPLE.com", "/en/old/", "block"), ("a-b.com", "", "block"),
         ("b.com", "/", "block"), (None, "/", "block"), ("org", None, "block"), ("x.y.b.com", "/q", "allow")]


def judge(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), len(h), v, h + p) for h, p, v in ((h and h.lower(), p, v) for h, p, v in RULES if h and p is not None)
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_matches_every_rule_tried(spark):
    pick = random.Random(1)
    hosts = ["com", "example.com", "www.Example.com", "a.www.example.com", "example-x.com", "net", "m.net", "a-b.com", "b.com",
             "x.y.b.com", "z.x.y.b.com", "y.b.com", "org", "xcom", "", "example.com:80", "ünï.com", "com.", "..", "a\x01com"]
    paths = ["", "/", "/en/", "/en/old/1", "/en", "/fr/x?y=/en/", "/es/#a", "?q", "#/en/", "/q"]
    made = [pick.choice(["http://", "https://", "x://"]) + pick.choice(hosts) + pick.choice(paths) for _ in range(400)]
    made += [None, "", "no scheme", "http://a.com/http://example.com/en/", *["http://hot.example.com/en/1"] * 300]
    pages = spark.createDataFrame([(k, url, "h", "p", "r") for k, url in enumerate(made)],
                                  "page_id long, url string, host string, path string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, rules).collect()}
    assert found == {k: judge(url) for k, url in enumerate(made)}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
