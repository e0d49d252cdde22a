import random
import re

from adledger.llm.url_rules import judge_urls


def plain_verdict(url, rules):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fitting = [(len(h + p), v == "block", h + p, v) for h, p, v in rules
               if host and (not h or host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


def test_verdicts_equal_trying_every_rule(spark):
    rng = random.Random(1)
    labels, parts = ["a", "bad", "org", "com", "x-y"], ["en", "e", "1", "12", "%20", "a.b", ""]
    host = lambda n: ".".join(rng.choices(labels, k=rng.randint(1, n)))
    path = lambda n: "".join("/" + p for p in rng.choices(parts, k=rng.randint(0, n)))
    rules = list({(host(2), path(2)): rng.choice(["allow", "block"]) for _ in range(60)}.items())
    rules = [(h, p, v) for (h, p), v in rules] + [("", "/12/1", "block")]
    urls = [rng.choice(["http://", "HTTPS://"]) + host(4).upper() + path(4) + rng.choice(["", "?q=/en", "#x"]) for _ in range(600)]
    urls += [None, "", "no scheme/en", "http://", "http://org:80/", "x://a.org/en://b"] + [urls[0]] * 50
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        assert found[i] == plain_verdict(url, rules), url


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, none).collect()] == [(1, "a.org", "/", None, "allow")]
    assert judge_urls(pages.limit(0), none).count() == 0
