"""URL judging: rules against plain Python, and the models on URLs that no rule names."""

from __future__ import annotations

import re

from panelcast.llm.urls import RULES, Rule, judged_urls


def slow_rule(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


URLS = [None, "", "no scheme.com/", "http://", "http://A.Example.COM/en/1?x#y", "http://www.example.com/en/", "x://com/",
        "http://notexample.com/en/", "http://b.net/es/a", "http://b.net/fr", "http://b.net/fr/", "http://b.org?x=/es/",
        "http://a.com#/en/", "http://example.com/en/" + "a" * 3000, "one://two.com/a://b", "http://x.com/\n/y",
        "http://b.net/es/a"]


def test_rules_fit_hosts_and_paths(spark):
    pages = spark.createDataFrame([(i, url, "h", "p") for i, url in enumerate(URLS)], "page_id long, url string, host string, rule string")
    found = {r["page_id"]: r for r in judged_urls(pages).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = slow_rule(url)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule), url
        assert found[i]["verdict"] == verdict if verdict else found[i]["verdict"] in ("allow", "block")


def test_models_judge_urls_like_those_that_rules_decide(spark):
    rules = (Rule("allow", "good.org", "/"), Rule("block", "bad.org", "/"))
    urls = [f"http://{kind}.org/{path}/{i}" for i in range(60) for kind, path in (("good", "library/book"), ("bad", "casino/win"))]
    unseen = [f"http://else.org/{path}/{i}" for i in range(40) for path in ("library/book", "casino/win")]
    pages = spark.createDataFrame(list(enumerate(urls + unseen)), "page_id long, url string")
    judged = judged_urls(pages, rules).where("rule IS NULL").collect()
    assert len(judged) == len(unseen)
    assert all(row["verdict"] == ("allow" if "library" in row["path"] else "block") for row in judged)


def test_without_examples_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert judged_urls(pages).first()["verdict"] == "allow"
    assert judged_urls(pages.where("false")).count() == 0


def test_joins_send_no_table_through_the_driver(spark):
    pages = spark.createDataFrame(list(enumerate(filter(None, URLS))), "page_id long, url string")
    plan = judged_urls(pages)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan
