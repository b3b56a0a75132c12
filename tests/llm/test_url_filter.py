"""URL parts and rules against plain string handling; templates on small trees."""

from __future__ import annotations

import re

import pytest

from lemmata.llm.url_filter import RULES, Rule, judge_urls, page_verdicts


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.host + r.path), default=None)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_pages_follow_the_rules(spark, request, which):
    data_dir = request.getfixturevalue(which)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").collect()
    rows = page_verdicts(spark, data_dir).collect()
    expected = [(p.page_id, *plain(p.url)[:2], (r := plain(p.url)[2]) and r.host + r.path) for p in pages]
    assert sorted(((r.page_id, r.host, r.path, r.rule) for r in rows), key=repr) == sorted(expected, key=repr)
    verdicts = {r.host + r.path: r.verdict for r in RULES}
    assert all(r.verdict in ("allow", "block") and (r.rule is None or r.verdict == verdicts[r.rule]) for r in rows)


def test_odd_urls(spark):
    # Made-up addresses for the test.
    urls = [None, "", "no scheme", "http://", "HTTP://A.Org", "x://a.org/?q=/es/", "a://b://c/d", "http://org/", "http://forg/x", "http://É.org/\n/y#z", "http://h/" + "a/" * 3000]
    rows = [(i, u, "v") for i, u in enumerate(urls)] + [(0, None, "v")]
    pages = spark.createDataFrame(rows, "page_id int, url string, verdict string").selectExpr("*", "1 as segment", "2 as n")
    got = judge_urls(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule = plain(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path)
    assert judge_urls(pages.limit(0)).count() == 0


def test_templates_generalize_numbers_and_learn_from_labels(spark):
    urls = [f"http://a.net/{section}/{i}/page" for section in ("good", "bad") for i in range(60)]
    rules = [Rule("a.net", f"/bad/{k}", "block") for k in range(1, 5)] + [Rule("a.net", f"/good/{k}", "allow") for k in range(1, 5)]
    rows = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r.template for r in rows} == {"/good/*/page", "/bad/*/page"}
    assert {(r.template, r.verdict) for r in rows if r.rule is None} == {("/good/*/page", "allow"), ("/bad/*/page", "block")}


def test_columns_of_the_caller_stay(spark):
    pages = spark.createDataFrame([(1, "https://a.org/x", "mine")], "page_id int, url string, found string")
    assert judge_urls(pages).first().found == "mine"
