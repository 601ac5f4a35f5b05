"""URL verdicts: rules, aliases over several links, odd URLs."""

from __future__ import annotations

from starmart.llm.url_filters import declared_links, judge_urls, match_rules, rule_table

RULES = {"bad.org/": "block", "shop.bad.org/ok/": "allow", "x.com/private/": "block", "fine.com/": "allow"}


def verdicts(spark, urls, links):
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "id int, url string")
    ends = spark.createDataFrame(links, "source string, target string")
    return [r["verdict"] for r in sorted(judge_urls(df, rule_table(spark, RULES), ends).collect(), key=lambda r: r["id"])]


def test_longest_rule_wins_on_host_and_subdomains(spark):
    cases = {"http://bad.org/a": "bad.org/", "https://WWW.Bad.org/": "bad.org/", "http://notbad.org/": None,
             "http://shop.bad.org/ok/1": "shop.bad.org/ok/", "http://a.shop.bad.org/ok": "bad.org/", "http://bad.org": None,
             "http://x.com/private/?a=/b": "x.com/private/", "http://x.com/?to=/private/": None, "bad.org/a": None, "": None, None: None}
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r["url"]: (r["rule"], r["decision"], r["host"]) for r in match_rules(df, rule_table(spark, RULES)).collect()}
    assert {u: r[0] for u, r in got.items()} == cases
    assert {r[1] for r in got.values() if r[0]} == {"allow", "block"}
    assert got["https://WWW.Bad.org/"][2] == "www.bad.org" and got[None][2] == got["bad.org/a"][2] == ""


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    urls = ["http://a.com/1", "https://a.com/1#top", "http://b.com/", "http://c.com/", "http://d.com/", "http://fine.com/x",
            "http://shop.bad.org/ok/2", None, "http://a.com/1", "http://lone.com/"]
    links = [("http://a.com/1", "http://hop.com/"), ("http://hop.com/", "http://b.com/"), ("http://bad.org/z", "https://b.com/"),
             ("http://c.com/", "http://d.com/"), ("http://c.com/", "http://bad.org/y"), ("http://d.com/", "http://shop.bad.org/ok/2"),
             ("http://fine.com/x", "http://bad.org/w"), (None, "http://bad.org/v"), ("nowhere", "http://lone.com/")]
    assert verdicts(spark, urls, links) == ["block", "block", "block", "allow", "allow", "allow", "allow", "allow", "block", "allow"]


def test_without_links_rules_or_urls(spark):
    assert verdicts(spark, ["http://bad.org/", "http://e.com/"], []) == ["block", "allow"]
    assert verdicts(spark, [], [("http://bad.org/", "http://e.com/")]) == []
    urls = spark.createDataFrame([("http://bad.org/",)], "url string")
    none = spark.createDataFrame([], "rule string, decision string")
    assert [r["verdict"] for r in judge_urls(urls, none, spark.createDataFrame([], "source string, target string")).collect()] == ["allow"]


def test_declared_links_are_resolved(spark):
    pages = [("http://a.com/d/p.html", '<link href="/main" rel=canonical><link rel="icon" href="/i">'),
             ("https://b.com/d/p", "<LINK REL='canonical' HREF='q.html'>"), ("http://c.com", "<link rel=canonical href=//e.com/x>"),
             ("http://d.com/", '<meta http-equiv="refresh" content="0; url=https://f.com/y?z=1">'), ("http://g.com/", None), (None, "")]
    got = {r["source"]: r["target"] for r in declared_links(spark.createDataFrame(pages, "url string, html string")).collect()}
    assert got == {"http://a.com/d/p.html": "http://a.com/main", "https://b.com/d/p": "http://b.com/d/q.html",
                   "http://c.com": "http://e.com/x", "http://d.com/": "https://f.com/y?z=1"}
