import time

from pyspark.sql import functions as F

from cinelytics.llm.url_rules import _resource, judge

RULES = [("org", "/", "allow"), ("bad.org", "/x/", "block"), ("com", "/de/", "block"), ("com", "/de/ok", "allow")]


def verdicts(spark, pages):
    rows = spark.createDataFrame([(k, *p) for k, p in enumerate(pages)], "page_id long, url string, html string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge(rows.selectExpr("*", "'a' host", "1 root"), RULES)
            .collect()}


def test_longest_rule_wins_on_subdomains(spark):
    got = verdicts(spark, [
        ("http://A.Bad.ORG/x/1?q#f", ""), ("https://bad.org/x", ""), ("http://notbad.org/x/1", ""),
        ("http://s.com/de/a", ""), ("http://s.com/de/ok/1", ""), ("http://s.com/DE/a", ""), (None, None), ("no scheme", "x"),
        ("http://host.net", ""), ("http://com", "")])
    assert got == {
        0: ("a.bad.org", "/x/1", "bad.org/x/", "block"), 1: ("bad.org", "/x", "org/", "allow"),
        2: ("notbad.org", "/x/1", "org/", "allow"), 3: ("s.com", "/de/a", "com/de/", "block"),
        4: ("s.com", "/de/ok/1", "com/de/ok", "allow"), 5: ("s.com", "/DE/a", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("host.net", "", None, "allow"),
        9: ("com", "", None, "allow")}


def test_blocks_reach_aliases_over_chains(spark):
    link = '<html><link href="{}" data-a=1 rel="canonical"></html>'
    refresh = "<meta http-equiv=refresh content='0; url={}'>"
    got = verdicts(spark, [
        ("http://one.net/a", link.format("http://two.net/b?x=1&amp;y=2")),
        ("https://www.two.net/b?x=1&y=2#top", refresh.format("//three.com/de/c")),
        ("http://three.com/de/c", ""),
        ("http://free.org/d", link.format("http://three.com/de/c")),  # a rule allows it in spite of the alias
        ("http://one.net/dir/e", link.format("../other")), ("http://one.net/f?utm_source=feed", ""),
        ("http://four.net/g", link.format("http://five.com/de/never-fetched")),
        ("http://six.net/h", '<a href="http://three.com/de/c">no alias</a>'),
        ("http://seven.net/i", refresh.format("/j")), ("http://seven.net/j", link.format("http://three.com/de/c"))])
    assert [got[k][3] for k in range(10)] == ["block", "block", "block", "allow", "allow", "allow", "block", "allow",
                                              "block", "block"]


def test_empty_table(spark):
    assert verdicts(spark, []) == {}


def test_short_hosts_keep_their_names(spark):
    got = verdicts(spark, [("http://m.com/de/a", ""), ("http://www.com/b", ""), ("http://www.net/c", ""), ("http://m.net/c", "")])
    assert [got[k][3] for k in range(4)] == ["block", "allow", "allow", "allow"]
    names = spark.createDataFrame([("http://www.com/a",), ("http://m.com/a",), ("http://www.a.com/a",), ("http://a.com/a",)],
                                  "u string").select(_resource(F.col("u")))
    assert [r[0] for r in names.collect()] == ["www.com/a", "m.com/a", "a.com/a", "a.com/a"]


def test_unclosed_tags_take_no_longer_than_others(spark):
    """Half a megabyte of links that never end, made up for the test."""
    began = time.monotonic()
    assert verdicts(spark, [("http://a.net/b", "<link " * 90_000)])[0][3] == "allow"
    assert time.monotonic() - began < 30
