"""Hosts, paths and rules against a plain version, and templates on made-up URLs."""

import re

from tessitura.llm import url_filter

URLS = [None, "", "no scheme", "http://Example.ORG", "http://a.example.org/es/1", "http://example.org/es", "https://example.org/en/1",
        "https://example.org/en/10?x=/es/", "https://example.org/en/2#top", "http://notexample.org/es/3", "http://x.COM/fr/a?b",
        "http://x.com?u=http://y.org/", "http://com/de/1", "http://x.com/De/1", "a://b://c.org/x", "http:///path", "http://é.com/de/ü",
        "http://x.net/a b\nc?d", "://org/"]


def plain(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    rules = [(r, v) for r, v in url_filter.RULES
             if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return (host, path, *max(rules, key=lambda r: len(r[0]), default=(None, None)))


def test_rules_equal_plain_version(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)) + [(3, URLS[3])], "page_id long, url string")
    rows = url_filter.judge_urls(pages).collect()
    assert len(rows) == len(URLS) + 1
    for r in rows:
        host, path, rule, verdict = plain(URLS[r.page_id])
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow"), URLS[r.page_id]


def test_variable_segments_become_wildcards(spark):
    paths = [("a", f"/en/{i}") for i in range(30)] + [("a", f"/blog/title-{'xyz'[i % 3]}{chr(97 + i)}") for i in range(20)]
    paths += [("a", "/about"), ("b", "/en/about/"), ("b", ""), ("b", "/p/q/r/s/t/u")]
    found = {(r.host, r.path): r.template for r in url_filter.path_templates(spark.createDataFrame(paths, "host string, path string")).collect()}
    assert len(found) == len(paths)
    assert {found["a", f"/en/{i}"] for i in range(30)} == {"/en/*"}
    assert {t for (h, p), t in found.items() if p.startswith("/blog")} == {"/blog/*"}
    assert (found["a", "/about"], found["b", "/en/about/"], found["b", "/p/q/r/s/t/u"]) == ("/about", "/en/about", "/p/q/r/s/t/u")


def test_branches_differ_at_any_depth(spark):
    paths = [("a", f"/1/b/c/d/e/{branch}/{i}") for branch in ("good", "bad") for i in range(20)] + [("a", "/1/b/c/d"), ("c", "/x//7/y")]
    found = {(r.host, r.path): r.template for r in url_filter.path_templates(spark.createDataFrame(paths, "host string, path string")).collect()}
    assert set(found.values()) == {"/*/b/c/d/e/good/*", "/*/b/c/d/e/bad/*", "/*/b/c/d", "/x//*/y"}


def test_other_hosts_tell_about_a_host_without_labels(spark):
    rules = [("bad.com/de/", "block"), ("worse.com/de/", "block"), ("good.com/", "allow")]
    urls = [f"http://{host}/{branch}/{i}" for host in ("bad.com", "worse.com", "good.com", "new.net")
            for branch in (("de", "fr") if host != "good.com" else ("fr", "es")) for i in range(30)]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {(r.path.split("/")[1], r.verdict) for r in rows if r.host == "new.net"} == {("de", "block"), ("fr", "allow")}


def test_templates_are_rejected_by_their_labels(spark):
    """A host with one bad branch keeps its others; where all labelled branches are bad, new ones are too."""
    rules = [(f"mixed.com/{b}/0", "block" if b == "spam" else "allow") for b in ("spam", "news", "sport")]
    rules += [(f"bad.com/{b}/0", "block") for b in ("ads", "win")]
    urls = [f"http://{host}/{branch}/{digit}{i}" for host, branches in
            (("mixed.com", ("spam", "news", "sport", "new")), ("bad.com", ("ads", "win", "new")), ("other.com", ("new",)))
            for branch in branches for i in range(40) for digit in "01"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    verdicts = {(r.host, r.path.split("/")[1]): set() for r in rows}
    for r in rows:
        if r.rule is None:
            verdicts[r.host, r.path.split("/")[1]].add(r.verdict)
    assert {k for k, v in verdicts.items() if v == {"block"}} == {("mixed.com", "spam"), ("bad.com", "ads"), ("bad.com", "win"), ("bad.com", "new")}
    assert {k for k, v in verdicts.items() if v == {"allow"}} == {("mixed.com", b) for b in ("news", "sport", "new")} | {("other.com", "new")}


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, host int")).count() == 0
