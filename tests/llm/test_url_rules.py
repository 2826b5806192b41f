import csv
import os

import pytest

from feedlens.llm import url_rules
from feedlens.llm.url_rules import RuleIndex, UrlRule, judge_urls, read_pattern_rules, site_rule, split_url

RULES = (site_rule("allow", "org"), site_rule("block", "example.org", "/es/"), site_rule("block", "example.org", "/en/1"))
SPAM = UrlRule("spam", "block", r"\A[^/]*\bspam\b", ("spam",))


def test_hosts_and_paths():
    assert split_url(b"HTTPS://WWW.Example.org/A/b?x=/y#z") == (b"www.example.org", b"/A/b")
    assert split_url(b"http://a.org?x://y/z") == (b"a.org", b"")
    assert split_url(b"a.org/x") == split_url(None) == split_url(b"x://") == (b"", b"")
    assert split_url("http://É.org/ü".encode()) == ("É.org".encode(), "/ü".encode())


def test_longest_site_rule_then_patterns(spark):
    urls = {
        "http://example.org/es/1": ("example.org/es/", "block"),
        "http://m.example.org/en/123": ("example.org/en/1", "block"),
        "http://m.example.org/en/2": ("org/", "allow"),
        "http://spam.example.org/en/2": ("org/", "allow"),
        "http://notexample.org/es/": ("org/", "allow"),
        "http://spam.example.net/x.org/": ("spam", "block"),
        "http://spammer.example.net/": (None, "allow"),
        "http://example.org": (None, "allow"),
        "example.org/es/1": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x", "mine") for u in urls], "url string, html string, Verdict string")
    for row in judge_urls(pages, (*RULES, SPAM)).collect():
        assert (row.rule, row.verdict) == urls[row.url], row.url
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_rules_are_filed_under_their_rarest_token():
    index = RuleIndex((*RULES, SPAM), {"org": 90, "example": 80, "es": 7, "en": 60})
    assert sorted(index.by_token) == [b"en", b"es", b"org", b"spam"]


def test_every_rule_of_the_list_is_found_by_its_token(scratch):
    rules = read_pattern_rules()
    with open(os.path.join(os.path.dirname(url_rules.__file__), "url_rules.csv"), newline="") as file:
        examples = [r["example"].encode().partition(b"/") for r in csv.DictReader(file)]
    for rule, (host, slash, path) in zip(rules, examples, strict=True):
        assert RuleIndex([rule], {}).judge(host, slash + path) == rule
        assert RuleIndex(rules, {}).judge(host, slash + path).name == rule.name
    assert RuleIndex(rules, {}).judge(b"news.example", b"/2024/login-problems-solved") is None
    own = os.path.join(scratch, "rules.csv")
    with open(own, "w") as file:
        file.write("name,verdict,tokens,pattern\nanything,block,,x\n")
    with pytest.raises(ValueError, match="no token"):
        read_pattern_rules(own)
