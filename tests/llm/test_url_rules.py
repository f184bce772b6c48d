"""URL rules against regular expressions made from the same patterns."""

import random
import re

from clientela.llm.queries import page_verdicts
from clientela.llm.url_rules import ALLOW, BLOCK, LANGUAGE_RULES, RuleAutomaton, UrlRule, judge_urls


def as_regex(pattern: str) -> re.Pattern:
    host, _, path = pattern.partition("/")
    wild = lambda text: "".join({"*": "[^#]*", "?": "[^#]"}.get(c, re.escape(c)) for c in text)
    return re.compile(rf"[^#]*\.{wild(host)}#/{wild(path)}[^#]*", re.DOTALL)


def test_rules_equal_regular_expressions():
    own = random.Random(1)
    piece = lambda letters, n: "".join(own.choices(letters, k=own.randint(0, n)))
    for _ in range(30):
        lists = [[UrlRule(f"{piece('ab.*?', 6)}/{piece('ab/é*?', 40)}", BLOCK) for _ in range(own.randint(0, 12))] for _ in range(2)]
        urls = [f".{piece('ab.', 8)}#{'/' * own.randint(0, 1)}{piece('ab/é', 60)}" for _ in range(200)]
        automaton = RuleAutomaton(lists)
        fits = [[i for i, (_, rule) in enumerate(automaton.rules) if as_regex(rule.pattern).fullmatch(u)] for u in urls]
        assert automaton.first_match(urls).tolist() == [f[0] if f else -1 for f in fits]


def test_hosts_paths_and_preference(spark):
    urls = [
        "HTTP://www.Example.com/en/A?x#y", "http://example.com/en/1", "http://notexample.com/en/1", "https://a.net/es/b", "https://net/fr/",
        "https://a.net/ES/", "http://example.com", "http://example.com?/en/", "x.com/en/", None, "", "http://ads-track.example.org/de/",
        "http://a.com:80/", "http://a.org/net/es/",
    ]
    rows = spark.createDataFrame([(i, u, "x", "x") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    more = [UrlRule("ads-*/", BLOCK)]
    found = {r.page_id: r for r in judge_urls(rows, [LANGUAGE_RULES, more]).collect()}
    assert [found[i].pattern for i in range(len(urls))] == [
        "www.example.com/en/", "example.com/en/", "com/", "net/es/", "net/fr/", None, None, None, None, None, None, "ads-*/", None, None,
    ]
    assert [found[i].verdict for i in range(5)] == [ALLOW, BLOCK, ALLOW, BLOCK, BLOCK]
    assert (found[0].host, found[0].path, found[7].host, found[7].path) == ("www.example.com", "/en/A", "example.com", "")
    assert (found[8].host, found[9].host, found[11].rule_list, found[11].verdict) == ("", "", 1, BLOCK)
    assert {r.verdict for r in judge_urls(rows, []).collect()} == {ALLOW}
    assert judge_urls(rows.where("false"), [LANGUAGE_RULES]).count() == 0


def test_every_page_is_judged(spark, data_root):
    rows = page_verdicts(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").count()
    assert {r.verdict for r in rows if r.rule == "com/"} == {ALLOW}
    assert {r.verdict for r in rows if r.rule is None} == {ALLOW, BLOCK}
