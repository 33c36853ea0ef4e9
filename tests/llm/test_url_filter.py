"""The trie agrees with a scan over all rules, odd URLs included."""

from hypothesis import given, settings
from hypothesis import strategies as st

from seqalert.llm.url_filter import RULES, build_trie, longest_match, split_url, url_verdicts

hosts = st.lists(st.sampled_from(["org", "com", "example", "a", ""]), min_size=1, max_size=4).map(".".join)
paths = st.lists(st.sampled_from(["", "en", "1", "12", "es", "fr"]), max_size=4).map(
    lambda parts: "".join(f"/{p}" for p in parts))


def fits(rule, host, path):
    return (host == rule[0] or host.endswith("." + rule[0])) and path.startswith(rule[1])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(hosts, paths, st.sampled_from(["allow", "block"])), max_size=8), hosts, paths)
def test_trie_finds_the_longest_rule(rules, host, path):
    fitting = [r for r in rules if fits(r, host, path)]
    best = max(((r[0].count("."), len(r[1]), n) for n, r in enumerate(rules) if r in fitting), default=None)
    found = longest_match(build_trie(rules), host, path)
    assert found == (best and (rules[best[2]][0] + rules[best[2]][1], rules[best[2]][2]))


def test_urls_are_split_literally():
    assert split_url("HTTP://M.Example.org?x=/y") == ("m.example.org", "")
    assert split_url("https://a.org/En/#/z") == ("a.org", "/En/")
    assert split_url("a.org/en") == split_url(None) == ("", "")


def test_verdicts_of_a_table(spark):
    rows = [(1, "http://m.example.org/en/12", "x"), (2, "http://b.org/en/1", "x"), (3, "http://b.com/de/", None),
            (4, None, "x"), (5, "http://b.com/it", "x"), (5, "http://b.com/it", "x"), (6, "http://b.org", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = sorted((r.page_id, r.rule, r.verdict) for r in url_verdicts(pages, RULES, "block").collect() if r.rule)
    assert got == [(1, "example.org/en/1", "block"), (2, "org/", "allow"), (3, "com/de/", "block")]
    rest = [(r.page_id, r.verdict) for r in url_verdicts(pages, RULES, "block").collect() if not r.rule]
    assert sorted(rest) == [(4, "block"), (5, "block"), (5, "block"), (6, "block")]
    assert url_verdicts(pages.limit(0)).count() == 0
