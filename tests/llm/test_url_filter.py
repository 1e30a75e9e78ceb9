"""Tests comparing the glob automaton with regexes, and URL verdicts with a brute-force rule scan."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtally.llm import queries
from fundtally.llm.url_filter import (
    ALLOW,
    BLOCK,
    STANDARD_BLOCKLIST,
    SiteRule,
    UrlPolicy,
    canonical_url,
    apply_url_policy,
)
from fundtally.llm.wildcards import GlobAutomaton, escape
from tests.builders import make_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_row_counts,
    with_extra_columns,
)

GLOB_TO_REGEX = {"?": "[^/]", "*a": "[^/]*a", "**/": ".*/", "[!a]": "[^a]"}
GLOB_TO_REGEX |= {token: token for token in ("a", "é", "/", "[a-c]", r"\*")}
GLOB_SUFFIXES = [("", ""), ("*", "[^/]*"), ("**", ".*")]
GLOB_STRATEGY = st.tuples(
    st.lists(st.sampled_from(sorted(GLOB_TO_REGEX)), max_size=5),
    st.sampled_from(GLOB_SUFFIXES),
)
URL_PARTS = [
    "x://",
    "a",
    ".",
    "ORG",
    "example.org",
    "com",
    "/",
    "/es/",
    "/en/1",
    "/de/",
    "?",
    "#",
    ":8",
    "É",
]
POLICY = UrlPolicy(queries.SITE_RULES, STANDARD_BLOCKLIST)


def reference_url_verdict(url: str) -> tuple:
    host = re.split("[/?#]", rest := url.partition("://")[2])[0]
    host, path = (
        re.sub("[A-Z]", lambda match: match[0].lower(), host),
        re.split("[?#]", rest[len(host) :])[0],
    )
    host_rules = (
        rule for rule in queries.SITE_RULES if f".{host}".endswith(f".{rule.host}")
    )
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return (host, path, rule.name, rule.verdict) if rule else (host, path, None)


@settings(max_examples=300)
@given(
    st.lists(GLOB_STRATEGY, max_size=60),
    st.lists(st.text("abé/*\n𝔷", max_size=6), max_size=30),
)
def test_automaton_first_match_agrees_with_regex(globs, texts):
    automaton = GlobAutomaton(
        ["".join(tokens) + suffix for tokens, (suffix, _) in globs]
    )
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, tokens)) + suffix, re.DOTALL)
        for tokens, (_, suffix) in globs
    ]
    expected = [
        next((i for i, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]
    assert automaton.first_matches(texts).tolist() == expected


def test_automaton_matches_thousands_of_patterns_across_machine_word_boundaries():
    texts = [f"{'[*?]' * (i % 50)}site{i}" for i in range(2000)]
    automaton = GlobAutomaton([f"{escape(text)}/**" for text in texts])
    matches = automaton.first_matches([f"{text}/x" for text in texts[::40]] + texts[:2])
    assert matches.tolist() == [*range(0, 2000, 40), -1, -1]


@settings(max_examples=300)
@given(st.lists(st.sampled_from(URL_PARTS)))
def test_site_rule_matching_agrees_with_reference(parts):
    for url in ("".join(parts), "http://" + "".join(parts)):
        expected = reference_url_verdict(url)
        assert POLICY.judge([url])[0][: len(expected)] == expected


@pytest.mark.parametrize(
    ("url", "rule", "verdict"),
    [
        ("https://casino.example.org/en/2", "org/", ALLOW),
        ("https://notexample.org/es/1", "org/", ALLOW),
        ("https://guest@Example.org.:443/x/../%65s//1", None, BLOCK),
        ("https://m.casino-win.example.net/", None, BLOCK),
        ("https://ads.example.net", None, BLOCK),
        ("https://roads.example.net/casino", None, ALLOW),
        ("https://example.net/get/Setup.EXE#top", None, BLOCK),
        ("https://example.net/?a=1&PHPSESSID=0", None, BLOCK),
    ],
)
def test_falls_back_to_canonical_url_when_no_site_rule_matches(url, rule, verdict):
    assert POLICY.judge([url])[0][2:4] == (rule, verdict)


def test_canonical_url_preserves_significant_components():
    assert (
        canonical_url("HTTP://a.example:80/../b/./%7Ec%2Fd/?Q=1#part")
        == "a.example/b/~c%2fd/?q=1"
    )


def test_block_takes_precedence_on_tie_and_invalid_verdict_raises():
    assert (
        UrlPolicy([SiteRule(ALLOW, "net"), SiteRule(BLOCK, "NET")]).judge(
            ["x://a.net/"]
        )[0][3]
        == BLOCK
    )
    with pytest.raises(ValueError, match="verdict"):
        UrlPolicy([SiteRule("maybe", "net")])


def test_apply_url_policy_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "example.com/de/"),
        (3, "x://a.com/de/"),
        (3, "x://a.com/de/"),
    ]
    rows.append((4, f"x://{'a.' * 20_000}com/de/"))
    result = apply_url_policy(
        with_extra_columns(
            make_df(spark, "page_id long, url string", rows), "host", "judged"
        ),
        POLICY,
    )
    assert collect_row_counts(
        result, "page_id", "left(host, 5)", "path", "rule", "verdict"
    ) == {
        **{(page_id, "", "", None, ALLOW): 1 for page_id in (1, 2, None)},
        (3, "a.com", "/de/", "com/de/", BLOCK): 2,
        (4, "a.a.a", "/de/", "com/de/", BLOCK): 1,
    }
    assert_extra_columns_preserved(result, "judged")
    assert (
        apply_url_policy(make_df(spark, "url string", []), UrlPolicy()).collect() == []
    )


def test_sample_page_verdicts_match_reference(spark, medium_store):
    verdicts = {
        row.page_id: tuple(row[1:])
        for row in queries.page_verdicts(spark, medium_store).collect()
    }
    for page in queries.read_table(spark, medium_store, "pages").collect():
        expected = reference_url_verdict(page.url)
        assert verdicts[page.page_id][: len(expected)] == expected
