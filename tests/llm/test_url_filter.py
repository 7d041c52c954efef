"""Test URL filtering against a brute-force match of every rule on every URL. All URLs are synthetic."""

import re
from itertools import product

from tests.llm.support import sort_rows, table, add_conflicting_columns
from tests.support import collect_by_key, values
from wardlens.llm.queries import SITE_RULES, BLOCKED_URL_PATTERNS
from wardlens.llm.url_filter import index_rules, apply_url_rules

PAGES = "page_id long, url string"
RULES = "pattern string, verdict string, priority int"


def brute_force_url_filter(url, rules):
    host, path, query = re.match(
        "([^/?#]*)([^?#]*)([^#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()

    def matches_url(pattern):
        rule_host, slash, rule_path = (
            re.escape(part).replace(r"\*", ".*") for part in pattern.partition("/")
        )
        path_regex = re.sub(r"\\\$$", r"\\Z", slash + rule_path)
        return re.fullmatch(rf"(?s)(.*\.)?{rule_host.lower()}", host) and re.match(
            path_regex, path + query, re.DOTALL
        )

    matching_rules = [
        (priority, len(pattern), verdict, pattern)
        for pattern, verdict, priority in rules
        if host and matches_url(pattern)
    ]
    *_, verdict, pattern = max(
        matching_rules, default=("allow" if host else "block", None)
    )
    return host, path, pattern, verdict


def test_indexed_matching_agrees_with_brute_force(either):
    rules = [(pattern, verdict, 1) for pattern, verdict in SITE_RULES.items()]
    rules += [
        (pattern, "block", 0)
        for pattern in (*BLOCKED_URL_PATTERNS, "*mple.n*/(a+)", "Shop.NET", "*/*1*3")
    ]
    rules += [("net/tie", "allow", 0), ("net/tie", "block", 0), rules[0]]
    hosts = [
        "org",
        "example.org",
        "A.Example.ORG",
        "noexample.org",
        "x.com",
        "org.com",
        "x.org:80",
        "É.example.net",
    ]
    hosts += ["shop.net", "shop.network", "ads.x.net", "roads.x.net", ""]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/1",
        "/en/1",
        "/en/123",
        "/fr/a.js",
        "/de/",
        "?q=/de/",
        "#/es/",
    ]
    paths += [
        "/a.js",
        "/a.js\n",
        "/a.json",
        "/a.js#top",
        "/login",
        "/login?next",
        "/logins",
    ]
    paths += ["/(a+)", "/tie", "/a?b&sessionid=", "/x://y"]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    rows = [
        *enumerate([*urls, None, "", "example.org/es/", "http://x.net/" + "1/" * 2000]),
        *[(None, urls[3])] * 30,
    ]
    pages = add_conflicting_columns(
        table(either, rows, PAGES), "host", "verdict", "pattern"
    )
    invalid_rules = [
        (None, "block", 9),
        ("", "block", 9),
        ("org", None, 9),
        ("org", "maybe", 9),
    ]
    verdicts_df = apply_url_rules(
        pages, add_conflicting_columns(table(either, rules + invalid_rules, RULES))
    )
    expected = [(page_id, *brute_force_url_filter(url, rules)) for page_id, url in rows]
    assert sort_rows(
        values(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    ) == sort_rows(expected)


def test_indexes_rule_by_rarest_complete_token(spark):
    rules = [
        (pattern, "block", 0)
        for pattern in ("example.org/es/", "example.org/en/1", "*ads*/x")
    ]
    tokens = table(
        spark,
        [("example",)] * 9 + [("en",)] * 7 + [("org",)] * 3 + [("es",)],
        "token string",
    )
    index = index_rules(table(spark, rules, RULES), tokens)
    assert collect_by_key(index, "pattern", "token") == {
        "example.org/es/": "es",
        "example.org/en/1": "org",
        "*ads*/x": "",
    }


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            table(spark, [], PAGES), table(spark, [("org/", "block", 0)], RULES)
        ).collect()
        == []
    )
    empty_rules_df = table(spark, [], RULES).drop("priority")
    verdicts_df = apply_url_rules(
        table(spark, [(1, "http://a.org/")], PAGES), empty_rules_df, default="block"
    )
    assert values(verdicts_df, "rule", "verdict") == [(None, "block")]
