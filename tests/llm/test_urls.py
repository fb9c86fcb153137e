"""Tests for URL rules and path templates against hand-computed results."""

import pytest

from rowfold.llm.queries import URL_RULES
from rowfold.llm.urls import UrlRule, TemplateTree, classify_urls
from tests.llm.texts import make_df, generate_words, with_conflicting_columns
from tests.results import collect_by_key, collect_rows

PAGES_SCHEMA = "page_id bigint, url string"

URL_RULE_CASES = {
    "https://WWW.Example.COM/en/a?x": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://blog.example.com/en/1#top": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://myexample.com/en/1": ("myexample.com", "/en/1", "com/", "allow"),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "http://example.com?to=/en/": ("example.com", "", None, "allow"),
    "x://Ä.NET/fr/\n://b/": ("Ä.net", "/fr/\n://b/", "net/fr/", "block"),
    "http://a.net:80/fr/1": ("a.net:80", "/fr/1", None, "allow"),
    "http://net/es/": ("net", "/es/", "net/es/", "block"),
    "a.net/fr/1": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    pages_df = with_conflicting_columns(
        make_df(spark, enumerate(URL_RULE_CASES), PAGES_SCHEMA),
        "host path rule fit shape r",
    )
    results = collect_by_key(classify_urls(pages_df, URL_RULES), "page_id")
    columns = ("host", "path", "rule", "verdict")
    assert {
        url: tuple(results[i][c] for c in columns)
        for i, url in enumerate(URL_RULE_CASES)
    } == URL_RULE_CASES


def test_templates_are_generalised_merged_and_blocked(spark):
    slugs = iter("-".join(generate_words(seed, 3)) for seed in range(1000))
    section_labels = {
        # Too few labels to block individually, but similar enough to be merged and scored together.
        "a.org/casino": [True] * 4 + [None] * 2,
        "a.org/loans": [True] * 5 + [None],
        "a.org/pills": [True] * 4 + [None] * 2,
        "a.org/news": [False] * 9 + [None] * 3,
        # Both are mostly labelled bad, but their label distributions differ too much to merge.
        "b.org/casino": [True] * 22 + [False] * 18,
        "b.org/spam": [True] * 39 + [None],
        "c.org/casino": [True] + [None] * 5,
    }
    rows = [
        (f"http://{s}/{next(slugs)}", is_bad)
        for s, labels in section_labels.items()
        for is_bad in labels
    ]
    pages_df = make_df(
        spark, ((i, url) for i, (url, _) in enumerate(rows)), PAGES_SCHEMA
    )
    label_rows = [(i, is_bad) for i, (_, is_bad) in enumerate(rows)] + [
        (0, False),
        (None, True),
    ]
    results = collect_rows(
        classify_urls(
            pages_df, [], make_df(spark, label_rows, "page_id bigint, is_bad boolean")
        )
    )

    assert len(results) == len(rows)
    assert {
        (r["host"], r["template"], r["verdict"]): r["purity"] for r in results
    } == pytest.approx(
        {
            ("a.org", "/{casino..pills}/*", "block"): (13 + 4 * 14 / 32) / 17,
            ("a.org", "/news/*", "allow"): 4 * 14 / 32 / 13,
            ("b.org", "/casino/*", "allow"): (22 + 4 * 62 / 82) / 44,
            ("b.org", "/spam/*", "block"): (39 + 4 * 62 / 82) / 43,
            ("c.org", "/casino/*", "allow"): (1 + 4 * 2 / 8) / 5,
        }
    )


def test_rule_verdicts_propagate_to_unmatched_pages_and_override_templates(spark):
    rules = [UrlRule("block", "shop.org", f"/cart/{n}/") for n in range(18)]
    rules.append(UrlRule("allow", "shop.org", "/cart/18/"))
    pages_df = make_df(
        spark, ((n, f"http://shop.org/cart/{n}/") for n in range(22)), PAGES_SCHEMA
    )
    results = collect_by_key(classify_urls(pages_df, rules), "page_id")
    assert {row["template"] for row in results.values()} == {"/cart/{n}"}
    assert [(results[n]["rule"], results[n]["verdict"]) for n in (18, 21)] == [
        ("shop.org/cart/18/", "allow"),
        (None, "block"),
    ]


def test_handles_tied_rules_deep_paths_duplicate_rows_and_null_ids(spark):
    url = "http://a.io/x/y" + "/deep" * 20_000
    rules = [
        UrlRule("allow", "io", "/x/"),
        UrlRule("allow", "a.io", "/"),
        UrlRule("block", "a.io", "/"),
    ]
    pages_df = make_df(spark, [(1, url)] * 4 + [(None, url)], PAGES_SCHEMA)
    results = collect_rows(classify_urls(pages_df, rules, tree=TemplateTree(depth=1)))
    assert [(r["rule"], r["verdict"], r["template"]) for r in results] == [
        ("a.io/", "block", "/x/**")
    ] * 5


def test_distinguishes_path_branches_at_any_depth(spark):
    expected = {"http://c.org/1" + "/x" * 9: ("/*" * 10, "allow")}
    rows = [(url, None) for url in expected]
    for host, prefix in {"a.org": "/a/b/c/d/e/f", "b.org": "/deep" * 2000}.items():
        for branch, verdict in {"spam": "block", "news": "allow"}.items():
            for n in range(20):
                url = f"http://{host}{prefix}/{branch}/{n}"
                rows.append((url, verdict == "block"))
                expected[url] = (f"{prefix}/{branch}/{{n}}", verdict)
    urls, labels = zip(*rows)
    labels_df = make_df(spark, enumerate(labels), "page_id bigint, is_bad boolean")
    results = collect_rows(
        classify_urls(make_df(spark, enumerate(urls), PAGES_SCHEMA), [], labels_df)
    )
    assert sum(row["verdict"] == "block" for row in results) == 40
    assert {
        urls[r["page_id"]]: (r["template"], r["verdict"]) for r in results
    } == expected


def test_handles_empty_input(spark):
    assert classify_urls(make_df(spark, [], PAGES_SCHEMA), URL_RULES).isEmpty()
