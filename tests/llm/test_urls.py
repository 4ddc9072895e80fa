"""Tests for URL rule matching. All URLs are synthetic."""

import random
import re
from fnmatch import fnmatchcase

import pytest

from marginbook.llm import urls
from marginbook.llm.reports import URL_RULES
from tests.building import collect_sorted_rows
from tests.llm.corpus import sort_rows, with_clashing_columns

CASES = [
    (
        "ftp://WWW.Example.com/en/a?b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("http://example.org/a.net/es/", "example.org", "/a.net/es/", None, "allow"),
    ("http://example.org?to=x://a.net/es/", "example.org", "", None, "allow"),
    ("x://É\n.NET/fr/\n", "É\n.net", "/fr/\n", "net/fr/", "block"),
    ("://net/es/" + "a/" * 50_000, "net", "/es/" + "a/" * 50_000, "net/es/", "block"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, page_urls):
    return spark.createDataFrame([(url,) for url in page_urls], "url string").coalesce(
        2
    )


def make_rules_df(spark, rules):
    return spark.createDataFrame(list(rules), urls.RULE_SCHEMA).coalesce(1)


@pytest.fixture(params=["in the plan", "joined"])
def either_index(request):
    if request.param == "joined":
        request.getfixturevalue("as_if_large")


@pytest.mark.usefixtures("either_index")
def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    pages_df = with_clashing_columns(make_pages_df(spark, [url for url, *_ in CASES]))
    result_df = urls.apply_url_rules(pages_df, make_rules_df(spark, URL_RULES))
    assert collect_sorted_rows(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(CASES)


@pytest.mark.usefixtures("either_index")
def test_index_lookup_matches_brute_force(spark):
    rng = random.Random(3)
    words = ["ad", "ads", "bad", "x-1", "a+b"]

    def join_random_segments(separator, choices, max_segments):
        return separator.join(rng.choices(choices, k=rng.randint(1, max_segments)))

    def matches_rule(rule, host, path):
        _, rule_host, rule_path = rule
        return fnmatchcase(f".{host}", f"*.{rule_host}") and fnmatchcase(
            path, f"{rule_path}*"
        )

    url_parts = [
        (join_random_segments(".", words, 3), "/" + join_random_segments("/", words, 3))
        for _ in range(400)
    ]
    patterns = [*words, "*", "a*", "*d"]
    paths = [
        "",
        "/",
        *("/" + join_random_segments("/", patterns, 2) for _ in range(30)),
    ]
    verdicts = rng.choices(["allow", "block"], k=120)
    rules = [
        (verdict, join_random_segments(".", patterns, 2), rng.choice(paths))
        for verdict in verdicts
    ]
    expected = []
    for host, path in url_parts:
        matches = [
            (len(h + p), v, h + p)
            for v, h, p in rules
            if matches_rule((v, h, p), host, path)
        ]
        _, verdict, rule = max(matches, default=(0, "review", None))
        expected.append((host, path, rule, verdict))

    pages_df = make_pages_df(
        spark, [f"http://{host}{path}" for host, path in url_parts]
    )
    result_df = urls.apply_url_rules(
        pages_df, make_rules_df(spark, rules), default="review"
    )
    assert collect_sorted_rows(
        result_df, "host", "path", "rule", "verdict"
    ) == sort_rows(expected)


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [("example",)] * 3 + [("com",)] * 5 + [("en",)], "token string"
    )
    rules = [
        ("block", "Example.com", "/en/ra"),
        ("block", "com", None),
        ("block", "ex*", "/"),
    ]
    invalid_rules = [
        ("block", None, "/"),
        (None, "com", "/"),
        ("block", "com", "no-slash"),
    ]
    index_df = urls.index_rules(
        make_rules_df(spark, rules + rules + invalid_rules), tokens_df
    )
    assert dict(collect_sorted_rows(index_df, "rule", "token")) == {
        "example.com/en/ra": "en",
        "com": "com",
        "ex*/": "",
    }


def test_small_index_is_inlined_without_shuffle_or_join(spark, small):
    pages_df = spark.read.parquet(f"{small}/pages.parquet")
    allowed_df = urls.apply_url_rules(pages_df, make_rules_df(spark, URL_RULES)).where(
        "verdict = 'allow'"
    )
    plan = allowed_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Join|Python|from_json", plan)


def test_large_index_falls_back_to_join(spark):
    rules_df = spark.range(20_000).selectExpr(
        "'block' AS verdict", "concat('site', id, '.example') AS host", "'/' AS path"
    )
    result_df = urls.apply_url_rules(
        make_pages_df(spark, ["a://m.site7.example/b", "a://site.example/"]), rules_df
    )
    assert "Join" in result_df._jdf.queryExecution().executedPlan().toString()
    expected = [("site7.example/", "block"), (None, "allow")]
    assert collect_sorted_rows(result_df, "rule", "verdict") == sort_rows(expected)


@pytest.mark.usefixtures("either_index")
def test_handles_empty_pages_and_empty_rules(spark):
    assert urls.apply_url_rules(
        make_pages_df(spark, []), make_rules_df(spark, URL_RULES)
    ).isEmpty()
    result_df = urls.apply_url_rules(
        make_pages_df(spark, ["a://b/"]), make_rules_df(spark, []), urls.BLOCK
    )
    assert collect_sorted_rows(result_df, "rule", "verdict") == [(None, "block")]
