"""Tests for URL rule matching against brute force, including hash collisions and multi-shard indexes."""

import random
import re

import pytest
from pyspark.sql import functions as F

from riskloom.llm import url_filter
from riskloom.llm.queries import URL_RULES
from riskloom.llm.url_filter import UrlIndex
from tests.llm.support import ascii_lower, get_physical_plan
from tests.support import rows

RULE_SCHEMA = "host string, path string, verdict string"


def brute_force_match_url(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        host,
        path,
        best_rule and best_rule[0] + best_rule[1],
        best_rule[2] if best_rule else "allow",
    )


def run_url_filter(table, index, urls, **options):
    result_df = index.judge(
        table("page_id int, url string", *enumerate(urls)), **options
    )
    return rows(result_df.orderBy("page_id").select("host", "path", "rule", "verdict"))


@pytest.fixture(scope="module")
def index(table):
    return UrlIndex.build(table(RULE_SCHEMA, *URL_RULES))


def test_edge_case_urls_match_brute_force(table, index):
    # All of these URLs are synthetic.
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://com",
            "http://a.com?x=/",
            "http://.com/",
            "http://xcom/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/x",
            "http://m.www.example.com/en/",
            "http://m.example.com/en/#a",
        ),
        *(
            "http://badexample.com/en/",
            "http://example.com/EN/",
            "http://example.com:80/en/",
            "http://example.com./",
        ),
        *(
            "x?u=ftp://É.example.net/fr/é?q=http://a.com/",
            "http://a\n.net/es/\n",
            "http://example.net/es",
        ),
        *["http://" + "a." * 50_000 + "example.net/es/" + "x" * 200_000] * 2,
    ]
    assert run_url_filter(table, index, urls) == [
        brute_force_match_url(url, URL_RULES) for url in urls
    ]


@pytest.mark.parametrize("distinct_keys", [5, 1 << 62])
def test_sharded_index_matches_brute_force_after_reloading(
    spark, table, tmp_path, monkeypatch, distinct_keys
):
    monkeypatch.setattr(url_filter, "SHARD_BYTES", 600)
    monkeypatch.setattr(
        url_filter, "_key", lambda rule: F.xxhash64(rule) % distinct_keys
    )
    rng = random.Random(3)

    def generate_host_and_path(n_labels, n_chars):
        return ".".join(rng.choices("abc", k=n_labels)), "/"[:n_chars] + "".join(
            rng.choices("x/é", k=n_chars)
        )

    rules = [
        (
            *generate_host_and_path(rng.randint(2, 3), rng.randint(0, 3)),
            rng.choice(["allow", "block"]),
        )
        for _ in range(200)
    ]
    urls = [
        "http://"
        + "".join(generate_host_and_path(rng.randint(1, 4), rng.randint(0, 5)))
        for _ in range(500)
    ]
    assert (
        UrlIndex.build(table(RULE_SCHEMA, *rules), f"{tmp_path}/index").shard_count > 3
    )
    expected = [brute_force_match_url(url, rules) for url in urls]
    assert (
        run_url_filter(table, UrlIndex.load(spark, f"{tmp_path}/index"), urls)
        == expected
    )


def test_handles_edge_case_rules_and_falls_back_to_default_verdict(table):
    rules = [
        ("A.test", None, "allow"),
        (None, "/", "allow"),
        ("b.test", "/", None),
        ("c.tes", "t/", "allow"),
    ]
    urls = ["http://a.test", "http://b.test/", "http://c.test/"]
    verdicts = run_url_filter(
        table, UrlIndex.build(table(RULE_SCHEMA, *rules)), urls, default="block"
    )
    assert [row[2:] for row in verdicts] == [
        ("a.test", "allow"),
        (None, "block"),
        (None, "block"),
    ]


def test_handles_empty_url_and_rule_tables(table, index):
    assert run_url_filter(table, index, []) == []
    assert run_url_filter(
        table, UrlIndex.build(table(RULE_SCHEMA)), ["http://a.com/"]
    ) == [("a.com", "/", None, "allow")]


def test_handles_column_collisions_and_avoids_shuffle(table, index):
    result_df = index.judge(
        table(
            "url string, matches int, Host int, verdict int",
            ("http://a.net/es/", 1, 2, 3),
        )
    )
    assert rows(result_df) == [
        ("http://a.net/es/", 1, "a.net", "block", "/es/", "net/es/")
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_rejects_oversized_index_and_unknown_default_verdict(table, index, monkeypatch):
    with pytest.raises(ValueError, match="default verdict"):
        run_url_filter(table, index, [], default="maybe")
    monkeypatch.setattr(url_filter, "MAX_INDEX_BYTES", 10)
    with pytest.raises(ValueError, match="at most 10"):
        UrlIndex.build(table(RULE_SCHEMA, *URL_RULES))
