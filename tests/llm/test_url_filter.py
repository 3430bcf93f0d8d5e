"""Test URL rules against hand-computed cases and a brute-force matcher. All URLs are synthetic."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import pytest

from ledgerlens.llm import url_filter
from ledgerlens.llm.queries import URL_RULES
from ledgerlens.llm.url_filter import filter_urls, create_rule_table
from tests.comparing import collect_rows
from tests.llm.corpora import with_conflicting_columns


def _make_pages(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string")
    )


def test_filter_urls_applies_site_policy(spark, capsys):
    cases = {
        "http://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "s://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?u=x://b.net/es/": ("example.com", "", None, "allow"),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http:///es/": ("", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = filter_urls(
        _make_pages(spark, list(enumerate(cases))), create_rule_table(spark, URL_RULES)
    )
    assert [row[1:] for row in collect_rows(result_df)] == list(cases.values())
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|NestedLoop", capsys.readouterr().out)


def test_filter_urls_handles_edge_case_rows_and_rules(spark):
    long_url = "http://" + "a." * 50_000 + "org/" + "b/" * 50_000
    pages_df = _make_pages(
        spark,
        [(None, "x://a.org/b"), (1, "x://org/b"), (1, "x://org/b"), (1, long_url)],
    )
    rules = [("allow", "ORG", "/b"), ("block", "org", "/b"), ("allow", "a.org", "")]
    rules += [("allow", None, "/"), ("allow", "", "/b")]
    rules += [("allow", "org", None), (None, "a.org", "/b")]
    assert collect_rows(
        filter_urls(pages_df, create_rule_table(spark, rules)),
        "page_id",
        "rule",
        "verdict",
    ) == [
        *[(1, "a.org", "allow"), (1, "org/b", "block"), (1, "org/b", "block")],
        (None, "a.org", "allow"),
    ]
    unmatched_df = filter_urls(pages_df, create_rule_table(spark, []), default="block")
    assert collect_rows(unmatched_df, "rule", "verdict") == [(None, "block")] * 4


@pytest.mark.parametrize("broadcast_bytes", [0, url_filter.MAX_BROADCAST_BYTES])
def test_prefix_collisions_do_not_affect_verdicts(
    spark, large_dimensions, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(0)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "b", "ab"], repeat=n)
    ]
    paths = [
        "/" + "".join(chars) for n in range(4) for chars in product("/xy", repeat=n)
    ]
    host_path_pairs = list(product(hosts, ["", *paths]))
    rules = [
        (rng.choice(["allow", "block"]), *rule)
        for rule in rng.sample(host_path_pairs, 120)
    ]

    def get_expected_match(host: str, path: str) -> tuple:
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, action)
            for action, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return max(matching_rules, default=(0, 0, None, "allow"))[2:]

    pages_df = _make_pages(
        spark,
        [(n, f"x://{host}{path}") for n, (host, path) in enumerate(host_path_pairs)],
    )
    result_df = filter_urls(pages_df, create_rule_table(spark, rules), prefix_bytes=1)
    assert [row[3:] for row in collect_rows(result_df)] == [
        get_expected_match(*pair) for pair in host_path_pairs
    ]
