"""Tests for the digest array and URL filter. All hosts, paths and credentials are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from cellartext.llm import digest_array
from cellartext.llm.digest_array import DigestArray
from cellartext.llm.url_filter import filter_urls
from tests.llm.support import add_conflicting_columns
from tests.support import frame, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"


@pytest.mark.parametrize("n_keys", [7, 2**62])
def test_lookup_resolves_hash_collisions_across_shards(spark, monkeypatch, n_keys):
    monkeypatch.setattr(digest_array, "SHARD_BYTES", 5000)
    entries = spark.range(0, 1000, 2).selectExpr(
        "string(id) AS entry", "string(-id) AS value"
    )
    index = DigestArray.build(entries, lambda entry: F.xxhash64(entry) % n_keys)
    lookup_keys = F.expr("array(string(id), 'absent')")
    actual = collect_sorted_rows(index.lookup(spark.range(1000), lookup_keys, "hits"))
    assert actual == [(n, [] if n % 2 else [(str(n), str(-n))]) for n in range(1000)]
    assert len(index.files) > 2


def test_build_rejects_entries_over_executor_size_limit(spark, monkeypatch):
    monkeypatch.setattr(digest_array, "MAX_BYTES", 10)
    with pytest.raises(ValueError, match="limit"):
        DigestArray.build(frame(spark, [("a", "b")], "entry string, value string"))


def test_longest_rule_selection_matches_brute_force(spark):
    rng = random.Random(11)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randrange(1, 5)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randrange(4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    pages, expected = [], []
    for n, (host, path) in enumerate(random_host_and_path() for _ in range(600)):
        pages.append(
            (n, f"https://{host.upper()}{path}{rng.choice(['', '?u=x://a/', '#/x'])}")
        )
        matching_rules = (
            (len(domain + prefix), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        )
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        expected.append((n, host, path, rule, verdict))
    actual = filter_urls(
        frame(spark, pages, PAGES_SCHEMA), frame(spark, rules, RULES_SCHEMA)
    )
    assert collect_sorted_rows(actual.drop("url")) == expected


def test_handles_edge_case_rows(spark):
    rules = [
        ("Bad.test", "/", "block"),
        ("bad.test", "/", "allow"),
        ("any.test", None, "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("ok.tes", "t", "block"),
        ("test", "", None),
    ]
    long_host = "a." * 100_000 + "bad.test"
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "bad.test/x": ("", "", None, "allow"),
        "http://ok.test": ("ok.test", "", None, "allow"),
        "http://any.test?q": ("any.test", "", "any.test", "block"),
        "http://bad.test": ("bad.test", "", None, "block"),
        "http://me:pw@bad.test.:80/": ("me:pw@bad.test.:80", "/", None, "block"),
        f"://{long_host}/\n": (long_host, "/\n", "bad.test/", "block"),
    }
    pages = add_conflicting_columns(
        frame(spark, [(None, url) for url in expected] * 2, PAGES_SCHEMA),
        "host",
        "rule",
    )
    rules_df = add_conflicting_columns(frame(spark, rules * 2, RULES_SCHEMA), "entry")
    actual = (
        filter_urls(pages, rules_df)
        .select("url", "host", "path", "rule", "verdict")
        .collect()
    )
    assert {url: tuple(rest) for url, *rest in actual} == expected
    assert len(actual) == 2 * len(expected)
    assert filter_urls(pages.limit(0), rules_df).isEmpty()
    default_blocked_df = filter_urls(pages, rules_df.limit(0), default="block")
    assert collect_sorted_rows(default_blocked_df.select("rule", "verdict")) == [
        (None, "block")
    ] * len(actual)
