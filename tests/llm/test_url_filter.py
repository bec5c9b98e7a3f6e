"""Tests that the digest index matches a brute-force scan of the rules. All URLs are synthetic."""

import random

import pytest

from millrace.llm.plans import url_verdicts
from millrace.llm.plans_sql import URL_VERDICTS
from millrace.llm.url_filter import ALLOW, BLOCK, index_rules, classify_urls
from tests.llm.support import query_rows, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, get_physical_plan

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string"


def match_rule_brute_force(rules: dict, host: str, path: str) -> tuple:
    matches = [
        (h, p) for h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    longest = max(
        matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
    )
    return ("".join(longest), rules[longest]) if longest else (None, ALLOW)


def test_verdicts_match_reference_sql(spark, corpus_dir):
    assert_rows_equal(
        url_verdicts(spark, corpus_dir), query_rows(corpus_dir, URL_VERDICTS)
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"digest_bits": 3, "keys_per_shard": 40},
        {"keys_per_shard": 9, "max_shipped_bytes": 0},
    ],
    ids=["one shard", "colliding digests", "too large to ship"],
)
def test_longest_matching_rule_takes_precedence(spark, options):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        labels, segments = (
            rng.choices(["a", "ba", "é"], k=rng.randint(n, 3)) for n in (1, 0)
        )
        return ".".join(labels), "".join(f"/{segment}" for segment in segments)

    rules = {generate_host_and_path(): rng.choice([ALLOW, BLOCK]) for _ in range(120)}
    urls = [generate_host_and_path() for _ in range(500)]
    rules_df = create_df(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES
    )
    pages_df = create_df(
        spark, [(1, f"http://{host}{path}?q") for host, path in urls], PAGES
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df), index_rules(rules_df, **options)
    )
    assert_rows_equal(
        classified_df, [(1, *url, *match_rule_brute_force(rules, *url)) for url in urls]
    )
    assert "Exchange" not in get_physical_plan(classified_df)


def test_handles_invalid_duplicate_and_conflicting_rules(spark):
    rules = [("A.test", None, ALLOW), ("b.test", "/", ALLOW), ("b.test", "/", BLOCK)]
    rules += [
        (None, "/", ALLOW),
        ("", "", ALLOW),
        ("c.test", "/", None),
        ("c.test", "/", "maybe"),
    ]
    pages_df = create_df(
        spark, [(None, f"http://{host}.test/") for host in "abc"], PAGES
    )
    classified_df = classify_urls(
        pages_df, index_rules(create_df(spark, rules * 2, RULES)), default="review"
    )
    expected = [("a.test", ALLOW), ("b.test/", BLOCK), (None, "review")]
    assert_rows_equal(classified_df.select("rule", "verdict"), expected)


def test_empty_rule_set_returns_default_verdict(spark):
    pages_df = create_df(spark, [(1, "http://a.test/"), (2, None)], PAGES)
    classified_df = classify_urls(pages_df, index_rules(create_df(spark, [], RULES)))
    assert_rows_equal(
        classified_df, [(1, "a.test", "/", None, ALLOW), (2, "", "", None, ALLOW)]
    )
