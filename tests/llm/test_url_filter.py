"""Tests for URL rules and Bloom cascades against naive lookups. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from codelore.llm.bloom_cascade import build_cascade
from codelore.llm.url_filter import compile_url_filter
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpus import assert_same_tuples, get_executed_plan, table

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    None,
    "",
    "no.scheme.org/a",
    "://",
    "://org/",
    "x://ORG",
    "x://a.org?/a",
    "x://a.org#/a",
    "x://.org/",
    "x://A..Org//a",
    "x://a.org:80/a",
    "x://borg/",
    "x://É.org/\n?y://b.net/",
    "x://a.org/A",
    "x://" + "a." * 3000 + "org/" + "a" * 100_000,
]


def judged(url: str | None, rules: dict) -> tuple:
    host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", url or "").groups("")
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for (domain, prefix), verdict in rules.items()
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_verdicts_match_naive_lookup(spark):
    rng = random.Random(0)

    def make_host_and_path(max_depth: int) -> tuple[str, str]:
        labels = [
            *rng.choices("abc", k=rng.randint(0, max_depth)),
            rng.choice(["org", "net"]),
        ]
        return (
            ".".join(labels),
            ("/" + "".join(rng.choices("ab/", k=4)))[: rng.randint(0, 5)],
        )

    rules = {make_host_and_path(2): rng.choice(["allow", "block"]) for _ in range(70)}
    rules["a.org", "/a"] = "block"
    rule_rows = [
        (verdict, host.upper(), path or None) for (host, path), verdict in rules.items()
    ]
    rule_rows += [("allow", "a.org", "/a"), (None, "net", ""), ("block", None, "/")]
    rule_rows += [("block", "o", "rg")]
    urls = EDGE_CASE_URLS + [
        "http://" + "".join(make_host_and_path(4)) for _ in range(1500)
    ]
    page_rows = [*enumerate(urls), (4, urls[4]), (None, "x://a.org/a")]
    pages = table(spark, PAGE_SCHEMA, page_rows)

    url_filter = compile_url_filter(make_df(spark, RULE_SCHEMA, rule_rows), pages)
    expected = [(page_id, *judged(url, rules)) for page_id, url in page_rows]
    assert_same_tuples(url_filter.judge(pages), expected)
    allowed = url_filter.keep_allowed(pages)
    assert allowed.dtypes == pages.dtypes
    assert allowed.count() == sum(row[-1] == "allow" for row in expected)
    assert not re.search(
        "Join|Exchange|Python|Arrow", get_executed_plan(url_filter.judge(pages))
    )


def test_multilevel_cascade_is_exact_and_compact(spark, configure):
    universe = spark.range(200_000)
    members = universe.where("id % 40 = 0")
    cascade = build_cascade(members, universe)
    assert (
        len(cascade.levels) > 3
        and sum(len(level.bits) for level in cascade.levels) < 15_000
    )
    assert collect_sorted_tuples(
        universe.where(cascade.contains(col("id")))
    ) == collect_sorted_tuples(members)
    configure({"broadcastBytes": 100})
    with pytest.raises(ValueError, match="broadcastBytes"):
        build_cascade(members, universe)


def test_handles_empty_rules_and_empty_pages(spark):
    pages = table(spark, PAGE_SCHEMA, [(1, "x://a/")])
    rules = make_df(spark, RULE_SCHEMA, [("allow", "a", "")])
    default_verdicts = compile_url_filter(rules.limit(0), pages).judge(
        pages, default="block"
    )
    assert collect_sorted_tuples(default_verdicts) == [(1, "a", "/", None, "block")]
    assert not compile_url_filter(rules, pages.limit(0)).judge(pages.limit(0)).collect()
