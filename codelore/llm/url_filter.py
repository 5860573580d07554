"""Allow or block URLs using host and path rules, with DataFrame functions only.

A rule matches a URL if its host is the URL's host or one of its parent domains, and its path is a
prefix of the URL's path. Each URL therefore has a few candidate rule keys (host and path
concatenated). Bloom filter cascades built over all keys in the corpus identify which keys are rules
and which rules block, so pages are filtered without a join or a shuffle, regardless of host skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    struct,
    substring_index,
    transform,
    when,
)

from codelore.llm.bloom_cascade import BloomCascade, build_cascade
from codelore.llm.columns import ascii_lower

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class _KeyShapes:
    """The distinct host label counts and path lengths that occur in the rules."""

    labels: list[int]
    lengths: list[int]

    def keys(self) -> Column:
        """Build candidate keys from `host` and `path` for each label count and path length."""
        n_labels = _count_labels(col("host"))
        path_length = length("path")
        label_counts = F.filter(
            lit(self.labels).cast("array<int>"), lambda n: n <= n_labels
        )
        lengths = F.filter(
            lit(self.lengths).cast("array<int>"), lambda n: n <= path_length
        )

        def build_domain_keys(n: Column) -> Column:
            domain = call_function("substring_index", col("host"), lit("."), -n)
            return transform(
                lengths, lambda size: concat(domain, left(col("path"), size))
            )

        return flatten(transform(label_counts, build_domain_keys))


@dataclass(frozen=True)
class UrlFilter:
    """Rules compiled for one corpus. Results are exact only for URLs in that corpus."""

    shapes: _KeyShapes
    rules: BloomCascade
    blocking_rules: BloomCascade

    def judge(self, pages: DataFrame, default: str = ALLOW) -> DataFrame:
        """Return (page_id, host, path, rule, verdict) for each row of `pages`.

        The longest matching rule applies, with ties broken by the longer host. If no rule matches,
        `rule` is null and the verdict is `default`. A URL that is null or lacks "://" has an empty
        host and path, and never matches a rule.
        """
        verdicts = self._judged(
            pages.select("page_id", *_parse_host_and_path()), default
        )
        return verdicts.select("page_id", "host", "path", "rule", "verdict")

    def keep_allowed(self, pages: DataFrame, default: str = ALLOW) -> DataFrame:
        """Return the rows that `judge` allows, preserving all input columns."""
        verdicts = self._judged(
            pages.select(struct("*").alias("row"), *_parse_host_and_path()), default
        )
        return verdicts.where(col("verdict") == ALLOW).select("row.*")

    def _judged(self, parsed: DataFrame, default: str) -> DataFrame:
        def build_sort_key(key: Column) -> Column:
            host = substring_index(key, "/", 1)
            return struct(length(key), length(host), key.alias("key"))

        matches = F.filter(self.shapes.keys(), self.rules.contains)
        rule = col("rule")
        verdict = when(rule.isNull(), default).when(
            self.blocking_rules.contains(rule), BLOCK
        )
        with_rule = parsed.withColumn(
            "rule", array_max(transform(matches, build_sort_key))["key"]
        )
        return with_rule.withColumn("verdict", verdict.otherwise(ALLOW))


def compile_url_filter(rules: DataFrame, pages: DataFrame) -> UrlFilter:
    """Compile a table of rules (verdict, host, path) against every `url` in `pages`.

    A null or empty path matches all paths. Rules are ignored if they have no host, a verdict other
    than "allow" or "block", or a host or path that no URL can have. If a rule is listed with both
    verdicts, "block" takes precedence.
    """
    host, path = col("host"), col("path")
    rules = (
        rules.select("verdict", ascii_lower(host).alias("host"), "path")
        .fillna("", ["path"])
        .where(col("verdict").isin(ALLOW, BLOCK))
        .where(
            (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
        )
    )
    shapes = rules.agg(collect_set(_count_labels(host)), collect_set(length(path)))
    shapes = _KeyShapes(*map(sorted, shapes.first()))
    corpus_keys = pages.select(*_parse_host_and_path()).select(explode(shapes.keys()))
    rule_keys = rules.select(concat(host, path))
    block_keys = rules.where(col("verdict") == BLOCK).select(concat(host, path))
    return UrlFilter(
        shapes,
        build_cascade(rule_keys, corpus_keys),
        build_cascade(block_keys, rule_keys),
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path that follow the first "://" in `url`."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _count_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1
