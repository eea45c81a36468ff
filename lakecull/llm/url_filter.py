"""Classify URLs using a blocklist and per-site allow and block rules.

A blocked Bloom filter built from the blocklist prefilters the pages, and an exact join removes the false positives. If
the blocklist is too large to broadcast, only the candidate pages are shuffled. Rules are looked up by host suffix,
which needs no shuffle of the pages as long as the rules are small enough to broadcast.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.llm.bloom import BlockedBloomFilter
from lakecull.llm.tables import unnest_columns, nest_columns
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.joins import mark_members
from lakecull.operators.keys import freeze_keys
from lakecull.operators.lookup import lookup

ALLOW, BLOCK = "allow", "block"

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w*|gclid|fbclid|msclkid|ref)(=|\z)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if missing."""
    return _ascii_lower(_extract_url_part(url, r"://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if missing."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking parameters, and sorts
    the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.rtrim(url_path(url), F.lit("/"))
    params = F.split(_extract_url_part(url, r"://[^?#]*\??([^#]*)"), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.array_sort(filtered_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame, blocklist: DataFrame, rules: DataFrame, bits_per_key: float = 16
) -> DataFrame:
    """Classify each page's ``url``, adding ``host``, ``path``, the matching ``rule``, ``listed`` and ``verdict``.

    ``blocklist`` has a ``url`` column; a page is listed if its canonical URL matches an entry's. ``rules`` has
    ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any subdomain by path prefix. The longest
    matching rule takes precedence, with ties going to block rules and then to the last in alphabetical order.
    If no rule matches, listed pages are blocked and all others are allowed.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Entries and rules without a host
    are ignored, a rule without a path matches any path, and a verdict other than allow or block raises ``ValueError``.
    Duplicate entries have no effect, and duplicate pages are preserved. Output columns overwrite those of the same
    names. The pages are scanned twice, and all rules for a host must fit in a single row.
    """
    blocked_urls = blocklist.select(canonicalize_url(F.col("url").cast("string")))
    site_rules, blocked_keys = run_concurrently(
        pages.sparkSession,
        lambda: _group_rules_by_site(rules),
        lambda: freeze_keys(blocked_urls),
    )
    if site_rules.measures["unreadable"]:
        raise ValueError(f"the verdict of a rule must be {ALLOW} or {BLOCK}")
    url = F.col("url").cast("string")
    bloom = BlockedBloomFilter.of(blocked_keys, bits_per_key)
    parsed_df = nest_columns(
        pages, host=url_host(url), path=url_path(url), key=canonicalize_url(url)
    )
    candidates_df = mark_members(
        bloom.possible_hits(parsed_df), "key", blocked_keys, "listed"
    )
    classified_df = _with_matching_rule(
        candidates_df.unionByName(
            bloom.sure_misses(parsed_df).withColumn("listed", F.lit(False))
        ),
        site_rules,
    )
    return unnest_columns(
        classified_df,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("ruling.rule"),
        listed=F.col("listed"),
        verdict=F.when(F.coalesce("ruling.blocks", "listed"), BLOCK).otherwise(ALLOW),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _group_rules_by_site(rules: DataFrame) -> Materialized:
    """Collect ``rules`` into one row per ``site``. The ``depths`` measure holds the distinct domain label counts."""
    site = _ascii_lower(F.col("host").cast("string"))
    path = F.coalesce(F.col("path").cast("string"), F.lit(""))
    is_block = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict") == BLOCK)
    rule = F.concat(site, path)
    # Rules are ranked by struct comparison, so the fields must be in order of precedence.
    rule_struct = F.struct(
        F.length(rule).alias("size"),
        is_block.alias("blocks"),
        rule.alias("rule"),
        path.alias("start"),
    )
    site_rules = (
        rules.where(site != "")
        .groupBy(site.alias("site"))
        .agg(F.collect_set(rule_struct).alias("rules"))
    )
    has_invalid_verdict = F.bool_or(F.exists("rules", lambda x: x["blocks"].isNull()))
    return freeze(
        site_rules,
        depths=F.collect_set(F.size(F.split("site", r"\."))),
        unreadable=has_invalid_verdict,
    )


def _with_matching_rule(pages: DataFrame, site_rules: Materialized) -> DataFrame:
    """Add the highest-precedence matching rule to each page, using one lookup per domain depth."""
    pages = pages.withColumn("ruling", F.lit(None))
    for depth in site_rules.measures["depths"] or [1]:
        joined_df = lookup(
            pages.withColumn("site", F.substring_index("host", ".", -depth)),
            site_rules,
            "site",
        )
        best_match = F.array_max(
            F.filter("rules", lambda rule: F.col("path").startswith(rule["start"]))
        )
        pages = joined_df.withColumn("ruling", F.greatest("ruling", best_match)).drop(
            "site", "rules"
        )
    return pages
