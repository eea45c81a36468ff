"""Tests for URL classification against a brute-force check of every rule on every URL."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from lakecull.llm import queries
from lakecull.llm.bloom import BlockedBloomFilter
from lakecull.llm.url_filter import canonicalize_url, classify_urls
from lakecull.operators.frozen import freeze
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    ascii_lower,
    table,
)

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
    ("a.example.com", "/d", "allow"),
    ("example.org", "", "block"),
]
# Synthetic URLs.
HOSTS = [
    "net",
    "Example.NET",
    "a.b.example.net",
    "badexample.net",
    "example.net:80",
    "planet",
    "a.example.com",
    "",
]
HOSTS += [
    "example.com",
    "É.org",
    "example.org",
    ".net",
    "example.net.",
    "me@example.net",
]
URL_SUFFIXES = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/1",
    "/de/x?y#z",
    "/fr/é\n",
    "?next=/en/",
    "#/en/",
    "/en/" + "x/" * 50_000,
]
URLS = [None, "", "example.net/en/", "://net/", "x?u=http://a.net/b://c"]
URLS += [f"https://{host}{suffix}" for host, suffix in product(HOSTS, URL_SUFFIXES)]


def judged(url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return url, host, path, rule, False, verdict


def test_longest_matching_rule_takes_precedence(either_spark):
    pages = with_conflicting_columns(
        table(
            either_spark,
            [(url, "old") for url in URLS + URLS[:20]],
            "url string, verdict string",
        )
    )
    rules = table(
        either_spark,
        [*RULES, RULES[0], (None, "/", "block"), ("NET", "/", "allow")],
        RULE_SCHEMA,
    )
    verdicts = classify_urls(
        pages, table(either_spark, [(None,), ("no address",)], "url string"), rules
    ).collect()
    actual = [
        (row.url, row.host, row.path, row.rule, row.listed, row.verdict)
        for row in verdicts
    ]
    assert_same_rows(actual, map(judged, URLS + URLS[:20]))
    assert_conflicting_columns_preserved(verdicts)


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTP://me@WWW.Example.com.:80/a/?utm_source=x&b=2&a=1#top": "example.com/a?a=1&b=2",
        "https://example.com:443/a?ref=feed": "example.com/a",
        "https://example.com:8080/A#x?y": "example.com:8080/A",
        "https://m.example.com?reference=1": "m.example.com?reference=1",
        "example.com/a": None,
    }
    urls = table(spark, zip(expected), "url string")
    assert (
        dict(urls.select("url", canonicalize_url(F.col("url"))).collect()) == expected
    )


def test_exact_join_removes_false_positives_from_undersized_bloom_filter(either_spark):
    pages = either_spark.range(20_000).selectExpr(
        "id", "concat('https://www.shop.example/', id, '/#top') AS url"
    )
    blocklist = either_spark.range(0, 20_000, 4).selectExpr(
        "concat('http://shop.example/', id) AS url"
    )
    rules = table(either_spark, [("shop.example", "/4/", "allow")], RULE_SCHEMA)
    verdicts = classify_urls(pages, blocklist, rules, bits_per_key=2)
    assert verdicts.where(
        "listed <> (id % 4 = 0) OR (verdict = 'block') <> (listed AND id <> 4)"
    ).isEmpty()


def test_shuffles_only_candidates_when_blocklist_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    pages = session.range(20_000).selectExpr(
        "concat('https://example.net/en/', id) AS url", "id AS html"
    )
    verdicts = classify_urls(
        pages, pages.where("html % 20 = 0"), table(session, RULES, RULE_SCHEMA)
    )
    assert sum(row.listed for row in verdicts.collect()) == 1000

    def count_shuffled_pages(node):
        if node.nodeName() == "Exchange" and "row#" in node.output().toString():
            return node.metrics().apply("shuffleRecordsWritten").value()
        return sum(
            count_shuffled_pages(node.children().apply(i))
            for i in range(node.children().size())
        )

    assert (
        1000
        <= count_shuffled_pages(verdicts._jdf.queryExecution().executedPlan())
        < 1100
    )


def test_query_matches_sql_with_non_canonical_blocklist(either_spark, tmp_path):
    url_variants = [
        "HTTP://WWW.PLANET:80/en?utm_id=1",
        "ftp://me@example.com./de/x/?y",
        "https://nowhere.example/",
        None,
    ]
    tables = {
        "pages": table(either_spark, enumerate(URLS), "page_id bigint, url string"),
        "blocked": table(either_spark, zip([*url_variants, *URLS[::9]]), "url string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    verdicts = queries.classify_page_urls(*tables.values())
    assert (
        verdicts.where("host = 'planet' AND path = '/en/'").first().verdict == "block"
    )
    assert_matches_sql(verdicts, queries.CLASSIFY_PAGE_URLS_SQL, str(tmp_path))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(120_000).selectExpr("id", "string(id) AS key")
    candidates = BlockedBloomFilter.of(freeze(keys.where("id < 20000"))).possible_hits(
        keys
    )
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < 200


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    empty_df = table(spark, [], "url string")
    single_url_df = table(spark, [("http://a.net/",)], "url string")
    assert classify_urls(
        empty_df, single_url_df, table(spark, RULES, RULE_SCHEMA)
    ).isEmpty()
    assert (
        classify_urls(single_url_df, empty_df, table(spark, [], RULE_SCHEMA))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(
            single_url_df, empty_df, table(spark, [("net", "/", None)], RULE_SCHEMA)
        )
