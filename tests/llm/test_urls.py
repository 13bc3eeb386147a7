"""Tests that the Bloom cascade is exact on its key set and that URL rules take precedence over the blocklist."""

import pytest
from pyspark.sql.functions import array, col, lit, size

from cellmill.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    MIN_CASCADE_BYTES,
    BloomCascade,
)
from cellmill.llm.queries import URL_RULES
from cellmill.llm.urls import UrlRule, find_domains_with_terms, classify_urls
from cellmill.operators.joins import create_small_table
from tests.llm.corpus import sort_rows, values

# Synthetic test cases: (url, host, path, rule, verdict).
URL_CASES = [
    (None, "", "", None, "allow"),
    ("bad.example.com/no-scheme", "", "", None, "allow"),
    ("http://", "", "", None, "allow"),
    (
        "HTTP://WWW.Example.NET/en/A?x=/y#z",
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net?to=http://a.org/fr/", "example.net", "", None, "allow"),
    ("http://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"),
    ("http://É.example.com/a\nb", "É.example.com", "/a\nb", None, "allow"),
    ("http://m.bad.example.com#top", "m.bad.example.com", "", None, "block"),
    (
        "http://me@BAD.example.com.:8080/",
        "me@bad.example.com.:8080",
        "/",
        None,
        "block",
    ),
    ("http://notbad.example.com/", "notbad.example.com", "/", None, "allow"),
    ("http://bad.example.org/fr/1", "bad.example.org", "/fr/1", "org/fr/", "allow"),
    (
        f"http://{'a.' * 5000}bad.example.org",
        f"{'a.' * 5000}bad.example.org",
        "",
        None,
        "block",
    ),
]
BLOCKLIST = [
    ("Bad.example.com",),
    ("bad.example.org",),
    ("bad.example.org",),
    ("elsewhere.test",),
    (None,),
    ("",),
]


def create_pages_df(spark, urls):
    return create_small_table(spark, [(url,) for url in urls], "url string")


@pytest.mark.parametrize("one_in", [1, 2, 50])
def test_bloom_cascade_is_exact_and_compact(spark, one_in):
    keys_df = spark.range(60_000).selectExpr(
        "string(id) AS key", f"id % {one_in} = 0 AS listed"
    )
    cascade = BloomCascade.build(keys_df)
    assert (
        keys_df.where(
            (size(cascade.members(array("key"))) == 1) != col("listed")
        ).count()
        == 0
    )
    assert sum(words.nbytes for _, words in cascade.levels) < 3 * 60_000 / one_in
    assert (len(cascade.levels) > 1) == (one_in > 1)


@pytest.mark.parametrize("max_cascade_bytes", [MAX_CASCADE_BYTES, MIN_CASCADE_BYTES])
def test_classifies_edge_case_urls_without_join(spark, max_cascade_bytes, capsys):
    pages_df = create_pages_df(spark, [case[0] for case in URL_CASES] * 2).withColumns(
        {"host": lit(1), "domain": lit("own")}
    )
    classified_df = classify_urls(
        pages_df,
        create_small_table(spark, BLOCKLIST, "domain string"),
        URL_RULES,
        max_cascade_bytes,
    )
    columns = ["url", "host", "path", "rule", "verdict", "domain"]
    assert values(classified_df, *columns) == sort_rows(
        (*case, "own") for case in URL_CASES * 2
    )
    classified_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_large_blocklist_is_split_across_cascades(spark):
    pages_df = spark.range(3000).selectExpr(
        "id", "concat('http://www.site', id, '.test/') AS url"
    )
    blocklist_df = pages_df.where("id % 3 = 0").selectExpr(
        "concat('site', id, '.test') AS domain"
    )
    blocklist_df = blocklist_df.union(blocklist_df.selectExpr("concat('www.', domain)"))
    classified_df = classify_urls(
        pages_df, blocklist_df, max_cascade_bytes=2 * MIN_CASCADE_BYTES
    )
    expected = sort_rows((n, None if n % 3 else f"site{n}.test") for n in range(3000))
    assert values(classified_df, "id", "listed_domain") == expected


def test_blocklist_matches_domains_with_many_labels(spark):
    pages_df = create_pages_df(
        spark, [f"http://www.bets.{'a.' * 300}test/", f"http://{'a.' * 300}test/"]
    )
    assert values(
        classify_urls(pages_df, find_domains_with_terms(pages_df, ["bets"])), "verdict"
    ) == [("allow",), ("block",)]


def test_block_takes_precedence_for_equal_length_rules(spark):
    rules = [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/x/")]
    classified_df = classify_urls(
        create_pages_df(spark, ["http://a.org/x/1"]),
        create_small_table(spark, [], "domain string"),
        rules,
    )
    assert values(classified_df, "rule", "verdict") == [("org/x/", "block")]


def test_terms_match_whole_words_in_domain_labels(spark):
    pages_df = create_pages_df(
        spark,
        [
            "http://m.free-bets24.example.com/",
            "http://alphabets.example.com/bets",
            None,
        ],
    )
    assert values(find_domains_with_terms(pages_df, ["bets"])) == [
        ("free-bets24.example.com",)
    ]


def test_empty_table(spark):
    assert (
        classify_urls(
            create_pages_df(spark, []),
            create_small_table(spark, BLOCKLIST, "domain string"),
        ).count()
        == 0
    )
