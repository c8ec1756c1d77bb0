from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.llm.support import with_conflicting_columns
from tests.support import final_plan, frame, rows
from tickerloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Blocklist,
    UrlRule,
    canonical_url,
    classify_urls,
)

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
]
RULES.append(UrlRule(ALLOW, "org", "/fr/"))


def blocklist(spark, *urls, **options) -> Blocklist:
    return Blocklist.build(
        frame(spark, "url string", [(url,) for url in urls]), **options
    )


def test_longest_matching_rule_takes_precedence_with_blocklist_as_fallback(spark):
    cases = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/x": ("example.net", "/EN/x", "net/", BLOCK),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "https://example.net?/en/": ("example.net", "", None, ALLOW),
        "https://example.com/de": ("example.com", "/de", None, ALLOW),
        "ftp://ÉX.internet/a://b.net/": ("Éx.internet", "/a://b.net/", None, ALLOW),
        "http://www.example.org/bad/#top": ("www.example.org", "/bad/", None, BLOCK),
        "example.net/en/": ("", "", None, ALLOW),
    }
    url_blocklist = blocklist(
        spark, "https://example.org/bad", "http://a.example.net/en/x?y"
    )
    classified = rows(
        classify_urls(
            frame(spark, PAGES_SCHEMA, enumerate(cases)), url_blocklist, RULES
        )
    )
    assert [row[1:5] for row in classified] == list(cases.values())
    assert [row[0] for row in classified if row[-1]] == [0, 6]


def test_rules_and_blocklist_match_python_reference(spark):
    hosts = [
        "net",
        "a.example.net",
        "myexample.net",
        "example.com",
        "b.example.com",
        "c.org",
    ]
    parts = list(
        product([*hosts, "org.de"], ["/", "/en/x", "/de/x", "/fr/x", "/frx", "/x/fr/y"])
    )
    urls = [f"https://{host}{path}" for host, path in parts]
    expected = []
    for n, (host, path) in enumerate(parts):
        matching_rules = [
            r
            for r in RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
        fallback = (None, BLOCK if n % 5 < 2 else ALLOW)
        expected.append(
            (n, host, path, *((rule.host + rule.path, rule[0]) if rule else fallback))
        )
    url_blocklist = blocklist(spark, *urls[::5], *urls[1::5])
    classified = rows(
        classify_urls(frame(spark, PAGES_SCHEMA, enumerate(urls)), url_blocklist, RULES)
    )
    assert [row[:5] for row in classified] == expected


def test_equivalent_urls_have_the_same_canonical_form(spark):
    # These are dummy credentials for the test.
    equivalent_urls = [
        "HTTP://user:secret@WWW.Example.com.:80/a/?y=2&utm_source=m&x=1&#f"
    ]
    equivalent_urls += ["https://example.com:443/a?x=1&y=2"]
    other_urls = [
        "http://example.com/A?x=1&y=2",
        "http://example.com:8080/a?x=1&y=2",
        "://",
        None,
    ]
    urls = frame(spark, PAGES_SCHEMA, enumerate(equivalent_urls + other_urls))
    canonical_urls = [
        url for _, url in rows(urls.select("page_id", canonical_url(col("url"))))
    ]
    assert canonical_urls[:2] == ["example.com/a?x=1&y=2"] * 2
    assert canonical_urls[2:] == [
        "example.com/A?x=1&y=2",
        "example.com:8080/a?x=1&y=2",
        None,
        None,
    ]


@pytest.mark.parametrize(("bits", "least", "most"), [(16, 0, 0.005), (2, 0.5, 1)])
def test_join_removes_bloom_filter_false_positives(spark, bits, least, most):
    urls = [f"https://example.com/{n}" for n in range(20_000)]
    url_blocklist = blocklist(spark, *urls[::4], bits_per_url=bits)
    pages = frame(spark, PAGES_SCHEMA, enumerate(urls))
    prefiltered = url_blocklist.screen(
        pages.withColumn("canonical", canonical_url(col("url")))
    )
    assert least <= (prefiltered.filter("possible").count() - 5000) / 15_000 <= most
    blocked = (
        classify_urls(pages, url_blocklist)
        .filter(col("verdict") == BLOCK)
        .select("page_id")
    )
    assert rows(blocked) == [(n,) for n in range(0, 20_000, 4)]
    assert "SortMergeJoin" not in final_plan(blocked)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_url = "http://example.com/" + "a/" * 500_000
    records = [
        (1, None),
        (1, None),
        (None, ""),
        (2, long_url),
        (2, long_url),
        (3, "x://\n/\n"),
    ]
    pages = with_conflicting_columns(frame(spark, PAGES_SCHEMA, records))
    classified = classify_urls(
        pages, blocklist(spark, None, "", long_url, long_url), RULES
    )
    expected = [
        (1, ALLOW),
        (1, ALLOW),
        (2, BLOCK),
        (2, BLOCK),
        (3, ALLOW),
        (None, ALLOW),
    ]
    assert rows(classified.select("page_id", "verdict")) == expected
    assert (
        rows(classify_urls(pages, blocklist(spark)).select("verdict")) == [(ALLOW,)] * 6
    )
    assert rows(classify_urls(pages.limit(0), blocklist(spark, long_url), RULES)) == []
