"""Tests for URL classification. All URLs and pages are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contractflow.llm import queries
from contractflow.llm.urls import (
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
    contains_spam_terms,
)
from contractflow.runtime import create_local_df
from tests.llm.corpora import to_row_counter

URL_RULE_CASES = [
    (
        "https://WWW.Example.ORG/es/a?x=/en#y",
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://org/", "org", "/", "org/", "allow"),
    ("http://example.org?next=/es/", "example.org", "", None, "allow"),
    ("ftp://a.com/de/\nx#/fr/", "a.com", "/de/\nx", "com/de/", "block"),
    ("://a.com/fr/?u=http://b.net/", "a.com", "/fr/", "com/fr/", "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("http://ÄB.net#x", "Äb.net", "", None, "allow"),
    ("file:///de/", "", "/de/", None, "block"),
    ("example.org/en/2", "", "", None, "block"),
    (None, "", "", None, "block"),
    (None, "", "", None, "block"),
    (f"http://a.net/{'x' * 100_000}", "a.net", f"/{'x' * 100_000}", None, "allow"),
]


def get_host_outcomes(spark, counts_by_host):
    """Build one row per page from a mapping of each host to its bad, good and unlabelled page counts."""
    labels = True, False, None
    rows = [
        (host, is_bad)
        for host, counts in counts_by_host.items()
        for is_bad, n in zip(labels, counts)
        for _ in range(n)
    ]
    return create_local_df(spark, rows, "host string, bad boolean")


def test_parses_urls_and_applies_rules(spark):
    pages = create_local_df(
        spark,
        [(None, url, "clash") for url, *_ in URL_RULE_CASES],
        "page_id long, url string, host string",
    )
    classified_df = classify_urls(pages, F.lit(None), queries.URL_RULES)
    assert to_row_counter(classified_df, "host", "path", "rule", "verdict") == Counter(
        row[1:] for row in URL_RULE_CASES
    )


def test_hosts_with_few_labels_inherit_domain_reputation(spark, without_broadcasts):
    hosts = {f"h{n}.grim.com": (36 + n % 3, 3, 0) for n in range(60)}
    hosts |= {f"h{n}.fine.com": (n % 9, 40, 0) for n in range(90)}
    edge_case_hosts = {
        "new.grim.com": (0, 0, 1),
        "once.fine.com": (1, 0, 0),
        "rogue.fine.com": (97, 3, 0),
    }
    pages = get_host_outcomes(
        spark, hosts | edge_case_hosts | {"unseen.net": (0, 0, 2)}
    )
    pages = pages.selectExpr(
        "1L AS page_id", "explode(array('/', '/fr/')) AS path", "host", "bad"
    )
    classified_df = classify_urls(
        pages.withColumn("url", F.expr("'http://' || host || path")),
        F.col("bad"),
        queries.URL_RULES,
    )
    blocked = {
        (host, path)
        for host, path, verdict in to_row_counter(
            classified_df, "host", "path", "verdict"
        )
        if verdict == "block"
    }
    assert blocked == {
        (host, "/")
        for host in hosts | edge_case_hosts
        if "grim" in host or "rogue" in host
    }


def test_prior_weight_is_estimated_from_variance_across_hosts(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(20, rng.beta(6, 14, 1500))
    hosts = {
        f"h{n}.site.com": (int(count), 20 - int(count))
        for n, count in enumerate(bad_counts)
    }
    rows = compute_host_reputation(get_host_outcomes(spark, hosts)).collect()
    assert all(
        row.bad_share == pytest.approx((row.bad + 6) / 40, abs=0.03) for row in rows
    )
    assert all(0 < row.bad_share_bound < row.bad_share for row in rows)


def test_extracts_registered_domains_and_suffixes(spark):
    expected = [
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("me@www.site.com.:8080", "site.com", "com"),
        ("10.0.0.1:80", "10.0.0.1", ""),
        ("[::1]", "[::1]", ""),
        ("intranet", "intranet", "intranet"),
    ]
    reputation = compute_host_reputation(
        get_host_outcomes(spark, {host: (1, 1) for host, _, _ in expected})
    )
    assert to_row_counter(reputation, "host", "domain", "suffix") == Counter(expected)


def test_beta_lower_bound_approximates_empirical_quantile(spark):
    shapes = [
        (a, b)
        for a in (0.01, 1.0, 2.5, 10.0, 400.0)
        for b in (0.01, 1.0, 2.5, 10.0, 400.0)
    ]
    bounds_df = create_local_df(spark, shapes, "a double, b double").select(
        "*", beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    for a, b, bound in bounds_df.collect():
        empirical_quantile = np.quantile(
            np.random.default_rng(0).beta(a, b, 200_000), 0.05
        )
        assert bound <= empirical_quantile + 0.01
        assert min(a, b) < 1 or bound == pytest.approx(empirical_quantile, abs=0.011)


def test_spam_terms_match_whole_words_only(spark):
    pages = create_local_df(
        spark,
        [("<b>CASINO</b>",), ("alphabets and a specialist",), (None,)],
        "html string",
    )
    assert [
        is_spam
        for (is_spam,) in pages.select(contains_spam_terms(F.col("html"))).collect()
    ] == [True, False, None]


def test_empty_table_and_no_rules(spark):
    assert not classify_urls(
        create_local_df(spark, [], "page_id long, url string"), F.lit(True), {}
    ).collect()


def test_query_blocks_spam_hosts_without_matching_rule(spark, medium_dir):
    classified_df = queries.url_verdicts(spark, medium_dir)
    assert to_row_counter(classified_df, "page_id") == to_row_counter(
        spark.read.parquet(f"{medium_dir}/pages.parquet"), "page_id"
    )
    reputation_verdicts = to_row_counter(
        classified_df.filter("rule IS NULL"), "verdict"
    )
    assert 0 < reputation_verdicts[("block",)] < reputation_verdicts[("allow",)] / 5
