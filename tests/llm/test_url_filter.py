"""Tests for URL filtering. All hosts and labels are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm.queries import URL_RULES
from starledger.llm.url_filter import (
    Rule,
    beta_lower_bound,
    classify_urls,
    outcomes_from_labels,
)
from tests.llm.corpora import documents, table, with_conflicting_columns

OUTCOME_SCHEMA = "url string, bad boolean"


def run_url_filter(spark, urls, outcomes=(), rules=()):
    pages = with_conflicting_columns(
        table(spark, list(enumerate(urls)), "page_id long, url string")
    )
    return (
        classify_urls(pages, table(spark, outcomes, OUTCOME_SCHEMA), rules)
        .orderBy("page_id")
        .collect()
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://u@Ä.org/fr/a://b": ("u@Ä.org", "/fr/a://b", "org/fr/", "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "://tie/": ("tie", "/", "tie/", "block"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(
        spark, cases, rules=[*URL_RULES, Rule("block", "tie"), Rule("allow", "tie")]
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        cases.values()
    )


def make_labelled_urls(host_counts: dict[str, tuple[int, int]]) -> list[tuple]:
    return [
        (f"http://{host}/", page_index < bad_pages)
        for host, (bad_pages, total_pages) in host_counts.items()
        for page_index in range(total_pages)
    ]


def test_reputation_shrinks_towards_domain_and_suffix_priors(foreign_spark):
    host_counts = {f"www.site{i}.com": (1, 20) for i in range(30)}
    host_counts |= {f"h{i}.farm.com": (19, 20) for i in range(8)}
    host_counts |= {f"www.shop{i}.biz": (19, 20) for i in range(12)}
    host_counts |= {f"www.firm{i}.co.uk": (1, 20) for i in range(8)}
    host_counts |= {
        "unlucky.site1.com": (1, 1),
        "a.scam.co.uk": (30, 30),
        "b.scam.co.uk": (30, 30),
    }
    expected_verdicts = {
        "www.site1.com": "allow",
        "unlucky.site1.com": "allow",
        "h1.farm.com": "block",
        "new.scam.co.uk": "block",
        "new.co.uk": "allow",
        "new.shop1.biz": "block",
        "10.0.0.1": "allow",
    }
    urls = [f"https://{host}/" for host in [*expected_verdicts, "new.biz", "new.com"]]
    outcomes = [*make_labelled_urls(host_counts), (None, None), (urls[0], None)]
    *rows, new_biz, new_com = run_url_filter(foreign_spark, urls, outcomes)
    assert {row.host: row.verdict for row in rows} == expected_verdicts
    assert (rows[0].bad_pages, rows[0].labelled_pages) == (1, 20)
    assert new_com.bad_share < 0.5 < new_biz.bad_share
    assert all(0 <= row.bad_share_low < row.bad_share < 1 for row in rows)


def test_strong_host_evidence_overrides_bad_domain_reputation(spark):
    host_counts = {f"h{i}.farm.com": (19, 20) for i in range(8)} | {
        "ok.farm.com": (0, 400)
    }
    rows = run_url_filter(
        spark,
        ["http://ok.farm.com/", "http://h1.farm.com/"],
        make_labelled_urls(host_counts),
    )
    assert [row.verdict for row in rows] == ["allow", "block"]


def test_beta_lower_bound_approximates_sampled_quantile(spark):
    shapes = [(a, b) for a in (0.5, 1.0, 30.0, 5e9) for b in (0.5, 1.0, 2.5, 30.0, 5e9)]
    bound = beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    for a, b, actual in (
        table(spark, shapes, "a double, b double").select("*", bound).collect()
    ):
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert actual == pytest.approx(np.quantile(samples, 0.05), abs=0.002)


def test_pages_inherit_labels_from_documents_with_matching_text(spark):
    docs = documents(
        spark, [(1, "a &\nb"), (2, "fine"), (3, "fine"), (4, "unsure"), (5, None)]
    )
    label_rows = [
        (1, 1, 0),
        (1, None, 1),
        (2, 1, None),
        (4, None, None),
        (5, 0, 0),
        (None, 0, 0),
    ]
    labels = table(spark, label_rows, "doc_id long, quality int, toxic int")
    html_by_url = {
        "u1": "<p>a &amp;</p>b",
        "u2": "fine",
        "u3": "unsure",
        "u4": None,
        "u5": "?",
    }
    pages = table(spark, list(html_by_url.items()), "url string, html string")
    actual = outcomes_from_labels(pages, docs, labels).orderBy("url").collect()
    assert list(map(tuple, actual)) == [("u1", True), ("u2", False), ("u3", None)]
