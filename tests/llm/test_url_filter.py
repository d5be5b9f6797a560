"""Test URL rules on hand-written cases and score propagation against a linear solve. All hosts are synthetic."""

import numpy as np
import pytest

from dimhist.llm import queries
from dimhist.llm.url_filter import (
    PropagationConfig,
    UrlRule,
    propagate_host_scores,
    classify_urls,
)
from tests.support import assert_rows_equal, table

PAGE_SCHEMA = "url string, html string"
SEED_SCHEMA = "host string, trust double, distrust double"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.COM/en/x?q=/#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("ftp://net/es/://x.com/", "net", "/es/://x.com/", "net/es/", "block"),
        ("http://b.example.com?/en/", "b.example.com", "", None, "allow"),
        ("http://É.net:80/fr/\n", "É.net:80", "/fr/\n", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages = table(
        spark,
        f"{PAGE_SCHEMA}, verdict int, fit int",
        [(case[0], None, 1, 2) for case in cases],
    )
    classified_df = classify_urls(pages, queries.URL_RULES)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict", "fit"),
        [(*case, 2) for case in cases],
    )


def test_trust_propagates_forward_and_distrust_backward(spark):
    links = {
        "portal.test": ["news.test"],
        "news.test": ["worse.test"],
        "farm.test": ["BAD.test", "farm.test"],
        "feeder.test": ["farm.test"],
        "bad.test": ["victim.test"],
        "victim.test": [],
    }
    padding = "<a name=x>" * 100_000
    html = {
        host: padding + "".join(f"<A class=x HREF='//{target}/'>" for target in targets)
        for host, targets in links.items()
    }
    pages = table(
        spark, PAGE_SCHEMA, [(f"https://{host}/", text) for host, text in html.items()]
    )
    rules = [UrlRule("allow", "portal.test"), UrlRule("block", "bad.test")]
    classified_df = classify_urls(
        pages,
        rules,
        table(spark, SEED_SCHEMA, [("Worse.test", None, 1.0), (None, 1.0, 1.0)]),
    )
    assert {row.host for row in classified_df.where("verdict = 'block'").collect()} == {
        "bad.test",
        "farm.test",
        "feeder.test",
    }


def test_scores_match_personalised_pagerank_on_graph_with_hub(spark, as_if_large):
    adjacency = np.random.default_rng(0).random((30, 30)) < 0.08
    adjacency[0, :] = adjacency[:, 1] = True
    links = table(
        spark,
        "host string, target string",
        [(str(a), str(b)) for a, b in zip(*np.nonzero(adjacency))] * 2,
    )
    seeds = table(spark, SEED_SCHEMA, [("0", 1.0, 0.0), ("1", 0.0, 1.0)])
    scores = {
        int(row.host): row[1:]
        for row in propagate_host_scores(
            links, seeds, PropagationConfig(0.4, tolerance=1e-3)
        ).collect()
    }

    np.fill_diagonal(adjacency, False)
    for seed, graph in enumerate([adjacency, adjacency.T]):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.4 * transition_matrix.T, np.eye(30)[seed]
        )
        assert [scores[host][seed] for host in range(30)] == pytest.approx(
            expected, abs=1e-3
        )


def test_handles_empty_pages_and_rules(spark):
    assert classify_urls(table(spark, PAGE_SCHEMA, []), []).count() == 0


def test_job_classifies_every_page(spark, medium_dir):
    rows = queries.url_verdicts(spark, medium_dir).collect()
    assert (
        len({row.page_id for row in rows})
        == len(rows)
        == queries.read(spark, medium_dir, "pages").count()
    )
    verdict_by_rule = {str(rule): rule.verdict for rule in queries.URL_RULES}
    for row in rows:
        link_verdict = (
            "block"
            if row.distrust - row.trust > PropagationConfig().threshold
            else "allow"
        )
        assert row.verdict == verdict_by_rule.get(row.rule, link_verdict)
