"""Test URL rules, link extraction and the propagation of trust and distrust scores."""

import random

import numpy as np
import pytest

from lakemart.llm.corpus import PAGES
from lakemart.llm.queries import URL_RULES
from lakemart.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    build_host_edges,
    propagate_trust,
)
from tests.llm.texts import preserves_conflicting_columns, with_conflicting_columns
from tests.support import assert_same_rows, create_df

# All sites in these tests are fictional.
URL_CASES = {
    "https://Shop.EXAMPLE.com/en/a?b#c": (
        "shop.example.com",
        "/en/a",
        "example.com/en/",
        BLOCK,
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://a.net/fr/x?to=http://b.com/": ("a.net", "/fr/x", "net/fr/", BLOCK),
    "http://Ä.org?q=/es/": ("Ä.org", "", None, ALLOW),
    "://b.org/" + "x" * 100_000: ("b.org", "/" + "x" * 100_000, None, ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_page(host: str, *linked_hosts: str) -> tuple:
    return (
        1,
        f"http://{host}/",
        "".join(f'<a href="https://{target}/x">link</a>' for target in linked_hosts),
    )


def test_applies_longest_matching_rule_and_preserves_duplicate_rows_and_extra_columns(
    spark,
):
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES.ddl, [(None, url, None) for url in URL_CASES] * 2),
        "host",
        "fit",
    )
    result_df = filter_urls(pages_df, URL_RULES, hops=1)
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"), [*URL_CASES.values()] * 2
    )
    assert preserves_conflicting_columns(result_df)


def test_builds_edges_from_cross_host_links_and_parent_domains(spark):
    html = """<A class=x HREF = '//B.org?q'> <a href=http://c.org> <a href="/own"> <a data-href="//d.org">
        <a href="https://www.a.org/self"> <img src="//e.org"> <a href="mailto:x@f.org"> <a href="//b.org">"""
    pages_df = create_df(
        spark,
        PAGES.ddl,
        [(1, "http://www.a.org/", html), (2, "http://10.0.0.1/", ""), (3, None, html)],
    )
    expected = [
        ("www.a.org", "b.org"),
        ("www.a.org", "c.org"),
        ("www.a.org", "a.org"),
        ("a.org", "www.a.org"),
    ]
    assert_same_rows(build_host_edges(pages_df), expected)


def test_parent_edges_stop_at_registered_domain(spark):
    chains = [
        ["a.m.x.example.net", "m.x.example.net", "x.example.net", "example.net"],
        ["www.b.co.uk", "b.co.uk"],
    ]
    parent_edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges_df = build_host_edges(
        create_df(spark, PAGES.ddl, [make_page(chain[0]) for chain in chains])
    )
    assert_same_rows(edges_df, parent_edges + [edge[::-1] for edge in parent_edges])
    deep_subdomain_edges_df = build_host_edges(
        create_df(spark, PAGES.ddl, [make_page("a." * 50_000 + "example.net")])
    )
    assert_same_rows(
        deep_subdomain_edges_df.filter("source = 'example.net'"),
        [("example.net", "a.example.net")],
    )


def test_distrust_propagates_through_domains_without_pages(spark):
    pages_df = create_df(
        spark,
        PAGES.ddl,
        [
            make_page("m.bad.example.net"),
            make_page("m.other.example.net"),
            make_page("m.x.example.org"),
        ],
    )
    result_df = filter_urls(pages_df, [Rule(BLOCK, "bad.example.net")], hops=4).filter(
        "rule IS NULL"
    )
    expected = [("m.other.example.net", True), ("m.x.example.org", False)]
    assert_same_rows(result_df.selectExpr("host", "distrust > 0"), expected)


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_hosts(spark):
    blocked_hosts = ["bad1.org", "bad2.org", "bad3.org"]
    trusted_hosts = ["good1.org", "good2.org"]
    pages = [
        make_page("farm.org", *blocked_hosts),
        make_page("news.org", *blocked_hosts),
        make_page("victim.org"),
        make_page("bad1.org", "victim.org"),
    ]
    pages += [make_page(host, "news.org") for host in trusted_hosts]
    rules = [Rule(BLOCK, "bad1.org"), *(Rule(ALLOW, host) for host in trusted_hosts)]
    seeds_df = create_df(
        spark,
        "host string, trust double, distrust double",
        [(host, None, 1.0) for host in blocked_hosts[1:]],
    )
    result_df = filter_urls(create_df(spark, PAGES.ddl, pages), rules, seeds_df).filter(
        "rule IS NULL"
    )
    expected = [
        ("farm.org", BLOCK, 0.0, 3 * 0.85 / 2),
        ("news.org", ALLOW, 2 * 0.85, 3 * 0.85 / 2),
    ]
    expected += [("victim.org", ALLOW, 2 * 0.85**3 / 3, 0.0)]
    assert_same_rows(result_df.select("host", "verdict", "trust", "distrust"), expected)


def test_scores_match_matrix_power_reference_when_hubs_are_split(strained):
    rng, n_nodes, hops = random.Random(1), 30, 4
    edges = {(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(50)}
    edges |= {(0, node) for node in range(2, n_nodes)} | {
        (node, 1) for node in range(2, n_nodes, 2)
    }
    seeds = np.array(
        [[rng.choice([0, 0, 0.5, 1]) for _ in range(n_nodes)] for _ in range(2)]
    )
    adjacency = np.zeros((n_nodes, n_nodes))
    adjacency[tuple(zip(*edges))] = 1

    def compute_expected_scores(
        seed_scores: np.ndarray, adjacency_matrix: np.ndarray
    ) -> np.ndarray:
        transition = (
            0.85
            * adjacency_matrix
            / np.maximum(adjacency_matrix.sum(axis=1, keepdims=True), 1)
        )
        return sum(
            seed_scores @ np.linalg.matrix_power(transition, hop)
            for hop in range(hops + 1)
        )

    hosts = list(map(str, range(n_nodes)))
    expected = zip(
        hosts,
        compute_expected_scores(seeds[0], adjacency).tolist(),
        compute_expected_scores(seeds[1], adjacency.T).tolist(),
    )
    edges_df = create_df(
        strained, "source string, target string", [(str(a), str(b)) for a, b in edges]
    )
    seeds_df = create_df(
        strained,
        "host string, trust double, distrust double",
        zip(hosts, *seeds.tolist()),
    )
    assert_same_rows(
        propagate_trust(edges_df, seeds_df, hops=hops),
        [row for row in expected if any(row[1:])],
        tolerance=1e-8,
    )


def test_handles_empty_input_and_rejects_invalid_verdict(spark):
    assert filter_urls(create_df(spark, PAGES.ddl, []), []).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        Rule("maybe", "a.org")
