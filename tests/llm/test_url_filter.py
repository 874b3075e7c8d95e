"""Tests for URL rules and trust propagation. All hosts are fictional."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import TABLE_SCHEMAS, with_conflicting_columns, write_corpus
from tests.support import assert_rows_equal, make_df, rows
from tillroll.llm import queries
from tillroll.llm.link_graph import compute_host_reputation
from tillroll.llm.url_filter import (
    ALLOW,
    Rule,
    filter_urls,
    extract_host_links,
    seeds_from_rules,
)

SEEDS_SCHEMA = "host string, trusted boolean"


def make_page(page_id, host, *targets):
    return (
        page_id,
        f"http://{host}/",
        "".join(f'<a href="https://{t}/x">link</a>' for t in targets),
    )


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    cases = [
        ("http://a.com/", "a.com", "/", "com/", "allow"),
        (
            "http://A.Example.COM/en/X?q=/#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/fr/a\nb://c", "net", "/fr/a\nb://c", "net/fr/", "block"),
        ("http://É.net/es", "É.net", "/es", None, "allow"),
        ("http://a.com?/x", "a.com", "", None, "allow"),
        ("http://a.com:80/", "a.com:80", "/", None, "allow"),
        ("http://casino-win.com/", "casino-win.com", "/", "com/", "allow"),
        ("http://casino-win.org/", "casino-win.org", "/", None, "block"),
        ("http://alphabets.org/", "alphabets.org", "/", None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "example.com/en/", "://")),
    ]
    pages = [(page_id, case[0], None) for page_id, case in enumerate(cases)]
    verdicts_df = queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    assert_rows_equal(
        verdicts_df.drop("trust", "distrust"),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )


def test_extracts_only_followable_external_links(spark):
    html = """<a href="http://One.org/a"><A class=x HREF='//two.org'><a href=https://three.org?q>
        <a href="/own"><a href="http://self.org/"><a href="mailto:x@no.org"><a href="//one.org">
        <a rel="noopener nofollow" href="http://no.org"><a href="/go?u=http://no.org">
        <!-- <a href="http://no.org"> --><script>'<a href="http://no.org">'</script>"""
    links_df = extract_host_links(
        make_df(spark, [(1, "http://self.org/", html)], TABLE_SCHEMAS["pages"])
    )
    assert rows(links_df) == [
        ("self.org", f"{name}.org") for name in ("one", "three", "two")
    ]


def test_reputation_solves_pagerank_equations(spark, either_join):
    rng, num_hosts = Random(5), 40
    edges = [
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(120)
    ]
    matrix = np.zeros((num_hosts, num_hosts))
    matrix[tuple(zip(*edges))] = 1
    np.fill_diagonal(matrix, 0)

    def solve_pagerank(adjacency, seed_hosts):
        transition = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(num_hosts) - 0.5 * transition.T,
            np.isin(range(num_hosts), seed_hosts),
        )

    link_rows = [(str(a), str(b)) for a, b in edges] + [(None, "1"), ("1", None)]
    seeds = [("1", True), ("1", True), ("2", True), ("0", True), ("0", False)]
    seeds += [(None, True), ("3", None)]
    links_df = make_df(spark, link_rows, "source string, target string")
    actual = np.zeros((num_hosts, 2))
    for host, *scores in compute_host_reputation(
        links_df, make_df(spark, seeds, SEEDS_SCHEMA), 0.5
    ).collect():
        actual[int(host)] = scores
    assert actual[:, 0] == pytest.approx(solve_pagerank(matrix, [1, 2]), abs=2e-3)
    assert actual[:, 1] == pytest.approx(solve_pagerank(matrix.T, [0]), abs=2e-3)


def test_links_to_spam_block_host_but_links_from_spam_do_not(spark, either_join):
    blocked = [
        make_page(1, "spam", "victim"),
        make_page(2, "farm", "spam"),
        make_page(3, "feeder", "farm"),
    ]
    blocked += [make_page(2, "farm", "spam"), make_page(None, "farm")]
    allowed = [
        make_page(4, "victim"),
        make_page(5, "library", "news"),
        make_page(6, "news", "spam"),
    ]
    allowed += [
        make_page(7, "island"),
        make_page(8, "excepted", "spam"),
        (9, None, None),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, blocked + allowed, TABLE_SCHEMAS["pages"]), "host", "verdict"
    )
    seeds_df = make_df(spark, [("spam", False), ("library", True)], SEEDS_SCHEMA)
    verdicts_df = filter_urls(pages_df, [Rule(ALLOW, "excepted")], seeds_df).select(
        "page_id", "verdict"
    )
    assert_rows_equal(
        verdicts_df,
        [(p[0], "block") for p in blocked] + [(p[0], "allow") for p in allowed],
    )


def test_seed_hosts_require_enough_pages_matching_rules(spark):
    urls = (
        ["a.com/"] * 3
        + ["b.com/"] * 2
        + ["c.net/fr/"] * 3
        + ["d.net/fr/", "d.net/en/"] * 5
    )
    pages_df = make_df(
        spark, [(1, f"http://{url}", None) for url in urls], TABLE_SCHEMAS["pages"]
    )
    assert rows(seeds_from_rules(pages_df, queries.URL_RULES)) == [
        ("a.com", True),
        ("c.net", False),
    ]
