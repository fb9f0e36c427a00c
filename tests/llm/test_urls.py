"""Tests for URL filtering and trust propagation. All hosts and pages are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.llm.corpus import (
    collect_by_id,
    collect_ordered_column,
    with_conflicting_columns,
)
from tickframe.llm import queries
from tickframe.llm.propagation import propagate
from tickframe.llm.tables import SCHEMAS
from tickframe.llm.urls import RULES_SCHEMA, filter_urls, extract_host_links
from tickframe.session import setting
from tickframe.sources.tables import from_rows
from tickframe.workspace import get_checkpoint_folder

SEED_SCHEMA = "host string, channel string"


def make_pages_df(spark, rows):
    return from_rows(
        spark, [(page_id, *row) for page_id, row in enumerate(rows)], SCHEMAS["pages"]
    )


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a class="x" href="https://{host}/a">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.com/x?y#z": ("a.com", "/x", "com/", "allow"),
        "http://m.example.com/en/1": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/1": ("myexample.com", "/en/1", "com/", "allow"),
        "http://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "http://a.net/FR/": ("a.net", "/FR/", None, "allow"),
        "http://b.com?u=http://c.com/": ("b.com", "", None, "allow"),
        "http://É.com:80/\n": ("É.com:80", "/\n", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        f"http://{'a.' * 50_000}com/": (f"{'a.' * 50_000}com", "/", "com/", "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(url, None) for url in cases])
    )
    result = collect_by_id(
        filter_urls(pages_df, from_rows(spark, queries.URL_RULES, RULES_SCHEMA))
    )
    assert {url: result[page_id][1:5] for page_id, url in enumerate(cases)} == cases


def test_handles_tied_rules_duplicates_and_empty_tables(spark):
    rules = [
        ("allow", "a.org", "/"),
        ("block", "A.org", "/"),
        ("allow", None, "/x"),
        (None, "a", ""),
    ]
    rules = from_rows(spark, rules * 2, RULES_SCHEMA)
    duplicates_df = from_rows(
        spark, [(None, "http://a.org/x", "")] * 2, SCHEMAS["pages"]
    )
    assert [row.verdict for row in filter_urls(duplicates_df, rules).collect()] == [
        "block"
    ] * 2
    assert [
        row.verdict for row in filter_urls(duplicates_df, rules.limit(0)).collect()
    ] == ["allow"] * 2
    assert filter_urls(duplicates_df.limit(0), rules).collect() == []


def test_host_links_are_deduplicated_and_exclude_self_links(spark):
    html = f"{make_html_links('B.org', 'b.org', 'a.org')}<A HREF=//c.org><a href='/x'><link href='//d.org'>"
    links_df = extract_host_links(
        make_pages_df(
            spark, [("http://a.org/", html), (None, html), ("http://e.org", None)]
        )
    )
    assert sorted(links_df.collect()) == [("a.org", "b.org"), ("a.org", "c.org")]


def test_scores_solve_the_pagerank_equations(spark, monkeypatch):
    monkeypatch.setattr("tickframe.llm.propagation.LIST_LENGTH", 2)
    rng, n_hosts, damping = random.Random(1), 25, 0.4
    links = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(60)}
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1

    def solve_pagerank(matrix: np.ndarray, seeds: list[int]) -> np.ndarray:
        transition = damping * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(n_hosts) - transition.T, np.isin(np.arange(n_hosts), seeds)
        )

    scores_df = propagate(
        from_rows(
            spark, [map(str, link) for link in links], "source string, target string"
        ),
        from_rows(
            spark, [("0", "trust"), ("1", "trust"), ("2", "distrust")], SEED_SCHEMA
        ),
        damping,
        tolerance=1e-4,
    )
    actual = np.zeros((2, n_hosts))
    for row in scores_df.collect():
        actual[:, int(row.host)] = row.trust, row.distrust
    assert actual[0] == pytest.approx(solve_pagerank(adjacency, [0, 1]), abs=2e-4)
    assert actual[1] == pytest.approx(solve_pagerank(adjacency.T, [2]), abs=2e-4)


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the plan of every DataFrame written, i.e. the propagation steps and states."""
    original_write, plans = DataFrame.write.fget, []

    def capture_plan(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(capture_plan))
    return plans


def test_large_cyclic_graph_verdicts_match_numpy_reference(spark):
    n_hosts, rng = 100_000, np.random.default_rng(1)
    cycle = np.stack([np.arange(n_hosts), np.roll(np.arange(n_hosts), 1)])
    source, target = np.unique(
        np.hstack([cycle, rng.integers(0, n_hosts, (2, n_hosts))]), axis=1
    )
    channels = rng.choice(["trust", "distrust", ""], n_hosts, p=[0.01, 0.01, 0.98])

    def solve_pagerank(
        senders: np.ndarray, receivers: np.ndarray, channel: str
    ) -> np.ndarray:
        scores = np.zeros(n_hosts)
        weights = 0.85 / np.bincount(senders)[senders]
        for _ in range(200):
            scores = (channels == channel) + np.bincount(
                receivers, scores[senders] * weights, n_hosts
            )
        return scores

    links_df = spark.createDataFrame(pa.table({"source": source, "target": target}))
    seeds_df = spark.createDataFrame(
        pa.table({"host": np.arange(n_hosts), "channel": channels})
    )
    scores_df = propagate(links_df, seeds_df.filter("channel != ''"), min_distrust=0.01)
    _, trust, distrust = (
        column.to_numpy() for column in scores_df.toArrow().sort_by("host")
    )
    margin = solve_pagerank(target, source, "distrust") - np.maximum(
        solve_pagerank(source, target, "trust"), 0.01
    )
    unambiguous = np.abs(margin) > 1e-3  # the default tolerance
    assert ((distrust >= 0.01) & (distrust > trust) == (margin > 0))[unambiguous].all()
    assert unambiguous.mean() > 0.9 and 0.2 < (margin > 0).mean() < 0.8


def test_propagation_stops_early_avoids_link_shuffle_and_removes_checkpoints(
    spark, written_plans
):
    cycle_df = spark.range(1000).selectExpr("id AS source", "(id + 1) % 1000 AS target")
    seeds_df = cycle_df.selectExpr(
        "source AS host", "if(source % 2 = 0, 'trust', 'distrust') AS channel"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        scores = propagate(cycle_df, seeds_df, min_distrust=0.01).collect()
    assert all((row.distrust > row.trust) == row.host % 2 for row in scores)
    step_plans = [
        plan for plan in written_plans if re.search(r"RDD\[.*receivers", plan)
    ]
    assert 0 < len(step_plans) <= 16 and not list(
        Path(get_checkpoint_folder(spark)).glob("scores-*")
    )
    for plan in step_plans:
        assert "SortMergeJoin" in plan
        assert not re.search(
            r"Exchange .*\n(?:.*(?:Filter|Project) .*\n)*.*RDD\[.*receivers", plan
        )


def test_distrust_propagates_backward_and_trust_forward(spark):
    cases = {
        "spam.test": (make_html_links("victim.test"), "block"),
        "farm.test": (make_html_links("spam.test"), "block"),
        "feeder.test": (make_html_links("farm.test"), "block"),
        "victim.test": ("", "allow"),
        "library.test": (make_html_links("news.test"), "allow"),
        "news.test": (make_html_links("spam.test"), "allow"),
        "island.test": ("", "allow"),
    }
    rules_df = from_rows(
        spark,
        [("block", "spam.test", "/"), ("allow", "library.test", "/")],
        RULES_SCHEMA,
    )
    pages_df = make_pages_df(
        spark, [(f"http://{host}/", html) for host, (html, _) in cases.items()]
    )
    assert collect_ordered_column(filter_urls(pages_df, rules_df), "verdict") == [
        verdict for _, verdict in cases.values()
    ]


def test_small_distrust_scores_accumulate_at_hub(spark):
    farm_hosts = [f"farm{i}.test" for i in range(1200)]
    pages = [
        ("http://hub.test/", make_html_links(*farm_hosts)),
        ("http://spam.test/", ""),
    ]
    pages += [(f"http://{host}/", make_html_links("spam.test")) for host in farm_hosts]
    rules_df = from_rows(spark, [("block", "spam.test", "/")], RULES_SCHEMA)
    hub = collect_by_id(filter_urls(make_pages_df(spark, pages), rules_df))[0]
    assert (hub.distrust, hub.verdict) == (pytest.approx(0.85**2), "block")


def test_sample_page_verdicts_match_reference(spark, tables):
    result = collect_by_id(queries.url_filter(spark, tables))
    pages_by_host = {}
    for page in pq.read_table(f"{tables}/pages.parquet").to_pylist():
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (len(domain + prefix), domain + prefix, verdict)
            for verdict, domain, prefix in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, rule, verdict = max(matching_rules, default=(0, None, None))
        pages_by_host.setdefault(host.lower(), []).append(
            (page["page_id"], path, rule, verdict)
        )
        assert not re.search(r"href=.?(https?:)?//", page["html"])
    # Without links between hosts, only a host whose own pages are mostly blocked has distrust.
    for host, host_pages in pages_by_host.items():
        is_distrusted = 2 * sum(verdict == "block" for *_, verdict in host_pages) > len(
            host_pages
        )
        for page_id, path, rule, verdict in host_pages:
            expected = verdict or ("block" if is_distrusted else "allow")
            assert result[page_id][1:5] == (host, path, rule, expected)
