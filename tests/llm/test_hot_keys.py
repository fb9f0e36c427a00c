"""Test that joins on a hot key are split across tasks, even when neither side can be broadcast.

Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a shuffle.
An aggregation on the join key sits between the shuffle and the join, so it must be checkpointed first.
"""

from __future__ import annotations

import re
from contextlib import ExitStack

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.llm.corpus import make_documents_df, generate_text
from tickframe.llm import propagation, urls
from tickframe.llm.components import connected_components
from tickframe.llm.decontamination import find_contamination
from tickframe.llm.simhash import near_duplicates
from tickframe.session import setting
from tickframe.sources.tables import from_rows

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@pytest.fixture
def plans(spark, capsys, monkeypatch):
    """Yield a function that executes a DataFrame and returns its checkpoint plans, then its final plan."""
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_and_explain(df):
        checkpointed_df = original_checkpoint(df)
        df.explain()
        return checkpointed_df

    def capture_plans(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_and_explain)
    with ExitStack() as stack:
        for name, value in SKEW_JOIN_CONF.items():
            stack.enter_context(setting(spark, name, value))
        yield capture_plans


def get_skew_join_keys(plan_text: str) -> list[str]:
    """Return the left-side join keys of each skew join in the plan."""
    keys = re.findall(r"SortMergeJoin\(skew=true\) \[(.*?)\]", plan_text)
    return [re.sub(r"#\w+", "", names) for names in keys]


def make_range_df(spark):
    return spark.range(1, 6000, numPartitions=4)


def test_pages_and_links_of_hot_host_are_split_across_partitions(
    spark, plans, monkeypatch
):
    monkeypatch.setattr(propagation, "LIST_LENGTH", 100)
    pages_df = make_range_df(spark).selectExpr(
        "id AS page_id",
        "concat('http://hub.test/', id) AS url",
        "concat('<a href=//site', id, '.test>') AS html",
    )
    rules_df = from_rows(spark, [("allow", "hub.test", "/")], urls.RULES_SCHEMA)
    assert get_skew_join_keys(plans(urls.filter_urls(pages_df, rules_df))) == ["host"]

    # Links are joined to the propagated scores as bounded adjacency lists spread over all partitions.
    adjacency_df = propagation._Graph(
        urls.extract_host_links(pages_df), 0.85
    ).lists.filter("host = 'hub.test'")
    sizes, partition_ids = zip(
        *adjacency_df.selectExpr("size(receivers)", "spark_partition_id()").collect()
    )
    assert sum(sizes) == 5999 and max(sizes) < 150
    assert len(set(partition_ids)) == adjacency_df.rdd.getNumPartitions() > 1


def test_high_degree_node_triggers_skew_join(spark, plans):
    star_edges_df = make_range_df(spark).selectExpr("id + 10 AS node", "5L AS root")
    edges_df = star_edges_df.union(spark.range(1).selectExpr("5L", "id"))
    assert "root" in get_skew_join_keys(
        plans(connected_components(edges_df, links_per_task=500))
    )


def test_heavily_duplicated_contaminated_text_triggers_skew_join(spark, plans):
    item = generate_text(1, 12)
    docs_df = make_documents_df(spark, [item] * 6000).repartition(4)
    benchmark_df = from_rows(spark, [(1, item)], "item_id long, text string")
    skew_keys = get_skew_join_keys(
        plans(find_contamination(docs_df, benchmark_df, max_broadcast_bytes=0))
    )
    assert "digest" in skew_keys


def test_near_duplicates_has_no_aggregate_blocking_skew_join(spark, plans):
    text = generate_text(1, 3000)
    plan_text = plans(
        near_duplicates(
            make_documents_df(spark, [text, f"{text} {generate_text(2, 30)}", "other"])
        )
    )
    assert "SortMergeJoin" in plan_text
    assert not re.search(
        r"Sort \[.*\n(?:.*(?:Project|Filter) .*\n)*.*HashAggregate", plan_text
    )
