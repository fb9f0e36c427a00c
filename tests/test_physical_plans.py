"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import assert_matches_definition
from tickframe.futures import queries as futures
from tickframe.operators.blocks import BLOCK, MAX_GROUP_ROWS
from tickframe.options import queries as options
from tickframe.quality import queries as quality
from tickframe.session import setting

UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition"
)


@pytest.fixture
def plan(spark, tables, capsys):
    def explain_and_validate(query) -> str:
        query(spark, tables).explain("formatted")
        plan_text = capsys.readouterr().out
        assert not re.search(UNSCALABLE_PLAN_PATTERN, plan_text)
        return plan_text

    return explain_and_validate


def extract_shuffle_keys(plan_text: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan_text)


def test_filters_and_projections_are_pushed_down(plan):
    plan_text = plan(futures.contiguous_quote_runs)
    assert "GreaterThan(bp0,0.0)" in plan_text and "GreaterThan(ap0,0.0)" in plan_text
    assert "turnover" not in plan_text


@pytest.mark.parametrize(
    "query",
    [
        futures.contiguous_quote_runs,
        futures.decayed_volatility,
        quality.repair_receive_times,
    ],
)
def test_chained_scans_share_one_shuffle(plan, query):
    assert len(extract_shuffle_keys(plan(query))) == 1


def test_repair_exchange_times_avoids_tick_level_self_join(plan):
    plan_text = plan(futures.repair_exchange_times)
    shuffle_keys = sorted(
        re.sub(r"#\d+", "", keys) for keys in extract_shuffle_keys(plan_text)
    )
    assert shuffle_keys == [
        "file_date",
        "file_date, symbol",
    ]  # daily start times, then ticks
    assert len(re.findall(r"\) \w+Join", plan_text)) == 1


def test_enrichment_needs_no_shuffle(plan):
    assert extract_shuffle_keys(plan(futures.enrich_futures)) == []


def test_minute_bars_avoid_sort_aggregate(plan):
    assert "SortAggregate" not in plan(futures.minute_bars)


def test_stack_panel_shuffles_only_by_date_for_small_groups(plan):
    plan_text = plan(futures.stack_panel)
    assert all(
        re.fullmatch(r"file_date#\d+", keys) for keys in extract_shuffle_keys(plan_text)
    )
    assert "Python" not in plan_text


def test_event_returns_joins_only_jumps_to_series_universe(plan):
    plan_text = plan(futures.event_returns)
    tree_lines = plan_text[: plan_text.index("\n\n")].splitlines()
    [union_index] = [i for i, line in enumerate(tree_lines) if "Union" in line]
    assert not any("Join" in line for line in tree_lines[:union_index])
    assert re.fullmatch(
        r"file_date#\d+, symbol#\d+", extract_shuffle_keys(plan_text)[-1]
    )


def test_inactive_contracts_are_filtered_before_jump_window(plan):
    operators = re.findall(r"[+:]- \*? ?(\w+(?: LeftSemi)?)", plan(futures.price_jumps))
    [semi_join] = [name for name in operators if name.endswith("LeftSemi")]
    assert operators.index("Window") < operators.index(semi_join)


@pytest.mark.parametrize(
    "query",
    [futures.inferred_trades, quality.repair_receive_times, options.implied_vol],
)
def test_windows_over_large_groups_are_partitioned_by_block(plan, cut_groups, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan(query)
    )
    assert windows and all(BLOCK in window for window in windows)


def test_implied_vol_udf_is_evaluated_once(plan):
    assert len(re.findall(r"\) ArrowEvalPython", plan(options.vol_grid))) == 1


@pytest.mark.parametrize(
    "name", ["tick_covariance", "contiguous_quote_runs", "dedup_ticks"]
)
def test_partition_count_scales_with_rows_for_small_groups(
    spark, tables, monkeypatch, capsys, name
):
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    monkeypatch.setattr("tickframe.operators.blocks.MAX_TASK_ROWS", 8_000)
    with setting(
        spark, MAX_GROUP_ROWS, 1_000_000
    ):  # high enough that no group is split
        result = getattr(futures, name)(spark, tables)
    result.explain()
    plan_text = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    partition_counts = re.findall(
        r"hashpartitioning\(file_date, symbol, (\d+)\), REPARTITION_BY_NUM", plan_text
    )
    assert partition_counts and min(map(int, partition_counts)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    implicit_shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\), ENSURE_REQUIREMENTS", plan_text
    )
    assert not any("_time" in keys for keys in implicit_shuffle_keys)
    assert_matches_definition(result, tables, name)
