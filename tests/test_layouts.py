"""Test storage layouts optimized for specific access patterns, such as bucketing by contract."""

import pytest

from tests.builders import rows
from tests.compare import assert_matches_definition, assert_same_rows
from tickframe import cli
from tickframe.futures.contracts import CONTRACT_DAY_KEY, daily_volumes
from tickframe.futures.jumps import contiguous_quote_runs, run_jump_study
from tickframe.futures.microstructure import bid_ask_bounce
from tickframe.plans.ingest import import_ticks
from tickframe.session import setting
from tickframe.sources.buckets import read_bucketed, write_bucketed
from tickframe.sources.tables import read_ticks, table_path


def test_per_contract_queries_on_bucketed_ticks_avoid_shuffle(
    spark, tables, tmp_path, capsys
):
    path = f"{tmp_path}/the ticks' buckets"
    cli.main(
        ["bucket-ticks", table_path(tables, "futures_ticks"), path, "--buckets", "5"]
    )
    ticks = read_bucketed(spark, path)
    assert len(ticks.inputFiles()) == 5 and spark.catalog.listTables() == []
    assert_same_rows(ticks.toArrow(), read_ticks(spark, tables).toArrow())

    runs = contiguous_quote_runs(ticks)
    bounce = bid_ask_bounce(ticks)
    capsys.readouterr()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        for result in (
            runs,
            bounce,
            ticks.join(daily_volumes(ticks), CONTRACT_DAY_KEY),
        ):
            result.explain()
    plans = capsys.readouterr().out
    assert "Window" in plans and "Join" in plans and "Exchange" not in plans
    assert_matches_definition(runs, tables, "contiguous_quote_runs")
    with pytest.raises(FileExistsError):
        write_bucketed(ticks, path, CONTRACT_DAY_KEY, ["seq"], 2)
