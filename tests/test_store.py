from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.builders import DAY, NEXT_DAY, rows
from tickframe.sources.store import Store, append, replace_all, replace_days
from tickframe.sources.tables import from_rows
from tickframe.workspace import new_temp_path, materialize_lookup


@pytest.fixture
def values(spark):
    return lambda *records: from_rows(spark, records, "file_date date, value int")


@pytest.fixture
def store(spark, tmp_path, values):
    initial_load = replace_all(values((DAY, 1), (NEXT_DAY, 2)))
    return Store(spark, tmp_path / "a store").commit(
        {"t": initial_load}, finished=[DAY, NEXT_DAY]
    )


def test_commits_affect_only_target_partitions(spark, store, values):
    store.commit({"t": replace_days(values((DAY, 3)), [DAY])})
    store.commit({"t": append(values((NEXT_DAY, 4)))})
    reopened = Store(spark, store.root)
    assert rows(reopened.read("t")) == [(DAY, 3), (NEXT_DAY, 2), (NEXT_DAY, 4)]
    assert rows(reopened.read("t", [DAY])) == [(DAY, 3)]


def test_replace_days_with_empty_input_clears_partitions(store, values):
    store.commit({"t": replace_days(values(), [DAY, NEXT_DAY])})
    assert rows(store.read("t")) == []
    assert store.finished_days == {DAY, NEXT_DAY}


def test_commit_is_atomic_when_a_write_fails(spark, store, values):
    failing_df = (
        values((DAY, 5)).repartition(2).withColumn("value", raise_error(lit("stop")))
    )
    changes = {
        "t": replace_all(values((DAY, 5))),
        "u": append(failing_df.to(values().schema)),
    }
    with pytest.raises(PySparkException):
        store.commit(changes)
    reopened = Store(spark, store.root)
    assert reopened.tables == ["t"]
    assert rows(reopened.read("t")) == [(DAY, 1), (NEXT_DAY, 2)]


def test_full_refresh_resets_state_without_deleting_files(spark, store, values):
    store.commit({"t": append(values((DAY, 7)))}, finished=[DAY], afresh=True)
    assert (rows(store.read("t")), store.finished_days) == ([(DAY, 7)], {DAY})
    [superseded_path] = store.unused()
    assert spark.read.parquet(superseded_path).count() == 2


def test_compaction_merges_only_appended_partitions(spark, store, values):
    store.commit({"t": append(values((DAY, 3)))}).compact("t")
    assert rows(store.read("t")) == [(DAY, 1), (DAY, 3), (NEXT_DAY, 2)]
    assert len(store.read("t").inputFiles()) == 2
    assert [rows(spark.read.parquet(path), "value") for path in store.unused()] == [
        [(1,)],
        [(3,)],
    ]


def test_conflicting_concurrent_commit_is_rejected(spark, store, values):
    stale_writer = Store(spark, store.root)
    store.commit({"t": append(values((DAY, 8)))})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"t": append(values((DAY, 9)))})


def test_temp_path_uses_configured_checkpoint_dir(spark):
    assert new_temp_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_temp_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(conf={}, sparkContext=context), "x")


@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (9, False)])
def test_only_small_lookup_tables_are_broadcast(spark, capsys, limit, broadcast):
    materialize_lookup(spark.range(10), limit).explain(extended=True)
    assert ("broadcast" in capsys.readouterr().out) == broadcast


def test_dictionary_encoding_applies_to_symbols_but_not_prices(spark, tmp_path):
    quotes = [(DAY, "rb1710", 100.0 + i % 3) for i in range(500)]
    df = from_rows(
        spark, quotes, "file_date date, symbol string, price double"
    ).coalesce(1)
    store = Store(spark, tmp_path).commit({"t": replace_all(df)})
    assert rows(store.read("t")) == sorted(quotes)
    [parquet_path] = tmp_path.rglob("*.parquet")
    row_group = pq.read_metadata(parquet_path).row_group(0)
    assert [row_group.column(i).has_dictionary_page for i in (0, 1)] == [True, False]
