"""Tests for reconciling two table versions, checked against an in-memory multiset diff."""

import random
from collections import Counter

from pyspark.sql.classic.dataframe import DataFrame

from tests.builders import DAY, NEXT_DAY, rows, make_tick, make_ticks_df
from tickframe import cli
from tickframe.operators.reconcile import reconcile
from tickframe.plans.ingest import import_ticks
from tickframe.quality.redelivery import tick_diff
from tickframe.sources.tables import from_rows

SCHEMA = "seq long, name string, price double, bid long, ask long"


def generate_snapshot(seed: int) -> list[tuple]:
    """Generate low-cardinality rows with many nulls; about a third have identical values."""
    rng, sizes = random.Random(seed), [None, 0, 1]
    column_values = (["a", "b", "", None], [0.0, -0.0, 1.5, None], sizes, sizes)
    records = [tuple(map(rng.choice, column_values)) for _ in range(200)]
    records += [("hot", None, 1, 1)] * rng.randrange(90, 130)
    return [(seq, *record) for seq, record in zip(rng.sample(range(999), 400), records)]


def match_expected_rows(old: list[tuple], new: list[tuple]) -> Counter:
    old, new, pairs = sorted(old), sorted(new), []
    for change, key_end in (("unchanged", 5), ("revised", 3)):
        for old_row in list(old):
            if new_row := next(
                (row for row in new if row[1:key_end] == old_row[1:key_end]), None
            ):
                old.remove(old_row)
                new.remove(new_row)
                changed_cols = [
                    name
                    for name, i in (("ask", 4), ("bid", 3))
                    if old_row[i] != new_row[i]
                ]
                pairs.append((change, old_row[0], new_row[0], *changed_cols))
    pairs += [("removed", row[0], None) for row in old] + [
        ("added", None, row[0]) for row in new
    ]
    return Counter(pairs)


def test_reconcile_pairs_rows_in_order_and_matches_multiset_diff(spark, whole_or_cut):
    old = generate_snapshot(1)
    new = generate_snapshot(2)
    dfs = (from_rows(spark, snapshot, SCHEMA).repartition(3) for snapshot in (old, new))
    result = reconcile(*dfs, ["name", "price"], ["name"]).collect()
    assert match_expected_rows(old, new) == Counter(
        (
            row.change,
            row.old and row.old.place,
            row.new and row.new.place,
            *row.changed_columns,
        )
        for row in result
    )
    old_counts, new_counts = (
        Counter(row[1:] for row in snapshot) for snapshot in (old, new)
    )
    removed = Counter(
        tuple(row.old.content) for row in result if row.change in ("revised", "removed")
    )
    added = Counter(
        tuple(row.new.content) for row in result if row.change in ("revised", "added")
    )
    assert (removed, added) == (old_counts - new_counts, new_counts - old_counts)


def test_reconcile_detects_value_moved_to_null_column(spark):
    old_df, new_df = (
        from_rows(spark, [(1, "a", 1.0, *book)], SCHEMA)
        for book in ((None, 7), (7, None))
    )
    assert reconcile(old_df, new_df, ["name"], ["name"]).first().changed_columns == [
        "ask",
        "bid",
    ]


def test_only_changed_hours_are_shuffled(spark, monkeypatch):
    ticks = [make_tick(600 * i) for i in range(120)]
    old_df = make_ticks_df(spark, ticks)
    new_df = make_ticks_df(spark, [*ticks[:-1], ticks[-1] | {"bz0": 9}])
    checkpoint = DataFrame.checkpoint
    checkpointed = []

    def record_checkpoint(df):
        checkpointed.append(checkpoint(df))
        return checkpointed[-1]

    monkeypatch.setattr(DataFrame, "checkpoint", record_checkpoint)
    changes = Counter(row.change for row in tick_diff(old_df, new_df).collect())
    assert changes == {"unchanged": 119, "revised": 1}
    assert [df.count() for df in checkpointed] == [
        1,
        7,
    ]  # 1 hour: 5 matched pairs, 2 unmatched rows


def test_cli_diff_compares_parquet_table_with_store(spark, tmp_path):
    first, second, moved = (make_tick(n, turnover=float(n)) for n in range(3))
    make_ticks_df(spark, [first, second, moved]).write.parquet(f"{tmp_path}/old")
    new_ticks = [
        second | {"ap0": None, "volume": 1},
        first,
        first,
        moved | {"file_date": NEXT_DAY},
    ]
    store = import_ticks(make_ticks_df(spark, new_ticks), tmp_path)
    cli.main(["diff", f"{tmp_path}/old", store.root, f"{tmp_path}/diff"])
    diff_df = spark.read.parquet(f"{tmp_path}/diff")
    assert rows(
        diff_df, "file_date", "change", "seq", "new_seq", "changed_columns"
    ) == [
        (DAY, "added", 3, 3, []),
        (DAY, "removed", 3, None, []),
        (DAY, "revised", 2, 1, ["ap0", "volume"]),
        (DAY, "unchanged", 1, 2, []),
        (NEXT_DAY, "added", 4, 4, []),
    ]
