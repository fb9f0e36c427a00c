"""Tests for purged cross-validation folds, checking every train/test label pair for leakage."""

import random
from itertools import product

import pytest

from tests.builders import at, rows
from tickframe.functions.clock import MINUTE, SECOND
from tickframe.futures.folds import purged_folds, train_test_split
from tickframe.session import setting
from tickframe.sources.tables import from_rows


def make_labels_df(spark, intervals: list[tuple]):
    input_rows = [
        (seq, at(start), duration and duration * SECOND)
        for seq, (start, duration) in enumerate(intervals)
    ]
    return from_rows(spark, input_rows, "seq long, local_time timestamp, held_us long")


def test_training_labels_do_not_overlap_test_labels_or_embargo(spark):
    rng = random.Random(1)
    intervals = [(rng.randrange(1800), rng.choice([0, 1, 5, 12])) for _ in range(600)]
    intervals += [(100, 400), *[(900, 3)] * 300]
    folds_df = purged_folds(
        make_labels_df(spark, intervals), folds=3, period=MINUTE, embargo=7 * SECOND
    )
    all_test_intervals = []
    for fold in range(3):
        train, test = (
            [intervals[seq] for seq, in rows(df, "seq")]
            for df in train_test_split(folds_df, fold)
        )
        assert len(train) > 150
        for (start, duration), (test_start, test_duration) in product(train, test):
            assert (
                start + duration < test_start or start > test_start + test_duration + 7
            )
        all_test_intervals += test
    assert sorted(all_test_intervals) == sorted(intervals)


def test_purges_touching_intervals_without_shuffling_labels(spark, capsys):
    intervals = [
        (50, 19),
        (50, 20),
        (70, 45),
        (100, None),
        (125, 1),
        (126, 1),
        (179, 70),
        (245, 0),
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        folds_df = purged_folds(
            make_labels_df(spark, intervals),
            folds=4,
            period=MINUTE,
            embargo=10 * SECOND,
        )
        folds_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert rows(folds_df, "seq", "fold", "purged_from") == [
        (0, 0, []),
        (1, 0, [1]),
        (2, 1, [0]),
        (4, 2, [1]),
        (5, 2, []),
        (6, 2, [0]),
        (7, 0, [2]),
    ]


def test_returns_empty_without_valid_labels_and_rejects_single_fold(spark):
    assert purged_folds(make_labels_df(spark, [(0, None)])).isEmpty()
    with pytest.raises(ValueError, match="two folds"):
        purged_folds(make_labels_df(spark, []), folds=1)
