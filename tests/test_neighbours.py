"""Tests for the k-nearest-neighbour join against a brute-force reference."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.classic.dataframe import DataFrame
from tickframe.models import queries
from tickframe.operators.kdtree import EpochIndex
from tickframe.operators.neighbours import find_prior_neighbours
from tickframe.sources.tables import from_rows

SCHEMA = "id int, name string, epoch int, x double, y double, z double"


def brute_force_knn_distances(
    query: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    return np.sort(np.linalg.norm(candidates - query, axis=1))[:k]


@pytest.mark.parametrize(
    "layout",
    [{}, {"cell_rows": 40}, {"cell_rows": 4, "max_sample": 150}],
    ids=["one cell", "many cells", "cells in shards"],
)
def test_prior_neighbours_match_brute_force(spark, layout):
    rng, count = np.random.default_rng(1), 1500
    epochs = rng.integers(0, 12, count) ** 2 // 9
    points = np.round(rng.standard_t(2, (count, 3)), 1)
    points[: count // 3] = 0.0  # a heavily duplicated vector
    points[epochs == 9] += 500  # an epoch far from all earlier points
    names = np.where(
        np.arange(count) % 300 == 7, "rare", rng.choice(["a", "a", "b"], count)
    )
    records = zip(range(count), names.tolist(), epochs.tolist(), *points.T.tolist())
    df = from_rows(spark, records, SCHEMA)
    result = find_prior_neighbours(
        df, "name", "epoch", [*"xyz"], ["id"], 4, **layout
    ).collect()
    assert sorted(row.id for row in result) == list(range(count))
    for row in result:
        eligible = (names == row.name) & (epochs < row.epoch)
        ids = [n.id for n in row.nearest]
        distances = [n.distance for n in row.nearest]
        assert distances == pytest.approx(
            brute_force_knn_distances(points[row.id], points[eligible], 4)
        )
        assert distances == pytest.approx(
            np.linalg.norm(points[ids] - points[row.id], axis=1)
        )
        assert len(set(ids)) == len(ids) and eligible[ids].all()


def test_empty_input_returns_no_rows(spark):
    empty_df = from_rows(spark, [], SCHEMA)
    assert (
        find_prior_neighbours(empty_df, "name", "epoch", [*"xyz"], ["id"], 4).collect()
        == []
    )


def test_checkpoints_stay_small_and_shuffles_are_only_by_shard(
    spark, monkeypatch, capsys
):
    checkpointed = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: checkpointed.append(df) or checkpoint(df)
    )
    points_df = spark.range(30_000).select(
        "id",
        lit("a").alias("name"),
        (col("id") % 10).alias("epoch"),
        *((F.hash("id", lit(axis)) / 2**31).alias(axis) for axis in "xyz"),
    )
    result = find_prior_neighbours(
        points_df, "name", "epoch", [*"xyz"], ["id"], 4, cell_rows=10_000
    )
    assert sum(len(row.nearest) for row in result.collect()) == 4 * 27_000
    assert sum(df.count() for df in checkpointed) < 1_500

    result.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"- Exchange \w+\(direct_shuffle_partition_id\(shard", plan))
        == 3
    )
    assert plan.count("- Exchange") == 3 and plan.count("- ReusedExchange") == 2


@pytest.mark.parametrize("apart", [0, 1e9])
def test_epoch_index_is_exact_regardless_of_cluster_separation(apart):
    rng = np.random.default_rng(2)
    points = rng.standard_t(3, (3000, 6))
    epochs = rng.integers(0, 40, 3000)
    points[::3] += apart
    result = EpochIndex(points, epochs, 5).nearest(points, epochs)
    for point, epoch, indices, squared_distances in zip(
        points, epochs, result.rows, result.squares
    ):
        expected = brute_force_knn_distances(point, points[epochs < epoch], 5)
        assert np.sqrt(squared_distances[indices >= 0]) == pytest.approx(expected)
        assert brute_force_knn_distances(
            point, points[indices[indices >= 0]], 5
        ) == pytest.approx(expected)
