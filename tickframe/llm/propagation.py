"""Propagate trust and distrust over a host graph as two parallel personalised PageRanks.

Trust propagates forward from trusted seeds, as in TrustRank (Gyöngyi et al., 2004). Distrust
propagates backward from blocked seeds, because a host controls its outbound links but not its
inbound links (Krishnan and Raj, 2006).

Links are partitioned once into adjacency lists of bounded length and never reshuffled. Each
iteration shuffles only the score deltas. Every few iterations, the deltas are added to the
persisted totals and the result replaces the previous state.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from tickframe.llm.tables import write_table
from tickframe.operators.blocks import GroupStats
from tickframe.session import setting
from tickframe.sources.tables import from_rows
from tickframe.workspace import materialize_lookup, materialize, scratch_folder

TRUST, DISTRUST = CHANNELS = ("trust", "distrust")
LIST_LENGTH = 16_384

_STEPS_PER_ROUND = 4
_SENDER_KEYS = ["channel", "host"]
_ADJACENCY_KEYS = [*_SENDER_KEYS, "piece"]
# Per channel: the total, then the deltas from the last iteration, last round and previous round.
_STATE_COLUMNS = [
    name + suffix
    for name in CHANNELS
    for suffix in ("", "_moving", "_recent", "_earlier")
]


def propagate(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    min_distrust: float | None = None,
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from `seeds` (`host`, `channel`).

    `links` are distinct (`source`, `target`) pairs. Each seed starts with a score of 1, so
    thresholds are independent of graph size. In each iteration, a host splits `damping` times its
    latest delta evenly among its neighbours; dangling nodes propagate nothing.

    Iteration stops when no host's remaining gain can exceed `tolerance`. If `min_distrust` is set,
    a larger remaining gain is allowed as long as it cannot change the host's `is_suspect` result.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    spark = links.sparkSession
    graph = _Graph(materialize(links), damping)
    seed_scores = seeds.select(*_SENDER_KEYS, lit(1.0).alias("amount")).distinct()
    state = materialize(_sum_states(_as_state(seed_scores, moving=True, recent=False)))
    with ExitStack() as cleanup:
        while True:
            with cleanup.pop_all():
                state = graph.advance(
                    state, cleanup.enter_context(scratch_folder(spark, "scores"))
                )
            if _has_converged(state, damping, tolerance, min_distrust):
                return materialize(state.select("host", *CHANNELS))


def is_suspect(trust: Column, distrust: Column, min_distrust: float) -> Column:
    return (distrust >= min_distrust) & (distrust > trust)


class _Graph:
    """Adjacency `lists` for both channels. High-degree hosts are salted across partitions."""

    def __init__(self, links: DataFrame, damping: float):
        forward = (lit(TRUST), "source", "target")
        backward = (lit(DISTRUST), "target", "source")
        edges = links.select(
            stack(lit(2), *forward, *backward).alias(*_SENDER_KEYS, "receiver")
        )
        degrees = edges.groupBy(*_SENDER_KEYS).agg(count("*").alias("degree"))
        self._hubs = materialize_lookup(degrees.filter(F.col("degree") > LIST_LENGTH))
        self._pieces = coalesce(ceil(F.col("degree") / LIST_LENGTH), lit(1))

        salted = edges.join(self._hubs, _SENDER_KEYS, "left")
        salted = materialize(
            salted.withColumn("piece", pmod(xxhash64("receiver"), self._pieces))
        )
        edge_weight = damping / coalesce(first("degree"), count("*"))
        n_partitions = GroupStats.of_size(
            links.sparkSession, _ADJACENCY_KEYS, 0, salted.count()
        ).partitions
        # A checkpoint preserves its partitioning only if it was planned with AQE disabled,
        # and a join reuses that partitioning only if there is more than one partition.
        with setting(links.sparkSession, "spark.sql.adaptive.enabled", "false"):
            self.lists = materialize(
                salted.repartition(max(n_partitions, 2), *_ADJACENCY_KEYS)
                .groupBy(*_ADJACENCY_KEYS)
                .agg(
                    edge_weight.alias("share"),
                    collect_list("receiver").alias("receivers"),
                )
                .sortWithinPartitions(*_ADJACENCY_KEYS)
            )

    def advance(self, state: DataFrame, folder: str) -> DataFrame:
        """Run one round and return the new state, writing it and all score deltas to `folder`."""
        stack_args = (col for name in CHANNELS for col in (lit(name), f"{name}_moving"))
        deltas = state.select(
            "host", stack(lit(2), *stack_args).alias("channel", "amount")
        )
        shifted = ((name, lit(0.0), lit(0.0), f"{name}_recent") for name in CHANNELS)
        parts = [
            state.select("host", *(col for cols in shifted for col in cols)).toDF(
                *state.columns
            )
        ]
        deltas = deltas.filter("amount > 0")
        for remaining in reversed(range(_STEPS_PER_ROUND)):
            deltas = write_table(self._pass_on(deltas), f"{folder}/moving-{remaining}")
            if deltas.isEmpty():
                break
            parts.append(_as_state(deltas, moving=not remaining, recent=True))
        return write_table(
            _sum_states(reduce(DataFrame.union, parts)), f"{folder}/state"
        )

    def _pass_on(self, moving: DataFrame) -> DataFrame:
        return (
            moving.join(self._hubs, _SENDER_KEYS, "left")
            .withColumn("piece", explode(sequence(lit(0), self._pieces - 1)))
            .join(self.lists.hint("merge"), _ADJACENCY_KEYS)
            .withColumn("host", explode("receivers"))
            .groupBy(*_SENDER_KEYS)
            .agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
        )


def _as_state(deltas: DataFrame, moving: bool, recent: bool) -> DataFrame:
    state_cols = (
        when(lit(include) & (F.col("channel") == name), F.col("amount")).otherwise(0.0)
        for name in CHANNELS
        for include in (True, moving, recent, False)
    )
    return deltas.select("host", *state_cols).toDF("host", *_STATE_COLUMNS)


def _sum_states(parts: DataFrame) -> DataFrame:
    return parts.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in _STATE_COLUMNS)
    )


def _has_converged(
    state: DataFrame, damping: float, tolerance: float, min_distrust: float | None
) -> bool:
    """Check convergence using the tighter of two upper bounds on each host's remaining gain.

    The first uses the sum of all pending deltas and grows with the number of seeds. The second does
    not: iterations are linear, so if every host's recent gain is at most `ratio` times its previous
    gain, the same holds for all future gains. Only the excess has to be summed across hosts.
    """
    decay = damping**_STEPS_PER_ROUND
    ratio = decay**0.5

    def excess_gain(name: str) -> Column:
        return greatest(
            F.col(f"{name}_recent") - ratio * F.col(f"{name}_earlier"), lit(0.0)
        )

    totals = (
        struct(F.sum(f"{name}_moving"), F.sum(excess_gain(name))) for name in CHANNELS
    )
    unreached = from_rows(
        state.sparkSession, [(None, *[0.0] * len(_STATE_COLUMNS))], state.schema
    )
    hosts, max_gains = state.union(unreached), []
    for name, (total_delta, total_excess) in zip(CHANNELS, hosts.agg(*totals).first()):
        host_bound = (
            ratio * F.col(f"{name}_recent") + total_excess * decay / (1 - decay)
        ) / (1 - ratio)
        max_gains.append(least(host_bound, lit(total_delta * damping / (1 - damping))))

    unconverged = greatest(*max_gains) > tolerance
    if min_distrust is not None:
        trust, distrust = map(F.col, CHANNELS)
        best_case_suspect = is_suspect(trust + max_gains[0], distrust, min_distrust)
        unconverged &= best_case_suspect != is_suspect(
            trust, distrust + max_gains[1], min_distrust
        )
    return hosts.filter(unconverged).count() == 0
