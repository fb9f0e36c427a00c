"""Streaming per-tick signals. The feed must be in `seq` order within each day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, explode, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.clock import MILLISECOND, shift_time
from tickframe.futures.contracts import CONTRACT_DAY_KEY, get_priced_ticks
from tickframe.futures.features import move_name
from tickframe.markets import INDEX_FUTURE, PAST_OFFSETS_MS
from tickframe.operators.asof import Lookup, asof_join, get_last_per_timestamp
from tickframe.operators.blocks import GroupStats
from tickframe.operators.scan import earliest, highest, previous, scan
from tickframe.options.chain import future_price, live_options, with_terms
from tickframe.options.smile import with_raw_vol
from tickframe.sources.store import TableChange, Store, append, cluster_for_write
from tickframe.sources.tables import distinct_days
from tickframe.streaming.context import replace_context, top_rows, union_with_context
from tickframe.streaming.sink import start_stream
from tickframe.workspace import (
    materialize_daily_lookup,
    materialize_lookup,
    materialize,
)

_LOOKBACK = min(PAST_OFFSETS_MS) * MILLISECOND


def start_past_moves(
    feed: DataFrame, output: str, specs: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each priced tick's level and six past price moves to the `moves` table.

    Lookbacks use `clock`, the running maximum of the contract's receive time, so a late tick never
    changes a row that has already been written.
    """

    def transform_batch(batch_df: DataFrame, store: Store) -> dict[str, TableChange]:
        days = distinct_days(batch_df)
        new_ticks = get_priced_ticks(batch_df, specs).select(
            *CONTRACT_DAY_KEY, "seq", "local_time", "wmid"
        )
        ticks = union_with_context(new_ticks, store, days)
        contract_stats = GroupStats.measure(ticks, CONTRACT_DAY_KEY)
        ticks_with_clock = materialize(
            scan(ticks, CONTRACT_DAY_KEY, ["seq"], contract_stats)
            .running(clock=highest("local_time"), opening=earliest("wmid"))
            .rows.withColumn("level", col("wmid") / col("opening"))
        )
        return {
            "moves": append(
                cluster_for_write(_past_moves(ticks_with_clock, contract_stats))
            ),
            "context": replace_context(
                _prune_context(ticks_with_clock).select(*new_ticks.columns), days
            ),
        }

    return start_stream(feed, output, transform_batch, interval)


def start_implied_vol(
    feed: DataFrame, output: str, instruments: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each live option tick's implied volatility to the `vols` table.

    The day's volumes are not known yet, so the underlying is the index future that expires next.
    """

    def transform_batch(batch_df: DataFrame, store: Store) -> dict[str, TableChange]:
        days = distinct_days(batch_df)
        new_quotes = (
            batch_df.join(_nearest_futures(instruments, days), CONTRACT_DAY_KEY)
            .select("file_date", "seq", future_price().alias("price"))
            .dropna()
        )
        quotes = union_with_context(new_quotes, store, days)
        options = live_options(with_terms(batch_df, instruments))
        with_underlying = (
            scan(
                options.unionByName(quotes, allowMissingColumns=True),
                ["file_date"],
                ["seq"],
            )
            .running(und=previous("price"))
            .rows.filter(col("price").isNull())
        )
        return {
            "vols": append(
                with_raw_vol(with_underlying).select(
                    "seq", *CONTRACT_DAY_KEY, "und", "raw_vol"
                )
            ),
            "context": replace_context(
                top_rows(quotes, ["file_date"], col("seq")), days
            ),
        }

    return start_stream(feed, output, transform_batch, interval)


def _past_moves(ticks_with_clock: DataFrame, contract_stats: GroupStats) -> DataFrame:
    lookups = {
        move_name(ms): Lookup("level", ms * MILLISECOND) for ms in PAST_OFFSETS_MS
    }
    levels = asof_join(
        ticks_with_clock.filter("is_new").select(
            "seq", *CONTRACT_DAY_KEY, "clock", "level"
        ),
        contract_stats.share(
            get_last_per_timestamp(
                ticks_with_clock, [*CONTRACT_DAY_KEY, "clock"], ["level"]
            )
        ),
        contract_stats,
        time="clock",
        lookups=lookups,
        probe_id="seq",
    )
    return levels.withColumns({name: col(name) - col("level") for name in lookups})


def _prune_context(ticks_with_clock: DataFrame) -> DataFrame:
    """Keep each contract's first and last tick per `clock` value.

    Ticks older than the longest lookback are treated as a single group.
    """
    end_times = materialize_lookup(
        ticks_with_clock.groupBy(*CONTRACT_DAY_KEY).agg(F.max("clock").alias("end"))
    )
    ticks = ticks_with_clock.join(end_times, CONTRACT_DAY_KEY).withColumns(
        {
            "local_time": col("clock"),
            "instant": greatest("clock", shift_time("end", _LOOKBACK)),
        }
    )
    return top_rows(
        ticks, [*CONTRACT_DAY_KEY, "instant"], bitwise_not("seq"), col("seq")
    )


def _nearest_futures(instruments: DataFrame, days: Sequence[date]) -> DataFrame:
    return materialize_daily_lookup(
        instruments.filter(col("instrument_class") == INDEX_FUTURE)
        .withColumn("file_date", explode(lit(list(days)).cast("array<date>")))
        .filter(col("expiry") >= col("file_date"))
        .groupBy("file_date")
        .agg(F.min(struct("expiry", "symbol"))["symbol"].alias("symbol"))
    )
