"""The option analytics pipeline, structured so that each expensive stage is computed once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from tickframe.operators.asof import Lookup, asof_join
from tickframe.operators.blocks import BlockPlan, GroupStats, plan_blocks
from tickframe.options import chain, pricing, smile
from tickframe.sources.tables import from_rows, read_tables
from tickframe.workspace import materialize_lookup, materialize

ENRICHED_COLUMNS = [
    *chain.FRONT_COLUMNS,
    "theo_bid",
    "theo_ask",
    "delta",
    "vega",
    "raw_vol",
    *pricing.IMPLIED_COLUMNS,
]

# Each smile is about 400 bytes.
_MAX_BROADCAST_SMILES = 200_000


class OptionMarket:
    """Lazily built pipeline stages from raw ticks to enriched front-month ticks.

    Days are independent, so `ticks` may contain any set of complete days.
    """

    def __init__(self, ticks: DataFrame, instruments: DataFrame):
        self.ticks, self.instruments = ticks, instruments
        self.listed = chain.with_terms(ticks, instruments)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> OptionMarket:
        """Load the market from the input tables in `folder`."""
        return cls(*read_tables(spark, folder, "option_ticks", "instruments"))

    @cached_property
    def _summaries(self) -> list[Row]:
        return chain.summarize_days(
            self.ticks, self.instruments
        ).collect()  # one row per day

    def _by_day(self, column: str, data_type: str) -> DataFrame:
        rows = [(summary.file_date, summary[column]) for summary in self._summaries]
        schema = f"file_date date, {column} {data_type}"
        return broadcast(from_rows(self.ticks.sparkSession, rows, schema))

    @cached_property
    def days(self) -> GroupStats:
        counts = [summary.ticks for summary in self._summaries]
        return GroupStats.of_size(
            self.ticks.sparkSession, ["file_date"], max([0, *counts]), sum(counts)
        )

    @cached_property
    def file_blocks(self) -> BlockPlan:
        """Plan for splitting large days into `seq` ranges."""
        return plan_blocks(self.ticks, ["file_date"], ["seq"], self.days)

    @cached_property
    def live(self) -> DataFrame:
        """Ticks for unexpired options."""
        return chain.live_options(self.listed)

    @cached_property
    def front(self) -> DataFrame:
        """Ticks for each day's nearest expiry."""
        expiries = self._by_day("expiry", "date")
        return self.live.join(expiries, ["file_date", "expiry"]).select(
            *self.live.columns
        )

    @cached_property
    def underlying_symbols(self) -> DataFrame:
        return self._by_day("und_symbol", "string")

    @cached_property
    def underlying_ticks(self) -> DataFrame:
        """Ticks for each day's highest-volume index future."""
        symbols = self.underlying_symbols.withColumnRenamed("und_symbol", "symbol")
        return self.ticks.join(symbols, ["file_date", "symbol"], "left_semi")

    @cached_property
    def underlying_quotes(self) -> DataFrame:
        """The underlying's last valid quote per timestamp."""
        return self.days.share(chain.underlying_quotes(self.underlying_ticks))

    def with_underlying(
        self,
        options: DataFrame,
        lookups: Mapping[str, Lookup] | None = None,
        id_col: str = "seq",
    ) -> DataFrame:
        """As-of join option ticks to the underlying's prevailing quote, or to custom `lookups`."""
        return asof_join(
            options,
            self.underlying_quotes,
            self.days,
            time="local_time",
            lookups=lookups
            or {name: Lookup(name) for name in chain.UNDERLYING_COLUMNS},
            probe_id=id_col,
        )

    def with_vols(self, options: DataFrame) -> DataFrame:
        """Add the underlying's quote, `mid` and `raw_vol` to unexpired option ticks."""
        return smile.with_raw_vol(self.with_underlying(options))

    def underlying_table(self, options: DataFrame) -> DataFrame:
        """Return the underlying's symbol and quote per tick, given `with_underlying` output."""
        return options.join(self.underlying_symbols, "file_date", "left").select(
            "seq",
            "file_date",
            "symbol",
            "local_time",
            "und_symbol",
            *chain.UNDERLYING_COLUMNS,
        )

    @cached_property
    def solved(self) -> DataFrame:
        """Front-month ticks with implied volatilities from `with_vols`, checkpointed."""
        return materialize(self.with_vols(self.front))

    @cached_property
    def smiles(self) -> DataFrame:
        """Per-minute input points and fitted smiles, checkpointed."""
        return materialize(smile.fit_smiles(smile.build_snapshots(self.solved)))

    @cached_property
    def on_smile(self) -> DataFrame:
        """The `solved` ticks with volatility interpolated from the last completed smile."""
        smile_lookup = materialize_lookup(
            smile.prevailing_smiles(self.smiles), _MAX_BROADCAST_SMILES
        )
        return smile.with_smile_vol(self.solved, smile_lookup)

    @cached_property
    def implied(self) -> DataFrame:
        """Front-month ticks with greeks and implied futures quotes."""
        return pricing.with_implied_future(pricing.with_greeks(self.on_smile))

    @cached_property
    def enriched(self) -> DataFrame:
        """Front-month ticks with all eleven analytics columns."""
        return pricing.with_theo_quotes(self.implied).select(*ENRICHED_COLUMNS)
