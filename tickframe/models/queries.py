"""Model queries. Each takes a SparkSession and the folder containing the input tables.

Model parameters are saved to `output`, which defaults to a new folder in the shared workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tickframe.futures.jumps import run_jump_study
from tickframe.futures.panels import build_session_prices
from tickframe.models import analogues, moves, smiles, surface, ticks
from tickframe.models.holdout import FittedModel, is_test_day
from tickframe.options.market import OptionMarket
from tickframe.sources.tables import read_ticks, read_ticks_and_specs
from tickframe.workspace import new_temp_path


def next_tick_direction(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that an active contract's next quote is higher, on the test days."""
    ticks_df = read_ticks(spark, folder)
    return _save_and_get_rows(
        ticks.next_tick_direction(ticks_df, is_test_day(ticks_df)), output
    )


def jump_impact_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the sensitivity of each product's subsequent move to jump size."""
    return ticks.estimate_jump_impact(
        run_jump_study(*read_ticks_and_specs(spark, folder)).responses
    )


def market_regimes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster the five-minute windows of all contracts into four regimes."""
    return _save_and_get_rows(
        ticks.market_regimes(*read_ticks_and_specs(spark, folder)), output
    )


def robust_smile_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an hourly quadratic smile that is robust to off-market prices."""
    market = OptionMarket.read(spark, folder)
    return smiles.robust_smile_fit(market.with_vols(market.front))


def arbitrage_free_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a volatility surface every 15 minutes, free of butterfly and calendar arbitrage."""
    market = OptionMarket.read(spark, folder)
    return surface.arbitrage_free_surface(market.with_vols(market.live))


def smile_factors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Decompose each fitted smile into three factor scores and a residual."""
    return _save_and_get_rows(
        smiles.smile_factors(OptionMarket.read(spark, folder).smiles), output
    )


def implied_signal_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the future's predicted and actual five-second move at option ticks on test days."""
    market = OptionMarket.read(spark, folder)
    return _save_and_get_rows(
        smiles.implied_signal_model(market, is_test_day(market.ticks)), output
    )


def _save_and_get_rows(model: FittedModel, output: str | None) -> DataFrame:
    return model.save(output or new_temp_path(model.rows.sparkSession, "model")).rows
