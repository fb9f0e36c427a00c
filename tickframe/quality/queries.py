"""Feed quality queries. Each takes a session and the folder that holds the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.quality import audit, drift, gaps, outliers
from tickframe.sources.tables import read_tables, read_ticks, read_ticks_and_specs


def tick_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid quotes, unknown symbols and out-of-order ticks for each stored day."""
    reference_tables = read_tables(spark, folder, "contract_specs", "instruments")
    return audit.quality_report(
        audit.read_both_markets(spark, folder), *reference_tables
    )


def repair_receive_times(spark: SparkSession, folder: str) -> DataFrame:
    """Repair receive times so that they are strictly increasing within each daily file."""
    return audit.repair_receive_times(audit.read_both_markets(spark, folder))


def latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily feed latency percentiles."""
    return audit.latency_quantiles(audit.read_both_markets(spark, folder))


def clock_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the recorder's daily clock offset and drift relative to the exchange."""
    return drift.clock_drift(audit.read_both_markets(spark, folder))


def shared_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping quote gaps between pairs of active contracts."""
    return gaps.overlapping_gaps(gaps.quote_gaps(read_ticks(spark, folder)))


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find spans where most active contracts had a quote gap, and count the ticks received in each."""
    return gaps.feed_outages(read_ticks(spark, folder))


def quote_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gap statistics and quote uptime per active contract, excluding feed outages."""
    return gaps.quote_uptime(read_ticks(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each priced futures tick's deviation from the rolling median and flag outliers."""
    return outliers.price_outliers(*read_ticks_and_specs(spark, folder))
