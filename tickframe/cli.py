"""Command-line interface: `python -m tickframe <job> ...`, or the same arguments to `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickframe.futures import queries as futures_queries
from tickframe.markets import BONDS, FUTURES, OPTIONS
from tickframe.models import queries as model_queries
from tickframe.options import queries as option_queries
from tickframe.plans import futures_jobs, ingest, maintenance, nightly, option_jobs
from tickframe.plans import queries as job_queries
from tickframe.quality import queries as quality_queries
from tickframe.quality.audit import union_markets
from tickframe.quality.recovery import write_filled_ticks
from tickframe.quality.redelivery import write_tick_diff
from tickframe.session import build_session
from tickframe.sources.store import Store
from tickframe.sources.tables import SCHEMAS, default_specs
from tickframe.streaming import queries as stream_queries
from tickframe.streaming import jumps, signals, silence, spells, views
from tickframe.streaming.feeds import read_tick_stream
from tickframe.streaming.ingest import start_ingest

_QUERY_MODULES = (
    job_queries,
    futures_queries,
    option_queries,
    quality_queries,
    model_queries,
    stream_queries,
)

_DATASETS = {dataset.name: dataset for dataset in (FUTURES, OPTIONS, BONDS)}

_STREAMS = {
    "clean-ticks": views.start_clean_ticks,
    "minute-bars": views.start_minute_bars,
    "sessions": views.start_sessions,
    "latest-quotes": views.start_latest_quotes,
    "price-jumps": jumps.start_price_jumps,
    "jump-outcomes": jumps.start_jump_outcomes,
    "past-moves": signals.start_past_moves,
    "implied-vol": signals.start_implied_vol,
    "silence-alerts": silence.start_silence_alerts,
    "trading-spells": spells.start_trading_spells,
}

# Every argument is passed to its job under the same name.
_ARGUMENTS = {
    "source": {
        "help": "folder with a capture folder or a flat YYYYMMDD.csv file per day"
    },
    "tick_store": {"help": "a tick store, or a Parquet table of ticks"},
    "old": {"help": "a futures tick store or table before a redelivery"},
    "new": {"help": "the same after it"},
    "primary": {"help": "a futures tick store or table that has gaps"},
    "backup": {"help": "another recorder's capture of the same market"},
    "panel_store": {"help": "output of the panels job"},
    "enriched": {"help": "output of the enrich-options job"},
    "store": {"help": "the output of any job"},
    "output": {"help": "folder to write to"},
    "lo": {"type": float, "help": "lower bound, exclusive"},
    "hi": {"type": float, "help": "upper bound, exclusive"},
    "view": {"choices": list(_STREAMS), "help": "what to compute from the feed"},
    "feed": {"help": "folder in which Parquet files of ticks arrive"},
    "name": {"help": "the query, as named in the README"},
    "tables": {"help": "folder of the input tables"},
    "--specs": {"help": "Parquet table of contract specifications (default: built in)"},
    "--instruments": {"help": "Parquet table of listed instruments"},
    "--dataset": {
        "choices": list(_DATASETS),
        "help": "whose ticks arrive (default: futures)",
    },
    "--interval": {
        "help": 'such as "1 minute" (default: work off what has arrived, then stop)'
    },
    "--finished": {"help": "Parquet table of days that were finished elsewhere"},
    "--first-date": {
        "type": date.fromisoformat,
        "help": "earliest day to load, as YYYYMMDD",
    },
    "--mode": {
        "choices": list(ingest.OPTION_MODES),
        "help": "which instruments to keep",
    },
    "--lo": {"type": float, "help": "lower bound of the ask band"},
    "--hi": {"type": float, "help": "upper bound of the ask band"},
    "--rebuild": {
        "action": argparse.BooleanOptionalAction,
        "help": "redo finished days too",
    },
    "--redo": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "days to derive again",
    },
    "--metadata": {
        "help": "folder of the day folders with the markers (default: the source)"
    },
    "--reload": {
        "choices": ["none", "changed", "all"],
        "help": "which stored days to replace",
    },
    "--repair-times": {
        "action": "store_true",
        "help": "make receive times strictly increase",
    },
    "--rollover-tolerance": {
        "type": int,
        "help": "microseconds a stamp may precede the opening",
    },
    "--null-past-end": {
        "action": "store_true",
        "help": "blank prices beyond a session's end",
    },
    "--sessions": {
        "type": int,
        "help": "how many of each day's sessions give features",
    },
    "--min-volume": {
        "type": int,
        "help": "daily lots above which a contract is active",
    },
    "--tick-of": {
        "choices": ["trigger", "responder"],
        "help": "whose price steps count a move",
    },
    "--buckets": {
        "type": int,
        "help": "number of buckets (default: by the table's size)",
    },
    "--patience": {
        "type": int,
        "help": "microseconds of silence that alerts and spells allow",
    },
    "--file-bytes": {"type": int, "help": "target size of a data file"},
    "--output": {
        "help": "new folder for the result as Parquet (default: show the first rows)"
    },
}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `queries` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run one query on a folder of input tables."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"no query is called {name!r}; there are: {', '.join(queries)}"
        )
    result = queries[name](spark, tables)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def watch(
    spark: SparkSession,
    source: str,
    output: str,
    dataset: str = FUTURES.name,
    **options,
) -> None:
    """Load capture folders into a tick store as they arrive."""
    start_ingest(
        spark, source, output, _DATASETS[dataset], **options
    ).awaitTermination()


def stream(
    spark: SparkSession,
    view: str,
    feed: str,
    output: str,
    dataset: str = FUTURES.name,
    **options,
) -> None:
    """Keep a table up to date from a live feed of ticks."""
    start_job = _STREAMS[view]
    dataset_config = _DATASETS[dataset]
    ticks = read_tick_stream(
        spark,
        feed,
        SCHEMAS["futures_ticks" if dataset_config is FUTURES else "option_ticks"],
    )
    arguments = _with_default_specs(spark, start_job, options)
    start_job(
        union_markets({dataset_config.market: ticks}), output, **arguments
    ).awaitTermination()


_INGEST_FLAGS = "--first-date --finished --reload --repair-times"
_PANEL_FLAGS = "--rollover-tolerance --null-past-end"
_JUMP_FLAGS = "--min-volume --tick-of"
_REPROCESS_FLAGS = "--rebuild --redo"

_JOBS: dict[str, tuple[Callable, str]] = {
    "ingest-futures": (
        ingest.ingest_futures,
        f"source output --metadata {_INGEST_FLAGS}",
    ),
    "ingest-options": (
        ingest.ingest_options,
        f"source output --instruments --mode {_INGEST_FLAGS}",
    ),
    "reload-futures": (ingest.reload_futures, "source output --first-date"),
    "panels": (
        futures_jobs.write_panels,
        f"tick_store output --specs {_REPROCESS_FLAGS} {_PANEL_FLAGS}",
    ),
    "features": (
        futures_jobs.write_features,
        f"panel_store output --specs {_REPROCESS_FLAGS} --sessions",
    ),
    "jump-report": (
        futures_jobs.write_jump_report,
        f"tick_store output --specs {_REPROCESS_FLAGS} {_JUMP_FLAGS}",
    ),
    "trigger-responses": (
        futures_jobs.write_trigger_responses,
        f"tick_store output --specs {_REPROCESS_FLAGS} {_JUMP_FLAGS}",
    ),
    "bucket-ticks": (
        futures_jobs.write_contract_buckets,
        "tick_store output --buckets",
    ),
    "diff": (write_tick_diff, "old new output"),
    "fill-gaps": (write_filled_ticks, "primary backup output"),
    "symbol-series": (futures_jobs.write_symbol_series, "tick_store output --specs"),
    "enrich-options": (
        option_jobs.write_enriched_options,
        f"tick_store output --instruments {_REPROCESS_FLAGS}",
    ),
    "price-band": (
        option_jobs.write_price_band,
        f"enriched output lo hi {_REPROCESS_FLAGS}",
    ),
    "delta-band": (
        option_jobs.write_delta_band,
        f"enriched output lo hi {_REPROCESS_FLAGS}",
    ),
    "nightly-futures": (
        nightly.run_futures,
        f"source output --specs --metadata {_INGEST_FLAGS} --redo {_PANEL_FLAGS} --sessions {_JUMP_FLAGS}",
    ),
    "nightly-options": (
        nightly.run_options,
        f"source output --instruments --mode --lo --hi {_INGEST_FLAGS} --redo",
    ),
    "maintain": (maintenance.maintain_store, "store --file-bytes"),
    "watch": (
        watch,
        "source output --dataset --instruments --finished --repair-times --interval",
    ),
    "stream": (
        stream,
        "view feed output --dataset --specs --instruments --interval --patience",
    ),
    "query": (run_query, "name tables --output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    job, _ = _JOBS[arguments.pop("job")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickframe").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    for table in arguments.keys() & {"specs", "instruments", "finished"}:
        arguments[table] = spark.read.parquet(arguments[table])
    result = job(spark, **_with_default_specs(spark, job, arguments))
    if isinstance(result, Store):
        print(
            f"{result.root}: {len(result.finished_days)} days in {', '.join(result.tables)}"
        )
    elif isinstance(result, DataFrame):
        result.orderBy("file_date", ascending=False).show()


def _with_default_specs(spark: SparkSession, job: Callable, arguments: dict) -> dict:
    return (
        {"specs": default_specs(spark), **arguments}
        if _requires_parameter(job, "specs")
        else arguments
    )


def _requires_parameter(job: Callable, name: str) -> bool:
    parameter = inspect.signature(job).parameters.get(name)
    return parameter is not None and parameter.default is parameter.empty


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickframe", description="Tick-data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (job, argument_names) in _JOBS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for argument in argument_names.split():
            option = subparser.add_argument(argument, **_ARGUMENTS[argument])
            option.required |= argument == "--instruments" and _requires_parameter(
                job, "instruments"
            )
    return parser
