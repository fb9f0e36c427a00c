"""Streaming jobs match their batch definitions regardless of batching, ordering or restarts."""

from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, pmod

from tests.builders import DAY, NEXT_DAY, rows, make_tick, make_ticks_df
from tests.compare import assert_matches_definition, assert_same_rows, run_sql
from tickframe.definitions import build_sql_definition
from tickframe.futures.contracts import deduplicate_messages
from tickframe.futures.jumps import run_jump_study
from tickframe.futures.microstructure import select_ohlc, minute_bars
from tickframe.plans.ingest import ingest_futures
from tickframe.quality.audit import read_both_markets
from tickframe.sources.store import Store, append
from tickframe.sources.tables import read_tables, read_ticks
from tickframe.streaming import feeds, jumps, signals, silence, spells, views
from tickframe.streaming.sink import start_stream


@pytest.fixture
def ticks(spark, awkward_tables):
    return read_ticks(spark, awkward_tables)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a streaming job with one micro-batch per value of a batch ID column.

    The job fails after committing its second batch to the store but before Spark checkpoints it,
    so that batch is replayed.
    """
    commit = Store.commit

    def commit_then_fail(store, changes, **options):
        commit(store, changes, **options)
        raise InterruptedError

    def run(start_job, input_df, batch_id, *static_dfs) -> Store:
        for batch in range(3):
            input_df.filter(batch_id == batch).write.parquet(f"{tmp_path}/feed/{batch}")
            feed = feeds.read_tick_stream(spark, tmp_path / "feed", input_df.schema)
            if batch == 1:
                monkeypatch.setattr(Store, "commit", commit_then_fail)
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    start_job(feed, f"{tmp_path}/out", *static_dfs).awaitTermination()
                monkeypatch.undo()
            start_job(feed, f"{tmp_path}/out", *static_dfs).awaitTermination()
        return Store(spark, tmp_path / "out")

    return run


def ordered_batch_id():
    """Assign ticks to three batches, each holding a contiguous `seq` range of every day."""
    return (col("seq") > 200).cast("int") + (col("seq") > 650).cast("int")


def shuffled_batch_id():
    return pmod(F.hash("seq"), lit(3))


def test_clean_ticks(run, ticks, specs, awkward_tables):
    store = run(views.start_clean_ticks, ticks, ordered_batch_id(), specs)
    assert_matches_definition(store.read("ticks"), awkward_tables, "stream_clean_ticks")


def test_deduplicates_arbitrarily_old_days(spark, run, specs):
    old_date = DAY - timedelta(200)
    originals = [
        make_tick(0, file_date=old_date, turnover=None),
        make_tick(0, file_date=old_date, exchange_time=None),
    ]
    duplicates = [
        {**row, "local_time": row["local_time"] + timedelta(hours=9)}
        for row in originals
    ]
    originals[1]["turnover"] = duplicates[1]["turnover"] = 7.0
    input_df = make_ticks_df(
        spark,
        [
            make_tick(0),
            make_tick(1),
            *originals,
            *duplicates,
            make_tick(2, file_date=old_date),
        ],
    )
    batch_id = least(floor((col("seq") - 1) / 2), lit(2))
    actual = rows(
        run(views.start_clean_ticks, input_df, batch_id, specs).read("ticks"), "seq"
    )
    assert (
        actual
        == rows(deduplicate_messages(input_df), "seq")
        == [(1,), (2,), (3,), (4,), (7,)]
    )


def test_price_jumps(run, ticks, awkward_tables, cut_groups):
    store = run(jumps.start_price_jumps, ticks, ordered_batch_id())
    assert_matches_definition(store.read("jumps"), awkward_tables, "stream_price_jumps")
    assert max(
        rows(store.read("context").groupBy("file_date", "symbol").count(), "count")
    ) == (2,)


def test_jump_outcomes(run, ticks, specs, awkward_tables):
    outcomes = run(jumps.start_jump_outcomes, ticks, ordered_batch_id(), specs).read(
        "outcomes"
    )
    result = outcomes.select(
        "event_seq", "file_date", "symbol", "offset_ms", "move_ticks"
    )
    assert_matches_definition(result, awkward_tables, "stream_jump_outcomes")


def test_past_moves(run, ticks, specs, awkward_tables):
    store = run(signals.start_past_moves, ticks, ordered_batch_id(), specs)
    assert_matches_definition(store.read("moves"), awkward_tables, "stream_past_moves")
    assert store.read("context").count() < store.read("moves").count() / 2


def test_implied_vol(spark, run, awkward_tables):
    input_df, instruments = read_tables(
        spark, awkward_tables, "option_ticks", "instruments"
    )
    store = run(signals.start_implied_vol, input_df, ordered_batch_id(), instruments)
    assert_matches_definition(store.read("vols"), awkward_tables, "stream_implied_vol")


def test_late_ticks_correct_bars(run, ticks, specs, awkward_tables):
    bars = run(views.start_minute_bars, ticks, shuffled_batch_id(), specs).read("bars")
    assert_matches_definition(
        select_ohlc(bars, "top_volume"), awkward_tables, "stream_minute_bars"
    )


def test_late_ticks_merge_sessions(run, ticks, awkward_tables):
    store = run(views.start_sessions, ticks, shuffled_batch_id())
    assert_matches_definition(store.read("sessions"), awkward_tables, "stream_sessions")


def test_late_quote_does_not_overwrite_newer_quote(spark, run, awkward_tables):
    store = run(
        views.start_latest_quotes,
        read_both_markets(spark, awkward_tables),
        shuffled_batch_id(),
    )
    assert_matches_definition(
        store.read("quotes"), awkward_tables, "stream_latest_quotes"
    )


def test_silence_alerts_and_late_ticks(run, ticks, awkward_tables, cut_groups):
    store = run(silence.start_silence_alerts, ticks, ordered_batch_id())
    alerts = store.read("alerts").select(*silence.ALERT_COLUMNS)
    assert_matches_definition(alerts, awkward_tables, "stream_silence_alerts")
    late_ticks_sql = (
        f"FROM ({build_sql_definition('clocked_ticks')}) WHERE local_time < clock"
    )
    assert_same_rows(
        store.read("late").toArrow(), run_sql(awkward_tables, late_ticks_sql)
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Append ticks to the feed and restart the job to process them."""
    delivered_ticks = []

    def deliver(start_job, *ticks: dict) -> Store:
        batch_df = make_ticks_df(spark, [*delivered_ticks, *ticks]).filter(
            col("seq") > len(delivered_ticks)
        )
        batch_df.write.parquet(f"{tmp_path}/feed/{len(delivered_ticks)}")
        delivered_ticks.extend(ticks)
        feed = feeds.read_tick_stream(spark, tmp_path / "feed", batch_df.schema)
        start_job(feed, tmp_path / "out").awaitTermination()
        return Store(spark, tmp_path / "out")

    return deliver


def test_alert_is_emitted_before_contract_resumes(deliver):
    def get_alerts_after(*ticks: dict) -> list[tuple]:
        alerts = deliver(silence.start_silence_alerts, *ticks).read("alerts")
        return rows(alerts, "symbol", "last_seq", "alert_seq", "resumed_seq")

    assert (
        get_alerts_after(
            make_tick(0, "cu"), make_tick(59.999999), make_tick(900, file_date=NEXT_DAY)
        )
        == []
    )
    assert get_alerts_after(make_tick(60), make_tick(61)) == [("cu", 1, 4, None)]
    assert get_alerts_after(make_tick(62), make_tick(5, "cu")) == [("cu", 1, 4, 7)]


def test_activity_sessions_handle_out_of_order_ticks(run, ticks, awkward_tables):
    store = run(spells.start_trading_spells, ticks, shuffled_batch_id())
    assert_matches_definition(
        spells.read_activity_sessions(store), awkward_tables, "stream_trading_spells"
    )


def test_timer_closes_activity_session_and_late_tick_reopens_it(spark, deliver):
    def get_state_after(*ticks: dict) -> tuple[list, list]:
        store = deliver(spells.start_trading_spells, *ticks)
        state = spark.read.format("statestore").load(f"{store.root}/_progress")
        return rows(store.read("spells"), "symbol", "stopped"), rows(
            state.select("key.symbol")
        )

    both_active = [("cu", False), ("rb", False)], [("cu",), ("rb",)]
    assert get_state_after(make_tick(0, "cu"), make_tick(1200, "rb")) == both_active
    assert get_state_after(make_tick(1200.001, "rb")) == (
        [("cu", True), ("rb", False)],
        [("rb",)],
    )
    assert get_state_after(make_tick(600, "cu")) == both_active


@pytest.fixture(scope="module")
def long_day(spark, tmp_path_factory) -> str:
    """Write a feed of 20 hourly files for one day; the last has a late tick from the first hour."""
    feed_dir = tmp_path_factory.mktemp("feed")
    ticks = [make_tick(900 * n, price=100 + 5 * (n % 2)) for n in range(80)] + [
        make_tick(904, price=101)
    ]
    input_df = make_ticks_df(spark, ticks).coalesce(1)
    for hour in range(20):
        in_hour = least(floor((col("seq") - 1) / 4), lit(19)) == hour
        input_df.filter(in_hour).write.parquet(f"{feed_dir}/hour={hour}")
    return str(feed_dir)


def measure_batch_row_io(start_job, output, monkeypatch) -> dict[str, list[int]]:
    """Run a job for up to 20 batches and count stored rows read or written per table and batch."""
    row_io = defaultdict(lambda: [0] * 20)
    original_read = Store.read

    def count_rows(files) -> int:
        return sum(
            pq.read_metadata(str(file).removeprefix("file:")).num_rows for file in files
        )

    def counting_read(store, table, days=None):
        stored_df = original_read(store, table, days)
        row_io[table][store.last_batch + 1] += count_rows(stored_df.inputFiles())
        return stored_df

    with monkeypatch.context() as patch:
        patch.setattr(Store, "read", counting_read)
        start_job().awaitTermination()
    for batch in range(20):
        for file in output.glob(f"*/write=*-batch{batch}/**/*.parquet"):
            row_io[file.relative_to(output).parts[0]][batch] += count_rows([file])
    return row_io


@pytest.mark.parametrize("view", ["ticks", "bars", "outcomes"])
def test_batch_io_is_limited_to_affected_data(
    spark, specs, long_day, tmp_path, monkeypatch, view
):
    input_df = spark.read.parquet(long_day).drop("hour")
    start_job, build_expected = {
        "ticks": (views.start_clean_ticks, lambda: input_df.select("seq")),
        "bars": (
            views.start_minute_bars,
            lambda: select_ohlc(minute_bars(input_df, specs)),
        ),
        "outcomes": (
            jumps.start_jump_outcomes,
            lambda: run_jump_study(input_df, specs)
            .responses.filter("offset_ms > 0")
            .select("event_seq", "offset_ms", "move_ticks"),
        ),
    }[view]
    feed = feeds.read_tick_stream(spark, long_day, input_df.schema, 1)
    io_by_table = measure_batch_row_io(
        lambda: start_job(feed, tmp_path, specs), tmp_path, monkeypatch
    )
    # A batch reads and rewrites one closing price for each hour so far.
    assert io_by_table.pop("closes", [0] * 20)[:7] in ([0] * 7, [1, 3, 5, 7, 9, 11, 13])
    io_by_batch = list(map(sum, zip(*io_by_table.values())))
    # Batches 7 and 15 also compact earlier batches' files, and batch 19 has the very late tick.
    assert (
        len(
            {
                count
                for batch, count in enumerate(io_by_batch[3:19], 3)
                if batch % 8 != 7
            }
        )
        == 1
    )
    expected_df = build_expected()
    assert rows(Store(spark, tmp_path).read(view), *expected_df.columns) == rows(
        expected_df
    )


def test_batch_io_is_limited_to_current_hour(spark, specs, tmp_path, monkeypatch):
    input_df = make_ticks_df(spark, [make_tick(1200 * n) for n in range(7)]).coalesce(1)
    for seq in range(1, 8):
        input_df.filter(col("seq") == seq).write.parquet(f"{tmp_path}/feed/{seq}")
    feed = feeds.read_tick_stream(spark, tmp_path / "feed", input_df.schema, 1)
    output = tmp_path / "out"
    io_by_table = measure_batch_row_io(
        lambda: views.start_minute_bars(feed, output, specs), output, monkeypatch
    )
    assert {name: counts[:7] for name, counts in io_by_table.items()} == {
        "bars": [1, 3, 5, 1, 3, 5, 1]
    }


def test_stream_compacts_small_appends(spark, long_day, tmp_path):
    feed = feeds.read_tick_stream(spark, long_day, "seq bigint, file_date date", 1)
    start_stream(
        feed, tmp_path, lambda batch_df, _: {"t": append(batch_df)}, None
    ).awaitTermination()
    store = Store(spark, tmp_path)
    assert len(store.parts("t")) == 2 + 4
    assert rows(store.read("t"), "seq") == [(seq,) for seq in range(1, 82)]
