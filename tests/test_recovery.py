"""Tests for filling gaps in a primary capture from a backup, checked against an in-memory merge."""

import random
from math import inf

from tests.builders import DAY, NEXT_DAY, at, rows, make_tick, make_ticks_df
from tickframe import cli
from tickframe.quality.recovery import BACKUP, PRIMARY, fill_gaps
from tickframe.sources.store import Store


def test_fill_gaps_matches_in_memory_merge_order(spark, whole_or_cut):
    rng = random.Random(1)

    def generate_capture(symbols: str, count: int) -> list[tuple]:
        """Generate (second, symbol, message_id) ticks with ties, duplicates and late records."""
        seconds = sorted(rng.choices(range(0, 3000, 10), k=count))
        seconds = (second - rng.choice([0, 0, 0, 90]) for second in seconds)
        return [(second, rng.choice(symbols), rng.randrange(500)) for second in seconds]

    def to_df(ticks: list[tuple]):
        records = [
            make_tick(*args, exchange_time=None, turnover=float(message_id))
            for *args, message_id in ticks
        ]
        return make_ticks_df(spark, records)

    primary = generate_capture("aaab", 150)
    backup = generate_capture("aabc", 200)
    merged = [
        (position, 1, 0, PRIMARY, position + 1) for position in range(len(primary))
    ]
    for seq, (second, symbol, message_id) in enumerate(backup, 1):
        symbol_ticks = [row for row in primary if row[1] == symbol]
        gap_start = max(
            (row[0] for row in symbol_ticks if row[0] <= second), default=-inf
        )
        gap_end = min((row[0] for row in symbol_ticks if row[0] >= second), default=inf)
        if gap_end - gap_start >= 60 and all(
            row[2] != message_id for row in symbol_ticks
        ):
            later_positions = (
                position for position, row in enumerate(primary) if row[0] > second
            )
            merged.append((next(later_positions, inf), 0, second, BACKUP, seq))

    assert 50 < len(merged) - len(primary) < 170
    assert rows(
        fill_gaps(to_df(primary), to_df(backup)), "seq", "origin", "source_seq"
    ) == [(seq, *entry[3:]) for seq, entry in enumerate(sorted(merged), 1)]


def test_fill_gaps_returns_other_capture_when_one_is_empty(spark):
    ticks_df = make_ticks_df(spark, [make_tick(0, seq=7)])
    assert rows(fill_gaps(ticks_df, ticks_df.limit(0)), "seq", "origin") == [
        (7, PRIMARY)
    ]
    assert rows(fill_gaps(ticks_df.limit(0), ticks_df), "seq", "origin") == [
        (1, BACKUP)
    ]


def test_cli_fill_gaps_skips_duplicates_and_preserves_complete_days(spark, tmp_path):
    first, missing, last = (
        make_tick(second, turnover=float(second)) for second in (0, 50, 100)
    )
    complete_day_tick = first | {"file_date": NEXT_DAY}
    make_ticks_df(spark, [first, last, complete_day_tick]).write.parquet(
        f"{tmp_path}/primary"
    )
    backup = [first | {"local_time": at(0.002)}, missing, last, complete_day_tick]
    make_ticks_df(spark, backup).write.parquet(f"{tmp_path}/backup")
    cli.main(
        [
            "fill-gaps",
            *(f"{tmp_path}/{name}" for name in ("primary", "backup", "filled")),
        ]
    )
    store = Store(spark, f"{tmp_path}/filled")
    assert store.finished_days == {DAY, NEXT_DAY}
    assert rows(store.read("ticks"), "file_date", "seq", "local_time", "origin") == [
        (DAY, 1, at(0), PRIMARY),
        (DAY, 2, at(50), BACKUP),
        (DAY, 3, at(100), PRIMARY),
        (NEXT_DAY, 3, at(0), PRIMARY),
    ]
