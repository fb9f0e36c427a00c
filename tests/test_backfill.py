"""Tests for redelivered dumps, backfills and store compaction. All dumps are synthetic."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.builders import (
    DAY,
    HEADER,
    NEXT_DAY,
    make_dump_line,
    rows,
    make_tick,
    make_ticks_df,
)
from tests.compare import assert_same_rows, run_sql
from tickframe import cli
from tickframe.definitions import build_sql_definition
from tickframe.plans import queries
from tickframe.plans.ingest import import_ticks
from tickframe.plans.maintenance import maintain_store
from tickframe.sources.files import HadoopFolder
from tickframe.sources.store import Store, append

THIRD_DAY = date(2017, 3, 3)


def make_rising_price_lines(count: int) -> list[str]:
    return [
        HEADER,
        *(make_dump_line(second, bid=100 + 5 * second) for second in range(count)),
    ]


def list_partition_files(root: Path, day: date | str = "*") -> set[Path]:
    return set(root.glob(f"**/file_date={day}/**/*.parquet"))


def test_direct_parquet_read_returns_current_rows_after_maintenance(
    spark, tmp_path, monkeypatch
):
    for second, add in enumerate([False, False, True]):
        import_ticks(
            make_ticks_df(spark, [make_tick(second, seq=second)]), tmp_path, add=add
        )
    store = import_ticks(
        make_ticks_df(spark, [make_tick(0, seq=9, file_date=NEXT_DAY)]), tmp_path
    )
    root = Path(store.root)
    versions = store.versions("ticks")
    next_day_files = list_partition_files(root, NEXT_DAY)
    (root / "ticks/notes").mkdir()
    original_move_in = HadoopFolder.move_in

    def fail_before_retiring(folder: HadoopFolder, source: str, name: str) -> None:
        if folder.path.endswith(".retired"):
            raise InterruptedError
        original_move_in(folder, source, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFolder, "move_in", fail_before_retiring)
        maintain_store(spark, root)
    assert rows(Store(spark, root).read("ticks"), "seq") == [(1,), (2,), (9,)]

    cli.main(["maintain", str(root)])
    assert rows(spark.read.parquet(f"{root}/ticks"), "seq") == [(1,), (2,), (9,)]
    assert (
        len(list_partition_files(root, DAY)) == 1
        and list_partition_files(root, NEXT_DAY) == next_day_files
    )
    assert (
        Store(spark, root).versions("ticks") == versions
        and (root / "ticks/notes").exists()
    )
    assert len(list(Path(f"{root}.retired").rglob("*.parquet"))) == 3
    compacted_paths = set(root.rglob("*"))
    maintain_store(spark, root)
    assert set(root.rglob("*")) == compacted_paths


def test_large_partition_is_compacted_to_target_file_size(spark, tmp_path):
    df = spark.range(0, 40_000, 1, 40).select(
        lit(DAY).alias("file_date"), xxhash64("id")
    )
    Store(spark, tmp_path / "s").commit({"t": append(df.toDF("file_date", "value"))})
    assert (
        maintain_store(spark, tmp_path / "s", 100_000).read("t").distinct().count()
        == 40_000
    )
    sizes = [file.stat().st_size for file in list_partition_files(tmp_path / "s")]
    assert len(sizes) == 4 and max(sizes) <= 100_000


def test_sample_store_compacts_to_one_file_per_partition(spark, tables):
    result = queries.compact_tick_store(spark, tables)
    expected_sql = f"""
        SELECT file_date, count(*) AS ticks, count(DISTINCT symbol) AS symbols,
               min(seq) AS first_seq, max(seq) AS last_seq,
               coalesce(sum(lastsize), 0)::BIGINT AS lots
        FROM ({build_sql_definition("reload_futures_days")}) GROUP BY ALL
    """
    assert_same_rows(
        result.drop("files_before", "files_after").toArrow(),
        run_sql(tables, expected_sql),
    )
    files_before, files_after = zip(*rows(result, "files_before", "files_after"))
    assert set(files_after) == {1} and max(files_before) > 3
