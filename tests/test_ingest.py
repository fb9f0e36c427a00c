"""Test ingestion of capture folders. All dumps, including the corrupt ones, are synthetic."""

import gzip

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    HEADER,
    at,
    make_dump_line,
    rows,
)
from tickframe.plans import ingest
from tickframe.sources.archive import restore_captures
from tickframe.sources.tables import SCHEMAS, from_rows

VALID_LINES = [HEADER, make_dump_line(0), make_dump_line(1)]


def make_dump_tables(spark, files: list[tuple], raw_lines: list[str]):
    """Build the `dump_files` and `dump_lines` tables, assigning all lines to dump 1."""
    line_rows = [(index * index, 1, text) for index, text in enumerate(raw_lines)]
    return (
        from_rows(spark, files, SCHEMAS["dump_files"]),
        from_rows(spark, line_rows, SCHEMAS["dump_lines"]),
    )


@pytest.fixture
def source(tmp_path):
    return tmp_path / "captures"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "stores"


def test_invalid_lines_are_quarantined_with_reason(spark, output):
    raw_lines = ["1 1 a", "", "1 1 a b", "1 1", "x 1 a"]
    files = [(1, "futures", "tmp", True, "local_time exchange_time symbol")]
    store = ingest.validate_dumps(*make_dump_tables(spark, files, raw_lines), output)
    assert rows(store.read("bad_lines"), "position", "reason", "line_text") == [
        (2, "surplus_fields", "1 1 a b"),
        (3, "no_symbol", "1 1"),
        (4, "bad_local_time", "x 1 a"),
    ]


@pytest.mark.parametrize("has_concat", [True, False])
def test_large_flat_dump_is_written_in_parallel_when_concat_is_supported(
    spark, tmp_path, source, monkeypatch, has_concat
):
    task_ids = set()
    original_write = DataFrameWriter.text

    def write_and_record_tasks(writer, path):
        original_write(writer, path)
        task_ids.update(
            file.name.split("-")[1] for file in source.rglob("piece=1_*/part-*")
        )

    monkeypatch.setattr(DataFrameWriter, "text", write_and_record_tasks)
    # Mount the same directory through ViewFs, which does not support concat.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.flat.link./d", tmp_path.as_uri()
    )
    target = source if has_concat else f"viewfs://flat/d/{source.name}"
    raw_lines = [make_dump_line(second) for second in range(80_000)]
    files = [
        (1, "futures", "20170301", True, HEADER),
        (2, "futures", "20170302", True, HEADER),
    ]
    restore_captures(
        *make_dump_tables(spark, files, raw_lines), target, tmp_path / "markers"
    )
    assert len(task_ids) > 1 if has_concat else len(task_ids) == 1
    assert {
        file.name: file.read_text().splitlines() for file in source.glob("[!.]*")
    } == {
        "20170301.csv": [HEADER, *raw_lines],
        "20170302.csv": [HEADER],
    }


def test_missing_source_raises_file_not_found(spark, source, output):
    with pytest.raises(FileNotFoundError):
        ingest.ingest_futures(spark, source, output)
