"""Restoring capture folders from dumps archived in the `dump_files` and `dump_lines` tables."""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from tickframe.markets import Dataset
from tickframe.operators.blocks import BLOCK, BlockPlan, plan_blocks
from tickframe.sources.captures import FLAT_SUFFIX, METADATA_FILE
from tickframe.sources.dumps import has_text
from tickframe.sources.files import HadoopFolder
from tickframe.sources.tables import read_tables
from tickframe.workspace import new_temp_path


def restore_source(
    spark: SparkSession, folder: str, dataset: Dataset, flat_metadata: str | None = None
) -> str:
    """Restore a dataset's captures from a folder of input tables and return their path."""
    files, lines = read_tables(spark, folder, "dump_files", "dump_lines")
    source = new_temp_path(spark, f"{dataset.market}-captures")
    restore_captures(
        files.filter(col("market") == dataset.market), lines, source, flat_metadata
    )
    return source


def restore_captures(
    files: DataFrame, lines: DataFrame, target: str, flat_metadata: str | None = None
) -> None:
    """Restore one market's archived dumps as capture folders under `target`.

    Each dump is written as one text file, or as consecutive chunks if it is too large for one task.
    If `flat_metadata` is set, the folders and marker files go there, and `target` gets one flat file
    per dump. Chunks are still sorted and written in parallel, then concatenated by the file system.
    Without concat support (e.g. S3), each flat file is written by one task, whose sort may spill.
    """
    target_dir = HadoopFolder(files.sparkSession, target)
    metadata_dir = HadoopFolder(files.sparkSession, flat_metadata or target)
    with target_dir.staging() as staging_dir:
        allow_split = not flat_metadata or staging_dir.can_join()
        _write_dump_chunks(
            files.filter(has_text("header_line")),
            lines,
            staging_dir / "dumps",
            allow_split,
        )

        folders = {}
        listing = files.select("file_id", "folder", "has_metadata")
        for (
            file_id,
            folder,
            has_metadata,
        ) in listing.collect():  # one row per capture folder
            folders[str(file_id)] = name = _sanitize_folder_name(folder)
            metadata_dir.make(name)
            if has_metadata:
                metadata_dir.create_text(f"{name}/{METADATA_FILE}", f"{folder}\n")
        chunks = defaultdict(list)
        for partition in staging_dir.names("dumps"):
            file_id, chunk_id = partition.removeprefix("piece=").split("_")
            [part_file] = staging_dir.names(f"dumps/{partition}")
            suffix = FLAT_SUFFIX if flat_metadata else f"/ticks-{chunk_id}.txt"
            chunks[file_id, suffix].append(f"dumps/{partition}/{part_file}")
        for (file_id, suffix), paths in chunks.items():
            target_dir.move_in(
                staging_dir / staging_dir.join(paths), folders[file_id] + suffix
            )


def _write_dump_chunks(
    files: DataFrame, lines: DataFrame, path: str, allow_split: bool
) -> None:
    """Write each dump chunk as a single file in the partition `piece=<file_id>_<chunk_id>`."""
    headers = files.select(
        "file_id",
        lit(-(2**63)).alias("line_id"),
        col("header_line").alias("line_text"),
        lit(False).alias("in_body"),
    )
    body = lines.join(files, "file_id", "left_semi").withColumn("in_body", lit(True))
    blocks = plan_blocks(lines, ["file_id"], ["line_id"])
    blocks = blocks if allow_split else BlockPlan(blocks.groups)
    chunk_key = format_string("%d_%06d", "file_id", BLOCK if blocks.split else lit(0))
    (
        blocks.gather(blocks.assign(headers.unionByName(body), "line_id"))
        .withColumn("piece", chunk_key)
        .sortWithinPartitions("piece", "in_body", "line_id")
        .select("piece", "line_text")
        .write.partitionBy("piece")
        .option("maxRecordsPerFile", 0)
        .text(path)
    )


def _sanitize_folder_name(folder: str) -> str:
    """Escape an archived folder name so that it is a single, safe path segment."""
    return quote(folder, safe=" ") if folder.strip(".") else f"%{folder}"
