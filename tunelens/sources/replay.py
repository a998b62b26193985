"""Replay archived tables as input files to run file-based jobs and streams on historical data.

No rows are added or modified; they are only restored to their original delivery format.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row

from tunelens.functions.times import FILE_DAY, LANDING_DAY
from tunelens.session import run_concurrently, shuffle_partitions
from tunelens.sources.storage import Storage

# Large files are restored in chunks to avoid skewed write tasks.
_MIN_CHUNK_LINES = 10_000
_MAX_CHUNK_LINES = 1_000_000
_CHUNKS_PER_PARTITION = 2


def restore_text_files(
    lines: DataFrame,
    folder: str,
    *,
    by_day: bool = False,
    lines_per_piece: int | None = None,
) -> None:
    """Write a line table to a new folder as .csv text files, preserving the original file order.

    With `by_day`, each file goes to the folder given by the YYYY/MM/DD prefix of its `file_path`,
    or to 0000/00/00 if it has none. In this mode a large file's chunks share one subfolder, so
    deliveries can still be counted.
    """
    lines_per_piece = lines_per_piece or _lines_per_chunk(lines)
    chunked = lines.selectExpr(
        "*", f"line_no DIV {lines_per_piece} AS piece_no"
    ).selectExpr("*", "concat(md5(file_path), '-', piece_no) AS piece")
    # Readers strip a file's leading byte order mark, so add a second one to preserve the line's.
    is_chunk_start = "row_number() OVER (PARTITION BY piece ORDER BY line_no) = 1"
    line_expr = rf"if({is_chunk_start} AND startswith(line, '\uFEFF'), '\uFEFF' || line, line) AS line"
    repartitioned = chunked.select("piece", "line_no", "line").repartition("piece")
    sorted_lines = repartitioned.selectExpr(
        "piece", "line_no", line_expr
    ).sortWithinPartitions("piece", "line_no")

    storage = Storage(lines.sparkSession, folder)
    with storage.publishing(folder) as staging, storage.scratch(staging) as chunks_dir:
        writer = sorted_lines.drop("line_no").write.option("maxRecordsPerFile", 0)
        writer.partitionBy("piece").text(chunks_dir)

        def move_chunk(move: tuple[str, str]) -> None:
            chunk_id, target_name = move
            (part,) = storage.names(f"{chunks_dir}/piece={chunk_id}")
            storage.move(
                f"{chunks_dir}/piece={chunk_id}/{part}", f"{staging}/{target_name}"
            )

        chunks = sorted(
            chunked.select("file_path", "piece_no", "piece").distinct().collect()
        )
        run_concurrently(
            lines.sparkSession, move_chunk, _restored_file_names(chunks, by_day)
        )


def deliver_in_batches(
    inputs: Mapping[str, DataFrame], folder: str, n_batches: int = 3
) -> Iterator[int]:
    """Deliver event and line tables as Parquet files to the input folders `folder`/<name>.

    Each iteration adds the next batch of delivery days to every input folder, so events arrive
    in landing order and no text file spans batches. At least one batch index is always yielded.
    """
    spark = next(iter(inputs.values())).sparkSession
    storage = Storage(spark, folder)
    with storage.scratch(folder) as staging:

        def stage_table(name: str) -> list[str]:
            df = inputs[name]
            dated = df.selectExpr("*", f"{_delivery_day_expr(df)} AS day")
            dated.write.parquet(f"{staging}/{name}", partitionBy="day")
            storage.make_folder(f"{folder}/{name}")
            return [
                entry.removeprefix("day=")
                for entry in storage.names(f"{staging}/{name}")
            ]

        days_by_table = dict(
            zip(inputs, run_concurrently(spark, stage_table, inputs), strict=True)
        )
        days = sorted(set().union(*days_by_table.values()))
        n_batches = max(1, min(n_batches, len(days)))
        for batch in range(n_batches):
            batch_days = set(
                days[
                    batch
                    * len(days)
                    // n_batches : (batch + 1)
                    * len(days)
                    // n_batches
                ]
            )
            for name, table_days in days_by_table.items():
                for day in sorted(batch_days.intersection(table_days)):
                    storage.move(
                        f"{staging}/{name}/day={day}", f"{folder}/{name}/{day}"
                    )
            yield batch


def _lines_per_chunk(lines: DataFrame) -> int:
    target_size = lines.count() // (
        _CHUNKS_PER_PARTITION * shuffle_partitions(lines.sparkSession)
    )
    return min(max(target_size, _MIN_CHUNK_LINES), _MAX_CHUNK_LINES)


def _delivery_day_expr(df: DataFrame) -> str:
    """Build SQL for the arrival day of each event or line. Files outside day folders sort first."""
    return (
        LANDING_DAY
        if "landed_at" in df.columns
        else f"nvl({FILE_DAY}, DATE '1970-01-01')"
    )


def _restored_file_names(
    chunks: Sequence[Row], by_day: bool
) -> Iterator[tuple[str, str]]:
    """Yield (chunk ID, file name) pairs, with names derived from the original paths.

    Names are sanitized so that readers don't treat them as hidden, compressed or glob patterns.
    """
    for file_index, (file_path, group) in enumerate(
        groupby(chunks, key=lambda row: row.file_path)
    ):
        stem = re.sub(r"[^\w-]", "-", posixpath.splitext(file_path)[0], flags=re.ASCII)
        name = f"{file_index:08d}-{stem[-100:]}"
        file_chunks = list(group)
        if by_day:
            day_match = re.match(r"\d{4}/\d\d/\d\d/", file_path, flags=re.ASCII)
            name = (day_match[0] if day_match else "0000/00/00/") + name
        for chunk_index, row in enumerate(file_chunks):
            suffix = (
                f"{'.csv/' if by_day else '-'}{chunk_index:08d}"
                if len(file_chunks) > 1
                else ""
            )
            yield row.piece, f"{name}{suffix}.csv"
