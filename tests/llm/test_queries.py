"""Test every corpus job on tables that are empty, or null except for IDs and extra columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import rows_of
from tunelens.llm import queries

EMPTY_SHA1 = "da39a3ee5e6b4b0d3255bfef95601890afd80709"
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

TABLES = {
    "documents": "doc_id text lang source n_chars",
    "labels": "doc_id quality toxic",
    "benchmark": "item_id text",
    "pages": "page_id url html",
}
EXPECTED_NULL_INPUT_ROWS = {
    queries.source_mix: (7, 0, 0, 0.0, 0, None),
    queries.near_duplicates: (7, 0, 7, True),
    queries.repeated_substrings: (7, 0, 0, 0, EMPTY_SHA256),
    queries.quality_scores: (7, True, 0.0, 0),
    queries.warc_round_trip: (
        7,
        0,
        EMPTY_SHA1,
        "response",
        None,
        "pages-0000000-00000.warc.gz",
    ),
    queries.benchmark_leaks: (7, False, 0, None, None, None, None),
    queries.toxicity_scores: (7, False, 0.5, 1, 0.5, True),
    queries.shard_assignment: (7, 16, 0, "bytes", 39, 0, None),
    queries.rule_verdicts: (7, 0, 0, 0, 0, 0, True, False, None),
}


@pytest.mark.parametrize("job", EXPECTED_NULL_INPUT_ROWS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("n_rows", [0, 1], ids=["no rows", "a row of nulls"])
def test_job_handles_empty_or_null_input(spark, tmp_path, job, n_rows):
    for table, columns in TABLES.items():
        id_column, *other_columns = columns.split()
        values = {
            id_column: [7],
            "size": ["extra"],
            "score": ["extra"],
        } | dict.fromkeys(other_columns, [None])
        pq.write_table(pa.table(values)[:n_rows], tmp_path / f"{table}.parquet")
    assert (
        rows_of(job(spark, str(tmp_path))) == [EXPECTED_NULL_INPUT_ROWS[job]] * n_rows
    )
