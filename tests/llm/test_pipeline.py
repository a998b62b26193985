"""Test each pipeline stage on synthetic cases, and the full pipeline on the sample corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import documents, read_table_rows, read_texts_by_id
from tests.support import rows_of
from tunelens.llm.__main__ import main

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def good_texts(sample_dir):
    """Return distinct sample texts that are labelled high quality and contain no benchmark item."""
    texts = read_texts_by_id(sample_dir)
    benchmark_items = read_table_rows(sample_dir, "benchmark")
    high_quality_texts = (
        texts[row["doc_id"]]
        for row in read_table_rows(sample_dir, "labels")
        if row["quality"]
    )
    clean_texts = [
        t
        for t in high_quality_texts
        if len(t) > 900 and not any(item["text"] in t for item in benchmark_items)
    ]
    return sorted(clean_texts, key=len)[::20]


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("quality_classifier", [1, 1, 2, 3, 4, 8, None]),
        ("minhash_near_dedup", [1, 3, 4, 5, 6, 7, 8]),
        ("benchmark_decontamination", [1, 1, 2, 3, 5, 6, 7, 8]),
        ("source_mixing", [1, 2, 3, 4, 5, 8]),
        ("sharding", [1, 1, 2, 3, 4, 5, 6, 7, 8, None]),
    ],
)
def test_stage_removes_only_targeted_documents(
    spark, sample_dir, good_texts, stage, expected
):
    a, b, c, d, e, *rest = good_texts
    rows = [
        *[(1, a)] * 2,
        (2, f"{a} more"),
        (3, b, None),
        (4, f"{c}\n{read_table_rows(sample_dir, 'benchmark')[0]['text']}"),
        # Synthetic low-quality text.
        (5, d.replace(" ", "### ")),
        (6, None),
        (7, ""),
        (8, "\n".join(rest)),
        (None, e),
    ]
    result_df = STAGES[stage](spark, documents(spark, rows, clashing=True), sample_dir)
    added_columns = ["shard", "slot"] if stage == "sharding" else []
    assert result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS + added_columns
    output_rows = rows_of(result_df.select("doc_id", "text"))
    assert Counter(doc_id for doc_id, _ in output_rows) == Counter(expected)
    assert set(output_rows) <= {row[:2] for row in rows}


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_empty_input(spark, tiny_dir, stage):
    assert rows_of(STAGES[stage](spark, documents(spark, []), tiny_dir)) == []


def test_pipeline_end_to_end(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    texts = read_texts_by_id(sample_dir)
    counts_by_id = Counter(row.doc_id for row in rows)
    assert all(row.text == texts[row.doc_id] for row in rows)
    assert len({texts[doc_id] for doc_id in counts_by_id}) == len(counts_by_id) > 400
    assert 1 < max(counts_by_id.values()) <= 3
    assert all(
        row["quality"]
        for row in read_table_rows(sample_dir, "labels")
        if counts_by_id[row["doc_id"]]
    )
    benchmark_texts = [
        item["text"] for item in read_table_rows(sample_dir, "benchmark")
    ]
    assert not any(
        item in texts[doc_id] for item in benchmark_texts for doc_id in counts_by_id
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert {row.shard for row in rows} == set(range(40))


def test_cli_runs_single_job(spark, tiny_dir, tmp_path):
    main(["benchmark_leaks", tiny_dir, "--save", str(tmp_path / "leaks")])
    assert spark.read.parquet(str(tmp_path / "leaks")).count() == len(
        read_texts_by_id(tiny_dir)
    )
