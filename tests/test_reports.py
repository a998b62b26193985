"""Test jobs whose results cannot be defined by a single SQL query, and empty-input handling."""

import re
from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    run_sql_definition,
    event,
    header,
    line,
    rows_of,
    write_archive,
)
from tunelens.ml import queries as ml
from tunelens.plans import queries as plans
from tunelens.reports import queries as reports
from tunelens.schemas import ACCOUNT_DEVICES, PROFILES
from tunelens.streaming import queries as streaming

PADDING = "".join(map(chr, range(0x21)))


def test_preview_returns_1000_distinct_enriched_rows(spark, sample_dir):
    rows = rows_of(plans.preview_enriched(spark, sample_dir))
    assert len(rows) == len(set(rows)) == 1000
    assert set(rows) <= set(rows_of(run_sql_definition(sample_dir, "enrich_tunes")))


def infer_narrowest_type(values):
    if all(re.fullmatch(r"-?[0-9]{1,9}", value) for value in values):
        return "int" if values else "string"
    return (
        "double"
        if all(re.fullmatch(r"-?[0-9]+\.[0-9]+", value) for value in values)
        else "string"
    )


def test_reloaded_export_preserves_row_count_and_reports_inferred_schema(
    spark, awkward_dir
):
    enriched = run_sql_definition(awkward_dir, "enrich_tunes")
    expected = []
    for position, name in enumerate(enriched.column_names, start=1):
        trimmed = (
            str(value).strip(PADDING)
            for value in enriched[name].drop_null().to_pylist()
        )
        non_empty_values = list(filter(None, trimmed))
        n_null = enriched.num_rows - len(non_empty_values)
        expected.append(
            (
                name,
                position,
                infer_narrowest_type(non_empty_values),
                enriched.num_rows,
                n_null,
            )
        )
    assert_same_rows(reports.reload_enriched_export(spark, awkward_dir), expected)
    assert spark.table("enriched_export").count() == enriched.num_rows


def test_reloaded_export_infers_bigint_and_date_types(spark, tmp_path):
    rows = [
        ("1", "2015-03-04", "1D", "2015-03-04"),
        ("3000000000", "", "2F", "2015-3-4"),
    ]
    columns = (
        "account_number",
        "customer_connect_date",
        "ethnic_roll_up",
        "account_status",
    )
    profile_lines = [
        line(PROFILES, receiver_id="R1", **dict(zip(columns, row))) for row in rows
    ]
    data_dir = write_archive(
        tmp_path, [event()], profiles={"a": [header(PROFILES), *profile_lines]}
    )
    schema_df = reports.reload_enriched_export(spark, data_dir)
    inferred_types = dict(rows_of(schema_df.select("column_name", "inferred_type")))
    assert [inferred_types[name] for name in columns] == [
        "bigint",
        "date",
        "string",
        "string",
    ]


def test_approx_reach_is_within_3_percent_of_exact_count(spark, sample_dir):
    expected = run_sql_definition(
        sample_dir,
        "tunes",
        """
        SELECT company_name, landing_day, count(*), count(DISTINCT receiver_id) FROM defined
        WHERE tune_status = 'SUCCESS' AND receiver_id <> ''
        GROUP BY company_name, ROLLUP (landing_day)
        """,
    )
    reach_df = reports.approx_network_reach(spark, sample_dir)
    estimates = {row[:3]: row[3] for row in rows_of(reach_df)}
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in rows_of(expected)}, rel=0.03
    )


def test_startup_percentiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir
):
    groups = defaultdict(list)
    for record in run_sql_definition(sample_dir, "load_telemetry").to_pylist():
        for measure in ("total_startup_time", "total_network_time"):
            if record["tune_success"] == 1 and record[measure] >= 0:
                groups[record["stb_type"], record["stb_version"], measure].append(
                    record[measure]
                )

    rows = reports.approx_startup_percentiles(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(groups)
    for row in rows:
        values = np.array(groups[row[:3]])
        assert (row.n_values, row.max_value) == (len(values), values.max())
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert estimate in values
            assert (
                np.mean(values < estimate) - 0.002
                <= quantile
                <= np.mean(values <= estimate) + 0.002
            )


def test_hops_follow_accounts_and_devices_but_not_empty_or_cross_type_ids(
    spark, tmp_path
):
    records = [
        ("a1", "", "T2"),
        ("a1", "d1", "near"),
        ("a2", "d1", "tied"),
        ("a2", "d2", "other"),
        ("", "d2", "T1"),
        ("", "", "T3"),
        ("", "", "alone"),
        ("d1", "a1", "crossed"),
        ("a1", "d9", '""'),
        ("a9", "d9", "behind an empty id"),
    ]
    device_lines = [
        f"{account}|s|{device}|{receiver}" for account, device, receiver in records
    ]
    data_dir = write_archive(
        tmp_path,
        account_devices={
            "a.txt": [header(ACCOUNT_DEVICES), *device_lines, *device_lines]
        },
        exclusions={"a.csv": ["receiver_id", "T1", "T2", "T2", "T3", "", "elsewhere"]},
    )
    assert_same_rows(
        reports.hops_to_test_receiver(spark, data_dir),
        [
            *((excluded_id, 0, excluded_id) for excluded_id in ("T1", "T2", "T3")),
            *(("near", 1, "T2"), ("other", 1, "T1"), ("tied", 2, "T1")),
            *(
                (unreachable_id, None, None)
                for unreachable_id in ("alone", "crossed", "behind an empty id")
            ),
        ],
    )


EMPTY_INPUT_ROW_COUNTS = {
    plans.scan_linear_tunes_day: 0,
    plans.export_accounts: 0,
    plans.enrich_tunes: 0,
    plans.sql_over_views: 8,
    plans.run_day: 1,
    plans.check_day_inputs: 30,
    plans.study_from_export: 4,
    plans.compact_event_archive: 0,
    plans.backfill_enriched_days: 0,
    plans.upsert_receiver_state: 0,
    reports.rejected_lines: 0,
    reports.tune_quality_by_place: 1,
    reports.enriched_column_profile: 31,
    reports.reload_enriched_export: 31,
    reports.failure_streaks: 0,
    reports.hops_to_test_receiver: 0,
    reports.channel_audience: 0,
    ml.explain_receiver_scores: 0,
    ml.category_index: 7,
    ml.feature_correlations: 15,
    ml.category_label_association: 8,
    ml.threshold_curve: 99,
    ml.cross_validate_penalty: 9,
    streaming.stream_unique_tunes: 0,
    streaming.stream_tune_health: 0,
}


@pytest.mark.parametrize("job", EMPTY_INPUT_ROW_COUNTS, ids=lambda job: job.__name__)
def test_empty_archive_returns_expected_row_count(spark, empty_dir, job):
    assert len(job(spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS[job]
