"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tests.support import NOON, at, event, make_nested_events_df
from tunelens.ml import queries as ml
from tunelens.plans import queries as plans
from tunelens.plans.datasets import Datasets
from tunelens.plans.tunes import filter_by_landing_days, production_tunes
from tunelens.reports import queries as reports
from tunelens.schemas import EXCLUSIONS
from tunelens.sources.events import write_event_days


@pytest.fixture
def plan(spark, tiny_dir, capsys):
    def explain(job):
        job(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    spark.catalog.clearCache()
    return explain


@pytest.mark.parametrize("job", [plans.distinct_tunes, plans.scan_linear_tunes_day])
def test_linear_filter_is_pushed_down_to_scan(plan, job):
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan(job))
    assert (
        "EqualTo(delivery_medium,IP)" in pushed_filters
        and "EqualTo(asset_class,LINEAR_TV)" in pushed_filters
    )


def test_landing_day_filter_prunes_partitions(spark, tmp_path, capsys):
    write_event_days(
        make_nested_events_df(spark, [event(), event(time=at(days=1))]),
        str(tmp_path / "raw"),
    )
    datasets = Datasets(spark, str(tmp_path / "archive"))
    datasets.add("tune_events", str(tmp_path / "raw"))
    tunes_df = filter_by_landing_days(datasets.tunes(), [NOON.date()])
    tunes_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*landing_day#\d+ = 2017-11-28", capsys.readouterr().out
    )
    assert tunes_df.count() == 1


def test_unused_nested_fields_are_pruned(plan):
    (read_schema,) = re.findall(
        r"ReadSchema: .*", plan(reports.tune_quality_by_firmware)
    )
    assert "firmware_version" in read_schema
    assert not re.search("mac_address|raw_url|status_message", read_schema)


def test_salting_preserves_column_pruning(plan, like_a_cluster):
    def select_latencies(spark, data_dir):
        datasets = Datasets(spark, data_dir)
        return production_tunes(datasets.tunes(), datasets.records(EXCLUSIONS)).select(
            "latency"
        )

    plan_text = plan(select_latencies)
    (read_schema,) = re.findall(r"ReadSchema: .*latency.*", plan_text)
    assert "_fact_salt" in plan_text
    assert not re.search("mac_address|raw_url|status_message|event_time", read_schema)


def test_telemetry_join_reads_materialized_inputs(plan, like_a_cluster):
    assert not re.search("tune_events|telemetry_lines", plan(plans.combine_telemetry))


def test_field_filters_do_not_duplicate_split_expressions(plan):
    unfiltered_plan = plan(reports.startup_by_player_flags)
    filtered_plan = plan(reports.startup_phase_breakdown)
    assert filtered_plan.count("split(") == unfiltered_plan.count("split(")


def test_top_messages_apply_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 5, Partial", plan(reports.top_failure_messages))


@pytest.mark.parametrize(
    "job",
    [
        plans.combine_telemetry,
        plans.match_startups_to_tunes,
        reports.account_tune_summary,
        reports.tune_quality_by_place,
        reports.firmware_history,
        ml.receiver_features,
    ],
    ids=lambda job: job.__name__,
)
def test_large_inputs_avoid_broadcasts_python_udfs_and_single_partitions(
    plan, like_a_cluster, job
):
    plan_text = plan(job)
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|SinglePartition", plan_text
    )
    broadcast_inputs = re.findall(r"BroadcastExchange \(\d+\)\n[ :+-]*(\w+)", plan_text)
    assert set(broadcast_inputs) <= {"LocalTableScan"}
