"""Test incremental table updates with reruns, crashes and out-of-order days."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    event,
    make_flat_events_df,
    rows_of,
)
from tunelens.plans import incremental, queries
from tunelens.plans.datasets import Datasets
from tunelens.plans.tunes import filter_by_landing_days, get_landing_days
from tunelens.schemas import PROFILES
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.storage import Storage
from tunelens.sources.tables import Table


class SimulatedCrash(Exception):
    pass


def crash_before_commit(patch, commit_number):
    """Simulate a crash after the given commit's data is written but before it is committed."""
    original_move = Storage.move

    def move_or_crash(self, source, target):
        if target.endswith(f"{commit_number:010d}.json"):
            raise SimulatedCrash
        original_move(self, source, target)

    patch.setattr(Storage, "move", move_or_crash)


def test_production_tunes_rerun_overwrites_only_input_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "landing_day")
    tunes_df = make_flat_events_df(
        spark, [event("A", at(days=-1)), event("A"), event("B", at(days=1))]
    )
    incremental.write_production_days(
        table, tunes_df, create_local_dataframe(spark, [], "receiver_id string")
    )

    rerun_df = filter_by_landing_days(
        tunes_df, [date(2017, 11, 28), date(2017, 11, 29)]
    )
    incremental.write_production_days(
        table, rerun_df, create_local_dataframe(spark, ["A"], "receiver_id string")
    )
    stored_df = table.read().select("landing_day", "receiver_id")
    assert_same_rows(stored_df, [(date(2017, 11, 27), "A"), (date(2017, 11, 29), "B")])


def test_backfill_resumes_after_crash_and_days_can_be_reprocessed(
    spark, tmp_path, awkward_dir
):
    datasets = Datasets(spark, awkward_dir)
    table = Table(spark, str(tmp_path), "landing_day")
    tunes_df = datasets.tunes()
    profiles_df = datasets.records(PROFILES)
    days = get_landing_days(tunes_df)
    expected = run_sql_definition(awkward_dir, "backfill_enriched_days")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, 2)
        incremental.backfill_days(table, tunes_df, profiles_df, days_per_commit=2)
    assert get_landing_days(table.read()) == days[:2]

    assert incremental.backfill_days(table, tunes_df, profiles_df) == days[2:]
    assert incremental.backfill_days(table, tunes_df, profiles_df) == []
    other_partition_files = sorted(table.read(days[1:]).inputFiles())
    incremental.enrich_days(table, tunes_df, profiles_df, days[:1])
    assert sorted(table.read(days[1:]).inputFiles()) == other_partition_files
    assert_same_rows(table.read(), expected)


def test_receiver_state_merge_is_order_independent_idempotent_and_atomic(
    spark, tmp_path
):
    newer_df = make_flat_events_df(spark, [event(firmware_version="2.0")] * 2)
    older_df = make_flat_events_df(
        spark, [event(time=at(days=-3), landed_at=at(days=1), device_type="HUB")]
    )
    for name, (first_df, second_df) in {
        "forward": (older_df, newer_df),
        "backward": (newer_df, older_df),
    }.items():
        table = Table(spark, str(tmp_path / name))
        incremental.merge_receiver_days(table, first_df)
        state_before_crash = rows_of(incremental.receiver_state(table))
        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_before_commit(patch, 2)
            incremental.merge_receiver_days(table, second_df)
        assert rows_of(incremental.receiver_state(table)) == state_before_crash

        assert (
            len(incremental.merge_receiver_days(table, first_df.union(second_df))) == 1
        )
        assert incremental.merge_receiver_days(table, second_df) == []
        state = rows_of(incremental.receiver_state(table))
        assert state == [("R1", at(days=-3), at(), 3, None, "2.0", None, None)]


def test_profile_refresh_recovers_from_crash_and_is_idempotent(
    spark, tmp_path, awkward_dir
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_commit(patch, 2)
        queries.merge_profile_refresh(spark, awkward_dir, output=str(tmp_path))
    stored_df = Table(spark, str(tmp_path)).read().select(*PROFILES.columns)
    assert_same_rows(stored_df, run_sql_definition(awkward_dir, "load_profiles"))

    refreshed_df = queries.merge_profile_refresh(
        spark, awkward_dir, output=str(tmp_path)
    )
    assert_same_rows(
        refreshed_df, run_sql_definition(awkward_dir, "merge_profile_refresh")
    )
    rerun_df = queries.merge_profile_refresh(spark, awkward_dir, output=str(tmp_path))
    assert_same_rows(
        rerun_df.select(*PROFILES.columns), refreshed_df.select(*PROFILES.columns)
    )
