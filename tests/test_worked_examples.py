"""Boundary-case tests that run jobs on small synthetic inputs with hand-computed results."""

from datetime import date

import pytest

from tests.support import (
    NOON,
    assert_same_rows,
    at,
    event,
    header,
    line,
    make_startup_line,
    write_archive,
)
from tunelens.ml import queries as ml
from tunelens.plans import queries as plans
from tunelens.reports import queries as reports
from tunelens.schemas import ACCOUNT_DEVICES, ACCOUNTS, LAYOUTS, PROFILES

DAY = date(2017, 11, 28)
NEXT_DAY = date(2017, 11, 29)
FAILED_TUNE_FIELDS = {"tune_status": "FAILURE"}
PHASES = (
    "load",
    "prepare_to_play",
    "play",
    "drm_ready",
    "decoder_streaming",
    "notify_playing",
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on a test archive. Each extract is a dict of files or one file's record list."""

    def run_job(job, events=(), households=(), **extracts):
        for layout in LAYOUTS:
            if isinstance(records := extracts.get(layout.name), list):
                lines = [header(layout)] * layout.has_header + records
                extracts[layout.name] = {"2017/11/28/a.csv": lines}
        return job(spark, write_archive(tmp_path, events, households, **extracts))

    return run_job


def device(account, receiver):
    return line(ACCOUNT_DEVICES, account_number=account, receiver_id=f'"{receiver}"')


def make_profile_line(receiver, **fields):
    return line(PROFILES, receiver_id=receiver, **fields)


def test_build_profiles(run):
    accounts = ["01", "01", "1", "", None, "02"]
    profiles_df = run(
        plans.build_profiles,
        events=[
            *(event("T"), event("T"), event("", delivery_medium="CABLE")),
            event("late", at(days=-2), landed_at=at(hours=-12)),
            event("tomorrow", landed_at=at(hours=12)),
        ],
        households=[
            {"account_number": account, "zip": n} for n, account in enumerate(accounts)
        ],
        account_devices=[
            *(device("01", "T"), device("01", "t"), device("", "")),
            *(device("02", "late"), device("02", "late"), device("02", "tomorrow")),
        ],
        exclusions=["T", "T", "LATE"],
    )
    assert_same_rows(
        profiles_df.select("account_number", "receiver_id", "zip", "city", "test_flag"),
        [
            *(
                ("01", "T", 0, None, "1"),
                ("01", "T", 1, None, "1"),
                ("", "", 3, None, "0"),
            ),
            *[("02", "late", 5, None, "0")] * 2,
        ],
    )


def test_combine_telemetry(run):
    joined_df = run(
        plans.combine_telemetry,
        events=[
            event(latency=1),
            event(latency=1),
            event(latency=2),
            event(""),
            event("r1"),
        ],
        profiles=[
            make_profile_line("R1"),
            make_profile_line("R1"),
            make_profile_line(""),
            make_profile_line("r1"),
            make_profile_line("idle"),
        ],
        telemetry=[
            make_startup_line(),
            make_startup_line(),
            make_startup_line("", "never"),
            make_startup_line("idle"),
            make_startup_line(" R1"),
        ],
    )
    assert len(joined_df.columns) == len(set(joined_df.columns)) == 67
    assert_same_rows(
        joined_df.select(
            "receiver_id", "latency", "telemetry_receiver_id", "start_time"
        ),
        [("R1", n, "R1", str(NOON)) for n in (1, 1, 2, 2)] + [("", 100, "", "never")],
    )


def test_telemetry_fanout(run):
    fanout_df = run(
        plans.telemetry_fanout,
        events=[
            event(latency=1),
            event(latency=1),
            event(latency=2),
            event(""),
            event("silent"),
        ],
        profiles=[
            make_profile_line("R1"),
            make_profile_line("R1", zip=2),
            make_profile_line(""),
            make_profile_line("silent"),
        ],
        telemetry=[
            make_startup_line(),
            make_startup_line(),
            make_startup_line(""),
            make_startup_line(""),
            make_startup_line("unknown"),
        ],
    )
    assert_same_rows(fanout_df, [("R1", 4, 2, 8, 0.8), ("", 1, 2, 2, 0.2)])


def test_host_failure_spikes(run):
    def make_events(host, hour_offset, n_tunes, n_failures):
        statuses = ["FAILURE"] * n_failures + ["failure"] * (n_tunes - n_failures)
        return [
            event(time=at(hours=hour_offset), hostname=host, tune_status=s)
            for s in statuses
        ]

    spikes_df = run(
        reports.host_failure_spikes,
        events=[
            *make_events("a", -25, 3, 3)
            + make_events("a", -24, 4, 1)
            + make_events("a", 0, 3, 3),
            *make_events("b", -1, 4, 1)
            + make_events("b", 0, 4, 3)
            + make_events(None, 0, 1, 1),
        ],
    )
    assert_same_rows(
        spikes_df,
        [
            ("a", at(hours=-25), 3, 3, 0, 0, False),
            ("a", at(hours=-24), 4, 1, 3, 3, False),
            ("a", NOON, 3, 3, 4, 1, True),
            ("b", at(hours=-1), 4, 1, 0, 0, False),
            ("b", NOON, 4, 3, 4, 1, False),
        ],
    )


def test_tune_quality_by_place(run):
    locations = [("R1", "A"), ("R1", "A"), ("R1", "B"), ("", "B"), ("idle", "C")]
    report_df = run(
        reports.tune_quality_by_place,
        events=[
            event(latency=0),
            event(latency=-1, **FAILED_TUNE_FIELDS),
            event("", latency=30),
            event("?"),
        ],
        profiles=[
            make_profile_line(receiver, state="S", city=city)
            for receiver, city in locations
        ],
    )
    overall_metrics = (3, 2, 1, 1 / 3, 15.0)
    assert_same_rows(
        report_df,
        [
            ("city", "S", "A", 2, 1, 1, 0.5, 0.0),
            ("city", "S", "B", *overall_metrics),
            ("state", "S", None, *overall_metrics),
            ("all", None, None, *overall_metrics),
        ],
    )


def test_account_tune_summary(run):
    partners = [("1", "Z"), ("1", "P"), ("1", '""'), ("2", '""'), ("3", "P"), ("", "P")]
    account_receivers = [
        ("1", "R1"),
        ("1", "R1"),
        ("1", "T"),
        ("1", ""),
        ("2", "R1"),
        ("9", "R1"),
    ]
    summary_df = run(
        reports.account_tune_summary,
        events=[
            event(),
            event(time=None, **FAILED_TUNE_FIELDS),
            event(time=at(days=1), asset_class="VOD"),
        ],
        accounts=[
            line(ACCOUNTS, account_number=n, partner=partner) for n, partner in partners
        ],
        account_devices=[device(*pair) for pair in account_receivers],
        exclusions=["T", "T", '""'],
    )
    assert_same_rows(
        summary_df,
        [
            ("1", "P", 2, 1, 2, 1, NOON),
            ("2", None, 1, 0, 2, 1, NOON),
            ("3", "P", 0, 0, 0, 0, None),
        ],
    )


def test_input_file_audit(run):
    audit_df = run(
        reports.input_file_audit,
        accounts={"a": [header(ACCOUNTS), header(ACCOUNTS), "1|2|3|"]},
        profiles={
            "a": ["any heading", make_profile_line("R1"), "", make_profile_line("R1")],
            "b": [
                header(PROFILES),
                "any heading",
                make_profile_line("R1"),
                make_profile_line('"R1"'),
            ],
        },
    )
    assert_same_rows(
        audit_df,
        [
            ("account_lines", "a", 3, 0, 0, 1, 2, 1, False),
            ("profile_lines", "a", 4, 1, 1, 0, 2, 1, True),
            ("profile_lines", "b", 4, 1, 0, 1, 2, 1, False),
        ],
    )


def test_event_delivery_report(run):
    report_df = run(
        reports.event_delivery_report,
        events=[
            *(
                event(landed_at=at(hours=1)),
                event(landed_at=at(hours=1, microseconds=1)),
            ),
            *(event(time=None), event(time=None), event(landed_at=at(hours=12))),
            event(time=at(hours=12), landed_at=NOON, delivery_medium="CABLE"),
        ],
    )
    assert_same_rows(
        report_df, [(DAY, 5, 3, 2, 2, 1, 1, 1), (NEXT_DAY, 1, 0, 1, 0, 0, 1, 1)]
    )


def test_audit_test_flags(run):
    profile_flags = [
        ("both", 0),
        ("both", 1),
        ("clean", 0),
        ("vague", "Y"),
        ("stale", 0),
        ("", 1),
    ]
    telemetry_flags = [
        ("both", "false"),
        ("both", "TRUE"),
        ("clean", " true"),
        ("vague", "True"),
    ]
    audit_df = run(
        reports.audit_test_flags,
        profiles=[
            make_profile_line(receiver, test_flag=flag)
            for receiver, flag in profile_flags
        ],
        exclusions=["both", "stale"],
        telemetry=[
            make_startup_line(receiver, is_test_device=flag)
            for receiver, flag in telemetry_flags
        ],
    )
    assert_same_rows(
        audit_df,
        [
            ("both", True, True, True, True),
            ("clean", False, False, None, True),
            ("vague", None, False, True, False),
            ("stale", False, True, None, False),
        ],
    )


def test_profile_conflicts(run):
    conflicts_df = run(
        reports.profile_conflicts,
        profiles=[
            *(
                make_profile_line("same"),
                make_profile_line("same", zip="01", city='"x"', total_payment="1.0"),
            ),
            *(
                make_profile_line("padded"),
                make_profile_line("padded"),
                make_profile_line("padded", city="x "),
            ),
            *(
                make_profile_line("", test_flag=0),
                make_profile_line("", account_number="y", test_flag=1),
            ),
        ],
    )
    assert_same_rows(
        conflicts_df,
        [
            ("padded", 3, 2, 1, "city", False),
            ("", 2, 2, 2, "account_number,test_flag", True),
        ],
    )


def test_heavy_receivers(run):
    receiver_ids = ["rig"] * 997 + ["border"] * 2 + ["quiet", "", None]
    high_volume_df = run(
        reports.heavy_receivers, events=map(event, receiver_ids), exclusions=["rig"]
    )
    assert_same_rows(
        high_volume_df, [(DAY, "rig", 997, 1000, True), (DAY, "border", 2, 1000, False)]
    )


def test_receiver_features(run):
    features_df = run(
        ml.receiver_features,
        events=[
            event(
                time=at(hours=-6, microseconds=-1),
                device_type="b",
                raw_url="u",
                latency=0,
            ),
            event(time=at(hours=-6), device_type="a", raw_url="u", latency=30),
            *[event(time=None, latency=-1, **FAILED_TUNE_FIELDS)] * 2,
            *(
                event("bare", None, latency=None),
                event(""),
                event("film", asset_class="VOD"),
            ),
        ],
        telemetry=[
            make_startup_line(total_startup_time=-1, total_network_time=4),
            make_startup_line(
                total_startup_time=9, total_network_time=0, tune_success=2
            ),
        ],
        exclusions=["R1"],
    )
    assert_same_rows(
        features_df,
        [
            ("R1", "a", None, 4, 0.5, 15.0, 1, 0.5, 2, 9.0, 2.0, 0.5, True),
            ("bare", None, None, 1, 0.0, None, 0, None, 0, None, None, None, False),
        ],
    )


def test_misspelt_receiver_ids(run):
    misspelt_df = run(
        reports.misspelt_receiver_ids,
        events=[event("AB"), event("AB"), event("ab"), event("")],
        profiles=[
            make_profile_line(" Ab"),
            make_profile_line(" Ab"),
            make_profile_line("ab"),
            make_profile_line("A B"),
            make_profile_line(" "),
        ],
    )
    assert_same_rows(misspelt_df, [("profiles", " Ab", 2, "AB", 2)])


def test_firmware_change_effect(run):
    def make_history(receiver, versions, failure_hours):
        return [
            event(
                receiver,
                at(hours=n),
                firmware_version=version,
                **FAILED_TUNE_FIELDS if n in failure_hours else {},
            )
            for n, version in enumerate(versions)
        ]

    report_df = run(
        reports.firmware_change_effect,
        events=make_history("R1", "1121", {0, 2})
        + make_history("R2", "1222", {3})
        + make_history("R3", "2", {0}),
    )
    assert_same_rows(
        report_df,
        [("1", "2", 2, 2, 3, 4, 1 / 3, 0.5), ("2", "1", 1, 1, 1, 1, 1.0, 0.0)],
    )


def test_startup_by_household(run):
    report_df = run(
        reports.startup_by_household,
        profiles=[
            make_profile_line("R1"),
            make_profile_line("R1", zip=2),
            make_profile_line("R1", state=""),
            make_profile_line("R2"),
        ],
        telemetry=[
            *[make_startup_line(total_startup_time=6, total_network_time=-1)] * 2,
            make_startup_line(
                "R2", total_startup_time=0, total_network_time=5, tune_success=0
            ),
            make_startup_line("unknown"),
        ],
    )
    assert_same_rows(
        report_df,
        [("x", "x", 1, 3, 2, 2 / 3, 4.0, 5.0), ("", "x", 1, 2, 1, 1.0, 6.0, None)],
    )


def test_startup_by_player_flags(run):
    report_df = run(
        reports.startup_by_player_flags,
        telemetry=[
            make_startup_line(),
            make_startup_line(is_live_flag=-1, total_startup_time=-1, tune_success=0),
        ],
    )
    metrics_by_live_flag = {
        1: (1, 1.0, 1.0, 1.0),
        -1: (1, 0.0, None, 1.0),
        None: (2, 0.5, 1.0, 1.0),
    }
    assert_same_rows(
        report_df,
        [
            (live, licence, switch, fog, *metrics)
            for live, metrics in metrics_by_live_flag.items()
            for licence in (1, None)
            for switch in (1, None)
            for fog in (1, None)
        ],
    )


def test_startup_phase_breakdown(run):
    def make_phase_line(stb_type, *durations, **fields):
        phase_fields = {
            f"{phase}_bucket_time": duration
            for phase, duration in zip(PHASES, durations, strict=True)
        }
        return make_startup_line(stb_type=stb_type, **phase_fields, **fields)

    report_df = run(
        reports.startup_phase_breakdown,
        telemetry=[
            *(
                make_phase_line("A", 0, 4, 4, 0, 0, 0),
                make_phase_line("A", 0, 0, 0, 0, 0, 8),
                make_phase_line("", *[0] * 6),
            ),
            *(
                make_phase_line("A", 9, 9, 9, 9, 9, -1),
                make_phase_line("A", *[9] * 6, tune_success=0),
            ),
        ],
    )
    metrics_by_phase = dict.fromkeys(PHASES, (0.0, 0.0, 0.0, 0)) | {
        "prepare_to_play": (2.0, 4.0, 0.25, 1),
        "play": (2.0, 4.0, 0.25, 0),
        "notify_playing": (4.0, 8.0, 0.5, 1),
    }
    assert_same_rows(
        report_df,
        [("A", phase, 2, *metrics_by_phase[phase]) for phase in PHASES]
        + [("", phase, 1, 0.0, 0.0, None, int(phase == "load")) for phase in PHASES],
    )


def test_channel_audience(run):
    audience_df = run(
        reports.channel_audience,
        events=[
            *(
                event(raw_url="b", event_id=None),
                event(raw_url="a?x=1"),
                event(raw_url="a?x=1"),
            ),
            event(time=at(minutes=20), asset_class="VOD"),
            event("R2", at(minutes=20), raw_url="a"),
            *(
                event("R3", at(seconds=1), raw_url="a"),
                event("R3", at(seconds=1.5), **FAILED_TUNE_FIELDS),
            ),
            *(
                event("T", raw_url="a"),
                event("", raw_url="a"),
                event("R4", None, raw_url="a"),
            ),
        ],
        exclusions=["T"],
    )
    assert_same_rows(
        audience_df,
        [
            ("a", NOON, 2, 900.5, 2),
            ("a", at(minutes=15), 2, 900.0, 1),
            ("a", at(minutes=30), 1, 900.0, 1),
            ("a", at(minutes=45), 1, 300.0, 1),
        ],
    )


def test_recover_receiver_ids(run):
    placeholder_mac = "00:00:00:00:00:00"
    known_pairs = [
        ("R1", "m"),
        ("R2", "m"),
        ("R1", "tie"),
        ("R2", "tie"),
        ("R1", placeholder_mac),
    ]
    tunes = [
        (None, "m"),
        ("", "m"),
        (" ", "x"),
        (None, "tie"),
        ("", placeholder_mac),
        (None, None),
    ]
    recovered_df = run(
        plans.recover_receiver_ids,
        events=[
            event(receiver, mac_address=mac, asset_class="VOD")
            for receiver, mac in known_pairs
        ]
        + [event(receiver, mac_address=mac) for receiver, mac in tunes],
        telemetry=[make_startup_line("R2", mac="m")],
    )
    assert_same_rows(
        recovered_df.select("receiver_id", "mac_address", "id_source"),
        [
            *[("R2", "m", "recovered")] * 2,
            (" ", "x", "reported"),
            *((None, mac, "unknown") for mac in ("tie", placeholder_mac, None)),
        ],
    )


def test_check_day_inputs(run):
    paths = (
        "2017/11/28/a.csv",
        "2017/11/28/b/c",
        "2018/01/02/a.csv",
        "2017/11/31/a.csv",
        "a.csv",
    )
    report_df = run(
        plans.check_day_inputs,
        events=[
            event(),
            event(time=None),
            event(landed_at=at(hours=12, microseconds=-1)),
        ],
        accounts=[""],
        account_devices=[],
        profiles=[],
        exclusions=[],
        telemetry=dict.fromkeys(paths, ["", ""]),
    )
    empty_day_status = (0, 24, 0, "telemetry_lines,tune_events", False)
    assert_same_rows(
        report_df,
        [
            *(
                (date(2017, 11, day), *empty_day_status)
                for day in range(1, 31)
                if day != 28
            ),
            (DAY, 3, 22, 2, "", True),
            (date(2018, 1, 2), 0, 24, 1, "tune_events", False),
        ],
    )
