"""Generate a small archive of edge cases.

All data is synthetic, including the corrupted lines and numbers. Values are drawn from small
sets, so ties, nulls, duplicates and boundary values are common. The data is skewed: one receiver
has a third of the rows.
"""

import random
from datetime import datetime, timedelta

from tests.support import NOON, event, header, line, make_startup_line, write_archive
from tunelens.schemas import ACCOUNT_DEVICES, ACCOUNTS, PROFILES, TELEMETRY

RECEIVER_IDS = (
    [f"R{number}" for number in range(16)] + ["", " R1", "r2", "Ré"] + ["RIG"] * 10
)
ACCOUNT_NUMBERS = [f"00{number}" for number in range(25)] + ["1", ""]

# The last two sort one way by code point and the other way in UTF-16.
STATUS_MESSAGES = [
    "OK",
    " OK\t",
    "ok",
    "",
    " ",
    None,
    'a, "b"\\',
    "two\nlines",
    "～",
    "\U0001f4fa",
]

# The second timestamp does not exist in the test time zone: it falls in the DST gap.
BASE_TIMESTAMPS = [
    NOON,
    datetime(2017, 3, 12, 2, 15),
    datetime(2017, 11, 27, 23, 45),
    NOON,
    NOON,
]
OFFSET_SECONDS = [
    0,
    0,
    1,
    5,
    25,
    30,
    35,
    60,
    899,
    900,
    1800,
    3600,
    3601,
    5500,
    24 * 3600,
    25 * 3600,
]
LANDING_DELAY_SECONDS = [0, 0, 0, 2, 3600, 3601, 7200, 7201, -7200, -7201, 40 * 3600]

MALFORMED_NUMBERS = [
    "",
    " 7",
    "7.0",
    "nan",
    "inf",
    "1e999",
    "1d",
    "0x10",
    "2147483648",
    "٧",
    "-",
]


def write_edge_case_archive(output_dir, seed=7):
    rng = random.Random(seed)
    events = [_random_event(rng) for _ in range(700)]
    for duplicate in rng.choices(events, k=120):
        delay = timedelta(hours=rng.choice([0, 30]))
        events.append(duplicate | {"landed_at": duplicate["landed_at"] + delay})
    households = [_random_household(rng) for _ in range(30)]
    return write_archive(
        output_dir,
        events,
        households + households[:4],
        accounts=_generate_files(rng, ACCOUNTS, _random_account_line, 40),
        account_devices=_generate_files(rng, ACCOUNT_DEVICES, _random_device_line, 30),
        profiles=_generate_files(rng, PROFILES, _random_profile_line, 40),
        exclusions={
            "week/a.csv": ["R0", "RIG,lab", '"R3"', "R0", "", ",,", "R3", " R4", "r9"]
        },
        telemetry=_generate_files(
            rng,
            TELEMETRY,
            _random_startup_line,
            240,
            [f"2017/11/{day}/s.csv" for day in (26, 28, 30)],
        ),
    )


def _random_timestamp(rng):
    return rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _random_event(rng):
    event_time = _random_timestamp(rng) + timedelta(
        microseconds=rng.choice([0, 0, 0, 1, -1, 500_000])
    )
    row = event(
        rng.choice([*RECEIVER_IDS, None]),
        rng.choice([event_time] * 20 + [None, datetime(1969, 12, 31, 23, 59, 59, 500)]),
        landed_at=event_time + timedelta(seconds=rng.choice(LANDING_DELAY_SECONDS)),
        event_id=rng.choice([None, 1, 2, 3]),
        device_type=rng.choice(["HUB", "HUB", "hub", "MINI ", "", None]),
        firmware_version=rng.choice(["1.0", "1.0", "1.0", "2.0", "", None]),
        mac_address=rng.choice(["M1", None]),
        partner=rng.choice(["p", None]),
        hostname=rng.choice(["edge-1", "edge-1", "", None]),
        raw_url=rng.choice(["u1", "u2", "", None]),
        company_name=rng.choice(["Net", "net", "", None]),
        delivery_medium=rng.choice(["IP"] * 12 + ["ip", "CABLE", None]),
        asset_class=rng.choice(["LINEAR_TV"] * 12 + ["LINEAR_TV ", "VOD", None]),
        tune_status=rng.choice(["FAILURE"] * 5 + ["SUCCESS"] * 3 + ["failure", None]),
        status_message=rng.choice(STATUS_MESSAGES),
        latency=rng.choice([None, -1, 0, 100, 100, 250, 900, 40_000]),
    )
    return row | {
        name: None for name in ("device", "header", "asset") if rng.random() < 0.02
    }


def _random_household(rng):
    return {
        "account_number": rng.choice([*ACCOUNT_NUMBERS, None]),
        "zip": rng.choice([501, None]),
        "state": rng.choice(["XA", "", None]),
        "city": rng.choice(["Spring, Field", None]),
        "total_payment": rng.choice([-1.5, float("nan"), None]),
    }


def _random_account_line(rng):
    return line(
        ACCOUNTS,
        account_number=rng.choice(ACCOUNT_NUMBERS),
        partner=rng.choice(["a", "b", '""']),
    )


def _random_device_line(rng):
    return line(
        ACCOUNT_DEVICES,
        account_number=rng.choice(ACCOUNT_NUMBERS),
        physical_device_id=rng.choice([*ACCOUNT_NUMBERS, *[""] * 30]),
        receiver_id=rng.choice([*RECEIVER_IDS, '""', '""']),
    )


def _random_profile_line(rng):
    return line(
        PROFILES,
        account_number=rng.choice(ACCOUNT_NUMBERS[:2]),
        receiver_id=rng.choice(RECEIVER_IDS[:22]),
        zip=rng.choice(["00501", "501", "+501"]),
        state=rng.choice(["XA", "XB", ""]),
        city=rng.choice(["Aton", " Aton", "Beton", ""]),
        total_payment=rng.choice(["120", " 1.2E2 ", ".5", "7.", "0", "-0.0"]),
        dwell_type=rng.choice(["HOUSE", "FLAT"]),
        demo_fiber=rng.choice([0, 1]),
        test_flag=rng.choice(["0", "0", "0", "1", "1", " 1", "Y", '""']),
    )


def _random_startup_line(rng):
    malformed_timestamps = [
        "",
        "2017-02-30 00:00:00",
        "2017-11-28T12:00:00",
        "2017-11-28 24:00:00",
        f"{NOON} ",
    ]
    numeric_values = {
        name: rng.choice([0, 1, 1, 1, 1, 2] * 3 + [-1])
        for name in TELEMETRY.numeric_columns
    }
    return make_startup_line(
        rng.choice(RECEIVER_IDS),
        rng.choice([_random_timestamp(rng)] * 20 + malformed_timestamps),
        is_test_device=rng.choice(["false", "False", " true", ""] * 4 + ["TRUE"]),
        stb_type=rng.choice(["HUB", "MINI", ""]),
        **numeric_values,
    )


def _generate_files(rng, layout, make_line, n_lines, paths=("a.txt", "b.txt")):
    lines_by_path = {path: [header(layout)] for path in paths}
    for _ in range(n_lines):
        text = _corrupt_line(rng, layout, make_line(rng))
        for _ in range(rng.choice([1, 1, 1, 2])):
            lines_by_path[rng.choice(paths)].append(text)
    return lines_by_path


def _corrupt_line(rng, layout, text):
    fields = text.split(layout.separator)
    corruption_type = rng.randrange(14)
    if corruption_type == 0:
        fields = fields[: rng.randrange(len(fields))]
    elif corruption_type == 1:
        fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_NUMBERS)
    elif corruption_type == 2:
        fields[-1] = ""
    elif corruption_type == 3:
        fields += ["extra", "", ""]
    elif corruption_type < 7:
        fields = [f'"{field}"' for field in fields]
    return layout.separator.join(fields)
