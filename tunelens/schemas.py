"""Input schemas: nested tune events, households and five delimited extracts."""

from __future__ import annotations

from dataclasses import dataclass

EVENT_SCHEMA = """
    event_id bigint, event_time timestamp_ntz, landed_at timestamp_ntz,
    device struct<receiver_id: string, mac_address: string, device_type: string,
                  partner: string, ip_address: string, firmware_version: string>,
    header struct<hostname: string>,
    asset struct<raw_url: string, company_name: string>,
    delivery_medium string, asset_class string, tune_status string, status_message string,
    latency bigint
"""

# Tune attributes, excluding the ID and timestamps: device, server, channel and outcome.
TUNE_PATHS = (
    "device.receiver_id",
    "device.mac_address",
    "device.device_type",
    "device.partner",
    "device.ip_address",
    "device.firmware_version",
    "header.hostname",
    "asset.raw_url",
    "asset.company_name",
    "delivery_medium",
    "asset_class",
    "tune_status",
    "status_message",
    "latency",
)
TUNE_FIELDS = tuple(path.rpartition(".")[2] for path in TUNE_PATHS)
TUNE_SCHEMA = ", ".join(
    f"{n} {'bigint' if n == 'latency' else 'string'}" for n in TUNE_FIELDS
)

# Rows that match on all of these columns are duplicates of the same event.
EVENT_DEDUP_COLUMNS = ("event_id", "event_time", *TUNE_FIELDS)

_HOUSEHOLD_ATTRIBUTES = """
    zip int, zip4 int, state string, city string, courtesy_ind int, account_status string,
    ethnic_roll_up string, total_payment double, customer_connect_date string,
    latitude double, longitude double, x1_platform string, dwell_type string,
    number_of_adults_unit int, demo_fiber int
"""
HOUSEHOLD_SCHEMA = f"account_number string, {_HOUSEHOLD_ATTRIBUTES}"

LINE_SCHEMA = "file_path string, line_no bigint, line string"


@dataclass(frozen=True)
class Layout:
    """Specification for parsing a delimited extract into typed records.

    Attributes:
        name: The dataset name, also used for its SQL view.
        line_table: The archive table that holds the extract's unparsed lines.
        separator: The field delimiter. Quoting does not escape it.
        has_header: Whether to treat the first input line, and any identical line, as a header.
        schema: The fields in positional order; each is a string, an int or a double.
        guard: The minimum field count. Shorter lines are silently dropped as noise.
    """

    name: str
    line_table: str
    separator: str
    has_header: bool
    schema: str
    guard: int = 0

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each field, in order."""
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def numeric_columns(self) -> tuple[str, ...]:
        return tuple(name for name, dtype in self.types.items() if dtype != "string")


ACCOUNTS = Layout(
    name="accounts",
    line_table="account_lines",
    separator="|",
    has_header=False,
    schema="account_number string, first_name string, last_name string, partner string",
)

ACCOUNT_DEVICES = Layout(
    name="account_devices",
    line_table="account_device_lines",
    separator="|",
    has_header=True,
    guard=4,
    schema="""
        account_number string, service_account_id string, physical_device_id string,
        receiver_id string
    """,
)

PROFILES = Layout(
    name="profiles",
    line_table="profile_lines",
    separator=",",
    has_header=True,
    guard=16,
    schema=f"account_number string, receiver_id string, {_HOUSEHOLD_ATTRIBUTES}, test_flag string",
)

EXCLUSIONS = Layout(
    name="exclusions",
    line_table="exclusion_lines",
    separator=",",
    has_header=True,
    schema="receiver_id string",
)

TELEMETRY = Layout(
    name="telemetry",
    line_table="telemetry_lines",
    separator=",",
    has_header=True,
    guard=13,
    schema="""
        is_test_device string, start_time string, stb_version string, stb_ip string, mac string,
        partner_id string, make string, stb_type string, receiver_id string,
        content_type_id string,
        total_startup_time double, total_network_time double,
        load_bucket_time double, prepare_to_play_bucket_time double, play_bucket_time double,
        drm_ready_bucket_time double, decoder_streaming_bucket_time double,
        notify_playing_bucket_time double,
        main_manifest_request_time double, first_profile_manifest_request_time double,
        first_fragment_request_time double, license_request_time double,
        main_manifest_requests int, main_manifest_total_time double,
        profile_manifest_requests int, profile_manifest_total_time double,
        fragment_requests int, fragment_total_time double,
        is_live_flag int, needed_license_flag int, did_abr_switch_flag int, is_fog_enabled int,
        is_dd_plus int, is_demuxed int, asset_duration int, tune_success int
    """,
)

LAYOUTS = (ACCOUNTS, ACCOUNT_DEVICES, PROFILES, EXCLUSIONS, TELEMETRY)

PROFILE_ATTRIBUTES = tuple(name for name in PROFILES.columns if name != "receiver_id")
ENRICHED_COLUMNS = (*TUNE_FIELDS, *PROFILE_ATTRIBUTES)
ENRICHED_SCHEMA = f"{TUNE_SCHEMA}, {HOUSEHOLD_SCHEMA}, test_flag string"
