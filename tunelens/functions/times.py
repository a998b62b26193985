"""SQL expression builders for UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

HOUR = 3600

# The arrival date of an event, and that of a raw line based on its YYYY/MM/DD file path prefix.
LANDING_DAY = "CAST(landed_at AS date)"
FILE_DAY = "try_cast(replace(left(file_path, 10), '/', '-') AS date)"

# A device's clock is trusted if the event time is within this tolerance of the landing time.
TIMELINESS_TOLERANCE_SECONDS = 2 * HOUR
IS_TIMELY = f"((abs(event_time - landed_at) <= INTERVAL {TIMELINESS_TOLERANCE_SECONDS} SECONDS) IS TRUE)"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} \d\d:\d\d:\d\d\z"


def epoch_second(timestamp: str) -> str:
    """Convert a timestamp to seconds since the Unix epoch, rounding down."""
    day = f"CAST({timestamp} AS date)"
    return f"(unix_date({day}) * 86400L + CAST({timestamp} - CAST({day} AS timestamp_ntz) AS bigint))"


def epoch_microsecond(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return f"bigint(CAST({timestamp} - {_EPOCH} AS decimal(19, 6)) * 1000000)"


def from_epoch_second(seconds: str) -> str:
    """Convert seconds since the Unix epoch to a timestamp."""
    return f"({_EPOCH} + INTERVAL 1 SECOND * ({seconds}))"


def to_zoned_timestamp(timestamp: str) -> str:
    """Convert to the time-zone-aware timestamp that watermarks require, truncated to seconds."""
    return f"timestamp_seconds({epoch_second(f'CAST({timestamp} AS timestamp_ntz)')})"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    seconds = epoch_second(timestamp)
    return f"(({seconds} - pmod({seconds}, {bucket_seconds})) DIV {bucket_seconds})"


def time_buckets_within(
    timestamp: str, margin_seconds: int, bucket_seconds: int
) -> str:
    """Return every `time_bucket` that overlaps the range `timestamp` +/- `margin_seconds`."""
    margin = f"INTERVAL {margin_seconds} SECONDS"
    first, last = (
        time_bucket(f"({timestamp} {sign} {margin})", bucket_seconds) for sign in "-+"
    )
    return f"sequence({first}, {last})"


def parse_strict_date(text: str) -> str:
    """Parse a valid date in exact YYYY-MM-DD format, returning null otherwise."""
    return rf"if({text} RLIKE r'{_DATE_PATTERN}\z', try_cast({text} AS date), NULL)"


def parse_strict_timestamp(text: str) -> str:
    """Parse a valid timestamp in exact YYYY-MM-DD HH:MM:SS format, returning null otherwise."""
    return f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"
