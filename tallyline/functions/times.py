"""Timestamp arithmetic in integer microseconds and UTC, independent of the session time zone."""

from tallyline.functions.columns import quoted

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
WINDOW_SECONDS = 5


def parse_utc(text: str, pattern: str) -> str:
    """Parse a naive timestamp as UTC, returning null if it is invalid or doesn't match ``pattern``."""
    return f"try_to_timestamp(concat({text}, 'Z'), {quoted(pattern + 'X')})"


def micros_between(start: str, end: str) -> str:
    """Compute the microseconds elapsed from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def micros_to_seconds(micros: str) -> str:
    """Convert microseconds to fractional seconds."""
    return f"(double({micros}) / {MICROS_PER_SECOND})"


def seconds_between(start: str, end: str) -> str:
    """Compute the fractional seconds elapsed from ``start`` to ``end``."""
    return micros_to_seconds(micros_between(start, end))


def add_seconds(ts: str, seconds: int) -> str:
    """Add elapsed seconds to ``ts``, unaffected by daylight saving transitions."""
    return f"timestamp_micros(unix_micros({ts}) + {seconds * MICROS_PER_SECOND}L)"


def window_start(ts: str, seconds: int = WINDOW_SECONDS) -> str:
    """Return the start of the epoch-aligned tumbling window containing ``ts``."""
    return f"timestamp_micros({_floor_micros(ts, seconds * MICROS_PER_SECOND)})"


def utc_date(ts: str) -> str:
    """Return the UTC calendar date of ``ts``."""
    return f"date_from_unix_date(int({_floor_micros(ts, MICROS_PER_DAY)} div {MICROS_PER_DAY}))"


def _floor_micros(ts: str, interval_micros: int) -> str:
    return f"(unix_micros({ts}) - pmod(unix_micros({ts}), {interval_micros}))"
