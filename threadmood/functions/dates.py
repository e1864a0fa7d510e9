"""Date expressions on epoch seconds that are independent of the session time zone."""

from __future__ import annotations

from threadmood.functions.syntax import literal

HOUR = 3_600
DAY = 86_400

# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z. Values outside this range map to a NULL date.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def _if_in_date_range(seconds: str, value: str) -> str:
    return f"if({seconds} >= {MIN_EPOCH_SECONDS} AND {seconds} <= {MAX_EPOCH_SECONDS}, {value}, NULL)"


def epoch_date(seconds: str, tz: str = "UTC") -> str:
    """Convert epoch seconds to a date in time zone ``tz``, or NULL outside the years 1 to 9999."""
    if tz != "UTC":
        local_ts = f"from_utc_timestamp(timestamp_seconds({seconds}), {literal(tz)})"
        seconds = _if_in_date_range(seconds, f"unix_seconds({local_ts})")
    return _if_in_date_range(
        seconds, f"date_from_unix_date(int(floor({seconds} / {DAY})))"
    )


def epoch_month(seconds: str) -> str:
    """Format epoch seconds as a UTC ``yyyy-MM`` month."""
    return f"left(string({epoch_date(seconds)}), 7)"


def hour_start(seconds: str) -> str:
    """Truncate epoch seconds to the start of the hour."""
    return f"try_subtract({seconds}, pmod({seconds}, {HOUR}))"


def event_time(seconds: str) -> str:
    """Convert epoch seconds to an event-time timestamp for watermarking.

    Watermarks start at the epoch and timestamps can overflow, so out-of-range values are clamped.
    Clamping preserves ordering and never increases the gap between two values.
    """
    return f"timestamp_seconds(least(greatest({seconds}, 1), {MAX_EPOCH_SECONDS}))"


def date_sequence(start_date: str, end_date: str) -> str:
    """Return an array of all dates from ``start_date`` to ``end_date``, inclusive."""
    epoch_days = f"sequence(unix_date({start_date}), unix_date({end_date}))"
    return f"transform({epoch_days}, _day -> date_from_unix_date(_day))"
