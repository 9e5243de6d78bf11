"""Arithmetic on ``timestamp_ntz`` that is independent of the session time zone.

``date_trunc`` and ``unix_micros`` convert to a zoned timestamp, which shifts wall-clock times
that fall into a daylight-saving gap.
"""

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def epoch_micros(timestamp: str) -> str:
    """Return the wall-clock microseconds since 1970-01-01 00:00:00."""
    seconds = (
        f"CAST({timestamp} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS DECIMAL(18, 6))"
    )
    return f"bigint({seconds} * {MICROS_PER_SECOND})"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate the timestamp to the start of the hour."""
    return f"(CAST(date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp})))"


def week_start(timestamp: str) -> str:
    """Return the date of the Monday on or before the timestamp."""
    return f"trunc(date({timestamp}), 'week')"
