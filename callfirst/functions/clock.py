"""Wall-clock arithmetic in whole microseconds.

Lead and event times carry no zone. Comparing them as integers keeps window edges and session gaps
exact, and keeps the session's time zone and its daylight saving out of every result.
"""

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_epoch_micros(timestamp: str) -> str:
    """Microseconds from 1970-01-01 to a ``timestamp_ntz``."""
    return (
        f"(({timestamp} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND)"
    )


def floor_to_interval(moment: str, width: int) -> str:
    """The start of the ``width``-microsecond interval in which ``moment`` lies."""
    return f"({moment} - pmod({moment}, {width}))"


def is_weekend(day: str) -> str:
    """Whether a date is a Saturday or a Sunday."""
    return f"(weekday({day}) >= 5)"
