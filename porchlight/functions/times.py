"""Date and timestamp helpers. The tables store local time without a time zone (``timestamp_ntz``)."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from porchlight.functions.text import parsed_if

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def parse_date(text: str) -> Column:
    """Parse a date such as ``2024-02-01``; null for any other format."""
    return parsed_if(text, _DATE_PATTERN, "date")


def parse_timestamp_ntz(text: str) -> Column:
    """Parse a timestamp such as ``2024-02-01 10:00:00``, with optional fractional seconds; null for any other format."""
    return parsed_if(
        text, _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?", "timestamp_ntz"
    )


def format_timestamp_ntz(timestamp: str) -> Column:
    """Format a timestamp for stored cells, always with fractional seconds: ``2024-02-01 10:00:00.0``."""
    return F.regexp_replace(F.expr(f"string({timestamp})"), r"(:[0-9]{2})\z", "$1.0")
