"""Parsing of access log request fields: user agent, timestamp, search parameters and viewed article."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from porchlight.functions.caching import built_once
from porchlight.functions.text import lookup, escape_regex
from porchlight.rules import (
    SEARCH_CODES,
    SEARCH_PARAMETERS,
    SEARCH_PREFIX,
    TAGS,
    VIEW_PATTERN,
)

_LOG_TIMESTAMP_PATTERN = r"\A\[[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\]\z"
_SECONDS_PER_DAY = 86_400


@built_once
def agent_value(agent: str, key: str) -> Column:
    """Extract the first non-empty value after ``;key=``, falling back to ``key=`` anywhere and then to ``''``."""
    header = F.expr(agent)
    pattern = f"{escape_regex(key)}=([^;]+)"
    delimited_value = F.regexp_extract(header, f";{pattern}", 1)
    return F.when(delimited_value != "", delimited_value).otherwise(
        F.regexp_extract(header, pattern, 1)
    )


@built_once
def log_instant(log_time: str) -> Column:
    """The instant in a time such as ``[2024-03-01T10:00:00+08:00]``; null for any other layout or an unreal date."""
    return F.when(
        F.expr(log_time).rlike(_LOG_TIMESTAMP_PATTERN),
        F.expr(f"try_cast(substring({log_time}, 2, 25) AS timestamp)"),
    )


@built_once
def local_day(instant: str, zone: str) -> Column:
    """Return the calendar date of a timestamp in ``zone``, regardless of the session time zone."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(F.expr(instant), zone))
    return F.date_from_unix_date(F.floor(local_seconds / _SECONDS_PER_DAY).cast("int"))


@built_once
def is_search(uri: str) -> Column:
    """Return whether a URI is a list search with a query string."""
    return F.expr(uri).startswith(SEARCH_PREFIX) & (F.expr(uri) != SEARCH_PREFIX)


@built_once
def search_value(uri: str, tag: str) -> Column:
    """Extract the search filter value for one tag: ``''`` if absent and ``'0'`` for an unknown option.

    The last well-formed ``name=value`` pair takes precedence; values are not URL-decoded.
    """
    prefix_pattern = rf"(?s)\A{escape_regex(SEARCH_PREFIX)}(?:.*&)?"
    value = F.regexp_extract(
        F.expr(uri),
        rf"{prefix_pattern}{SEARCH_PARAMETERS[tag]}=([^&=]++)=*+(?:&|\z)",
        1,
    )
    if tag not in SEARCH_CODES:
        return value
    return F.coalesce(lookup(value, {"": "", **SEARCH_CODES[tag]}), F.lit("0"))


@built_once
def search_values(uri: str) -> Column:
    """Extract all six search filter values as a struct; null for non-search URIs."""
    return F.when(
        is_search(uri), F.struct(*(search_value(uri, tag).alias(tag) for tag in TAGS))
    )


@built_once
def viewed_article(uri: str) -> Column:
    """Extract the article id from a detail-page URI; null for other URIs and for ids that overflow 64 bits."""
    digits = F.regexp_extract(F.expr(uri), VIEW_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))
