"""Parse raw access-log lines into requests with user ids, searches and views.

Parsing is row-wise, so the log is scanned once and never shuffled. Token decryption costs several times as much as
everything else, so it runs last, after all other filters. Columns other than ``line`` are passed through.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.requests import (
    agent_value,
    is_search,
    local_day,
    log_instant,
    search_value,
    search_values,
    viewed_article,
)
from porchlight.functions.text import split_literal, without_trailing
from porchlight.functions.tokens import TokenCipher, claim, decrypt, token_bytes
from porchlight.operators.frames import (
    repartition_across_cores,
    with_columns_evaluated_once,
    lookup_join,
)
from porchlight.rules import AGENT_KEYS, LOCAL_TIMEZONE, LOG_FIELD_POSITIONS, TAGS

_MIN_FIELD_COUNT = max(LOG_FIELD_POSITIONS.values()) + 1


def with_log_fields(lines: DataFrame) -> DataFrame:
    """Add ``is_request`` and the raw ``log_time``, ``host``, ``uri``, ``token`` and ``agent`` fields of each line.

    A line is a request when it has all of those fields, ignoring trailing tabs.
    """
    split_fields = split_literal(
        without_trailing("line", "\t"), "\t", _MIN_FIELD_COUNT + 1
    )
    field_exprs = {
        name: f"get(_fields, {position})"
        for name, position in LOG_FIELD_POSITIONS.items()
    }
    field_exprs["uri"] = (
        f"coalesce(get(split({field_exprs.pop('request')}, ' ', 3), 1), '')"
    )
    return with_columns_evaluated_once(lines, _fields=split_fields).selectExpr(
        *lines.columns,
        f"size(_fields) >= {_MIN_FIELD_COUNT} AS is_request",
        *(f"{expr} AS {name}" for name, expr in field_exprs.items()),
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse lines into fields, dropping those that are not requests."""
    return with_log_fields(lines).filter("is_request").drop("line", "is_request")


def with_agent_columns(
    requests: DataFrame, keys: Mapping[str, str] = AGENT_KEYS
) -> DataFrame:
    """Add one column for each selected key of the ``key=value;key=value`` agent header."""
    return requests.withColumns(
        {name: agent_value("agent", key) for name, key in keys.items()}
    )


def with_user_id(requests: DataFrame, cipher: TokenCipher) -> DataFrame:
    """Add the token's ``user_id`` claim, or ``''`` when the token cannot be decoded."""
    encrypted = requests.withColumn("_sealed", token_bytes("token"))
    decrypted = encrypted.withColumn(
        "_payload", decrypt(requests.sparkSession, "_sealed", cipher)
    )
    return with_columns_evaluated_once(
        decrypted, user_id=claim("_payload", "user_id")
    ).drop("_sealed", "_payload")


def with_date_columns(requests: DataFrame, timezone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Add the request's epoch time, local date, previous (snapshot) date, file key and late-arrival flag."""
    return _with_event_day(requests, timezone).selectExpr(
        *requests.columns,
        "unix_millis(instant) AS epoch_ms",
        "event_day",
        "date_sub(event_day, 1) AS previous_day",
        "replace(string(event_day), '-') AS file_key",
        "event_day < log_day AS is_late",
    )


def _with_event_day(requests: DataFrame, timezone: str) -> DataFrame:
    return requests.withColumn("instant", log_instant("log_time")).withColumn(
        "event_day", local_day("instant", timezone)
    )


def extract_valid_requests(
    lines: DataFrame,
    cipher: TokenCipher,
    uri_filter: Column | None = None,
    timezone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Return the requests that have a ``uri``, ``city_id`` and ``user_id``, with those columns and ``event_day``.

    ``uri_filter`` is a predicate on ``uri``, such as :func:`is_detail_view`, and is applied before decryption.
    """
    requests = parse_requests(repartition_across_cores(lines)).filter(
        F.col("uri") != "" if uri_filter is None else uri_filter
    )
    with_city = with_columns_evaluated_once(
        requests, city_id=agent_value("agent", AGENT_KEYS["city_id"])
    ).filter("city_id != ''")
    valid_requests = with_user_id(with_city, cipher).filter("user_id != ''")
    passthrough_columns = (name for name in lines.columns if name != "line")
    return _with_event_day(valid_requests, timezone).selectExpr(
        *passthrough_columns, "user_id", "city_id", "uri", "event_day"
    )


def with_outcome(lines: DataFrame, cipher: TokenCipher) -> DataFrame:
    """Add each line's ``user_id`` and validation ``outcome``: ``valid``, or the first rejection reason."""
    parsed = with_log_fields(repartition_across_cores(lines)).withColumn(
        "token", F.expr("if(is_request, token, '')")
    )
    outcome = (
        F.when(~F.col("is_request"), "short")
        .when(F.col("user_id") == "", "no_user")
        .when(F.col("uri") == "", "no_uri")
        .when(agent_value("agent", AGENT_KEYS["city_id"]) == "", "no_city")
        .otherwise("valid")
    )
    return with_user_id(parsed, cipher).select(
        *lines.columns, "user_id", outcome.alias("outcome")
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count lines and distinct users per daily log file and outcome."""
    per_user = outcomes.groupBy("log_day", "outcome", "user_id").count()
    return per_user.groupBy("log_day", "outcome").agg(
        F.sum("count").alias("n_lines"),
        F.count_if(F.col("user_id") != "").alias("n_users"),
    )


def is_list_search() -> Column:
    """Return a predicate for the requests that :func:`searches` keeps."""
    return is_search("uri")


def is_detail_view() -> Column:
    """Return a predicate for detail-page requests."""
    return viewed_article("uri").isNotNull()


def searches(requests: DataFrame) -> DataFrame:
    """Filter requests to list searches and add the six tag values of each search."""
    return requests.filter(is_search("uri")).withColumns(
        {tag: search_value("uri", tag) for tag in TAGS}
    )


def views(requests: DataFrame, articles: DataFrame) -> DataFrame:
    """Filter requests to detail-page views and join each to its listing in ``articles``."""
    return lookup_join(
        with_columns_evaluated_once(requests, article_id=viewed_article("uri")),
        articles,
        ["article_id"],
    )


def with_intent(requests: DataFrame) -> DataFrame:
    """Replace ``uri`` with ``search``, a struct of six tag values, and ``article_id``. At most one is non-null."""
    return requests.withColumns(
        {"search": search_values("uri"), "article_id": viewed_article("uri")}
    ).drop("uri")
