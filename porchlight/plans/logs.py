"""Queries on the access log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.functions.tokens import TokenCipher
from porchlight.jobs import logs
from porchlight.operators import access_log
from porchlight.operators.frames import repartition_across_cores
from porchlight.operators.listings import LISTING_KEY
from porchlight.plans.defaults import SAMPLE_CIPHER, create_scratch_store
from porchlight.rules import AGENT_KEYS, TAGS
from porchlight.sources.scratch import new_scratch_path
from porchlight.sources.tables import load_folder_tables
from porchlight.sources.text import TextFolder


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the time, host, URI, token and agent from each log line that is long enough to be a request."""
    return _read_requests(spark, folder).select(
        "line_id", "log_time", "host", "uri", "token", "agent"
    )


def agent_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the city, app, version and platform from each request's agent header."""
    return access_log.with_agent_columns(_read_requests(spark, folder)).select(
        "line_id", *AGENT_KEYS
    )


def line_users(
    spark: SparkSession, folder: str, cipher: TokenCipher = SAMPLE_CIPHER
) -> DataFrame:
    """Return each request's user id, or ``''`` if its token cannot be decoded."""
    requests_df = access_log.parse_requests(
        repartition_across_cores(load_folder_tables(spark, folder)["access_log"])
    )
    return access_log.with_user_id(requests_df, cipher).select("line_id", "user_id")


def line_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's timestamp, local date, snapshot date, file key and late-arrival flag."""
    requests_df = access_log.with_date_columns(_read_requests(spark, folder))
    return requests_df.select(
        "line_id", "epoch_ms", "event_day", "previous_day", "file_key", "is_late"
    )


def valid_requests(
    spark: SparkSession, folder: str, cipher: TokenCipher = SAMPLE_CIPHER
) -> DataFrame:
    """Return the requests that can update a profile: those with a user, a URI and a city."""
    requests_df = logs.read_logged_requests(load_folder_tables(spark, folder), cipher)
    return requests_df.select("line_id", "user_id", "city_id", "uri", "event_day")


def line_outcomes(
    spark: SparkSession, folder: str, cipher: TokenCipher = SAMPLE_CIPHER
) -> DataFrame:
    """Count valid and rejected lines by daily file and reason, writing rejected lines to a quarantine table."""
    return logs.audit_log_lines(
        load_folder_tables(spark, folder)["access_log"],
        cipher,
        create_scratch_store(spark, "quarantine"),
    )


def searches(
    spark: SparkSession, folder: str, cipher: TokenCipher = SAMPLE_CIPHER
) -> DataFrame:
    """Extract the location, bedroom and price tier filters from each list search."""
    requests_df = logs.read_logged_requests(
        load_folder_tables(spark, folder), cipher, access_log.is_list_search()
    )
    return access_log.searches(requests_df).select("line_id", "user_id", *TAGS)


def views(
    spark: SparkSession, folder: str, cipher: TokenCipher = SAMPLE_CIPHER
) -> DataFrame:
    """Return each detail-page view with the corresponding own or marketing listing."""
    views_df = logs.read_logged_views(load_folder_tables(spark, folder), cipher)
    return views_df.select(
        "line_id", "user_id", "event_day", "article_id", *LISTING_KEY
    )


def exported_history(
    spark: SparkSession, folder: str, cipher: TokenCipher = SAMPLE_CIPHER
) -> DataFrame:
    """Write the listing and community history files from the log, and return their rows."""
    return logs.export_history(
        load_folder_tables(spark, folder), cipher, new_scratch_path(spark, "history")
    )


def archive_and_count_lines(
    spark: SparkSession, folder: str, append_from: date = date(2024, 3, 4)
) -> DataFrame:
    """Archive the log as text partitioned by day (create, overwrite, then append), and count each line per day."""
    log_df = load_folder_tables(spark, folder)["access_log"]
    is_before_cutoff = F.col("log_day") < append_from
    archive = TextFolder(spark, new_scratch_path(spark, "archive"), by_day=True)
    archive.create(log_df.filter(is_before_cutoff))
    archive.overwrite(log_df.filter(is_before_cutoff))
    archive.append(log_df.filter(~is_before_cutoff))
    return archive.read().groupBy("log_day", "line").agg(F.expr("count(*) AS n"))


def _read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return access_log.parse_requests(load_folder_tables(spark, folder)["access_log"])
