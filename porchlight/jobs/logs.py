"""Batch jobs that process the access log."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.tokens import TokenCipher
from porchlight.jobs.layout import QUARANTINE
from porchlight.operators import access_log, history, listings
from porchlight.operators.activity import get_listing_tags
from porchlight.session import run_concurrently
from porchlight.sources.scratch import materialize
from porchlight.sources.store import Store
from porchlight.sources.tables import Tables
from porchlight.sources.text import TextFolder

FEEDS = ("listing", "community")


def read_logged_requests(
    tables: Tables, cipher: TokenCipher, uri_filter: Column | None = None
) -> DataFrame:
    """Return the valid requests in the access log, optionally filtered by a predicate on ``uri``."""
    return access_log.extract_valid_requests(tables["access_log"], cipher, uri_filter)


def read_logged_views(tables: Tables, cipher: TokenCipher) -> DataFrame:
    """Return the detail-page views in the access log, joined to their listings."""
    requests_df = read_logged_requests(tables, cipher, access_log.is_detail_view())
    return access_log.views(requests_df, listings.article_listings(tables["article"]))


def audit_log_lines(
    lines_df: DataFrame, cipher: TokenCipher, quarantine_store: Store
) -> DataFrame:
    """Quarantine invalid lines with their rejection reason, and return line and user counts per day and outcome."""
    classified_df = access_log.with_outcome(lines_df, cipher)
    classified_df = materialize(
        classified_df.withColumn("line", F.expr("if(outcome = 'valid', NULL, line)"))
    )
    with quarantine_store.transaction() as txn:
        txn.upsert(QUARANTINE, classified_df.filter("outcome != 'valid'"))
    return access_log.count_outcomes(classified_df)


def export_history(tables: Tables, cipher: TokenCipher, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/listing`` and ``<output_dir>/community`` with the view history, and return its rows."""
    history_df = materialize(
        history.build_history_from_views(
            read_logged_views(tables, cipher), get_listing_tags(tables)
        )
    )
    spark = history_df.sparkSession

    def export_feed(feed: str) -> None:
        TextFolder(spark, f"{output_dir}/{feed}").overwrite(
            history.format_lines(history_df.filter(F.col("feed") == feed))
        )

    run_concurrently(spark, *(partial(export_feed, feed) for feed in FEEDS))
    return history_df
