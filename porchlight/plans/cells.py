"""Queries on the wide-column profile table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.functions.times import timestamp_ntz_literal
from porchlight.jobs.cells import merge_writes
from porchlight.jobs.layout import CELLS
from porchlight.operators import cells
from porchlight.operators.cells import CellFilter
from porchlight.operators.frames import union_all
from porchlight.plans.defaults import create_scratch_store
from porchlight.rules import SCORED_DAYS_CELLS, TAGS_FAMILY
from porchlight.sources.tables import load_folder_tables

# Match profiles whose city tag is not just city 1 with a zero score, and whose visits were scored recently.
ACTIVE_PROFILE_FILTERS = (
    CellFilter((TAGS_FAMILY, "city"), "!=", '{"1":"0"}'),
    CellFilter(SCORED_DAYS_CELLS["visit"], ">=", '{"2024-02-20'),
)


def get_latest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each cell."""
    return cells.current(load_folder_tables(spark, folder)["profile_cells"])


def merged_writes(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2024, 2, 19)
) -> DataFrame:
    """Store the cell writes before ``cutoff``, merge in the remaining writes, and return the resulting table."""
    writes_df = load_folder_tables(spark, folder)["profile_cells"]
    is_before_cutoff = F.col("written_at") < timestamp_ntz_literal(cutoff)
    store = create_scratch_store(spark, "cells")
    merge_writes(writes_df.filter(is_before_cutoff), store)
    merge_writes(writes_df.filter(~is_before_cutoff), store)
    return store.read(CELLS)


def get_tag_cells_for_users_with_likes(
    spark: SparkSession,
    folder: str,
    qualifiers: Sequence[str] = ("block", "bedrooms", "price"),
) -> DataFrame:
    """Look up the given tag cells for all users with an active like."""
    keys_df = (
        load_folder_tables(spark, folder)["member_likes"]
        .filter("status = 1")
        .selectExpr("string(user_id) AS row_key")
    )
    matched_df = cells.lookup_cells(
        get_latest_cells(spark, folder), keys_df, TAGS_FAMILY, qualifiers
    )
    return matched_df.select("row_key", "qualifier", "cell_value")


def scan_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return one record per row key, with its cells keyed by name."""
    return cells.scan_rows(get_latest_cells(spark, folder))


def scan_rows_by_key_pattern(
    spark: SparkSession,
    folder: str,
    pattern: str = "9[0-6]",
    limit: int = cells.REGEX_SCAN_LIMIT,
) -> DataFrame:
    """Return the first ``limit`` rows whose key matches a regular expression."""
    return cells.scan_regex(get_latest_cells(spark, folder), pattern, limit)


def scan_rows_by_filters(
    spark: SparkSession,
    folder: str,
    pattern: str = "7$",
    filters: Sequence[CellFilter] = ACTIVE_PROFILE_FILTERS,
    modes: Sequence[str] = ("all", "any"),
    limit: int = cells.FILTERED_SCAN_LIMIT,
) -> DataFrame:
    """For each mode, return the first ``limit`` rows that match all or any of the key pattern and cell filters."""
    cells_df = get_latest_cells(spark, folder)
    scans_by_mode = {
        mode: cells.scan_where(cells_df, pattern, filters, mode, limit)
        for mode in modes
    }
    return union_all(
        *(
            df.select(F.lit(mode).alias("pass_mode"), "*")
            for mode, df in scans_by_mode.items()
        )
    )
