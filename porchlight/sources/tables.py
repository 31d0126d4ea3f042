"""Schemas and loaders for the input tables."""

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "access_log": "line_id bigint, log_day date, line string",
    "history_lines": "feed string, line string",
    "profile_cells": "row_key string, col_family string, qualifier string, cell_value string, written_at timestamp_ntz",
    "inventory": (
        "id bigint, house_id bigint, city_id bigint, is_real int, survey_status int, verify_status int, status int, "
        "price bigint, area double, provider_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "house": "id bigint, community_id bigint, bedrooms int, orientation string, floor_no int, total_floors int",
    "community": "id bigint, city_id bigint, district_id bigint, block_id bigint",
    "marketing_inventory": (
        "id bigint, city_id bigint, district_id bigint, block_id bigint, community_id bigint, bedrooms int, "
        "orientation string, floor_no int, total_floors int, audit_status int, price bigint, area double, "
        "provider_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, publish_time timestamp_ntz"
    ),
    "inventory_level": "inventory_id bigint, inventory_type string",
    "article": "id bigint, inventory_id bigint, resource int",
    "member_likes": "user_id bigint, inventory_id bigint, a_id bigint, status int",
    "member_demand": (
        "id bigint, user_id bigint, city_id bigint, district_id string, block_id string, bedrooms string, "
        "lower_price bigint, upper_price bigint, updated_at timestamp_ntz"
    ),
    "user_daily": "user_id bigint, visit_item_invs_a string, link_invs_a string, p_dt date",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Jobs look up their inputs by name, so a plain dict of DataFrames can replace the loaders below.
Tables = Mapping[str, DataFrame]


class LiveTables(Tables):
    """A mapping that reloads a table on every lookup, so that long-running jobs see fresh data."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = load_table

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def load_folder_tables(spark: SparkSession, base_dir: str) -> Tables:
    """Load the tables stored as ``<base_dir>/<name>.parquet``."""
    return LiveTables(
        lambda name: spark.read.schema(SCHEMAS[name]).parquet(
            table_path(base_dir, name)
        )
    )


def load_catalog_tables(spark: SparkSession, database: str) -> Tables:
    """Load the tables from a catalog database, such as a Hive warehouse or a JDBC catalog."""

    def load_table(name: str) -> DataFrame:
        spark.catalog.refreshTable(f"{database}.{name}")
        return spark.table(f"{database}.{name}").to(StructType.fromDDL(SCHEMAS[name]))

    return LiveTables(load_table)
