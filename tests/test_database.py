"""Tests for catalog tables and for JDBC reads and writes against an in-memory Derby database in the Spark JVM."""

import os
from datetime import datetime

import pytest
from porchlight.sources.tables import load_catalog_tables
from tests.helpers import assert_rows_equal, make_df

SCHEMA = "id bigint, price bigint, updated_at timestamp_ntz"
COLUMNS = ["id", "price", "updated_at"]
ROWS = [
    (-(2**62), 2**63 - 1, datetime(2024, 3, 10, 2, 30, 0, 123456)),
    (None, 1, None),
    (5, None, None),
    (2**62, 0, None),
]


def test_catalog_tables_conform_to_declared_schema(spark):
    spark.sql("CREATE DATABASE estate")
    source_df = make_df(
        spark, "extra int, inventory_type string, inventory_id int", [(0, "A", 1)]
    )
    source_df.write.saveAsTable("estate.inventory_level")
    levels_df = load_catalog_tables(spark, "estate")["inventory_level"]
    assert levels_df.dtypes == [
        ("inventory_id", "bigint"),
        ("inventory_type", "string"),
    ]
    assert_rows_equal(levels_df, [(1, "A")])
