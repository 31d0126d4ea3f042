"""Tests that small-batch optimizations add no overhead to large batches."""

from porchlight.jobs.layout import CITY_DEMANDS, GATES, SEEN
from porchlight.operators.activity import ScoringState, compute_triggered_activity
from porchlight.operators.frames import prefilter_by_keys
from porchlight.sources.scratch import materialize
from porchlight.sources.tables import SCHEMAS
from tests.helpers import assert_rows_equal, make_df


def test_prefilter_is_skipped_when_keys_are_larger_than_table(spark, all_tables_large):
    df = materialize(spark.range(20_000).selectExpr("id", "xxhash64(id) AS price"))
    assert prefilter_by_keys(df, spark.range(1500)).count() == 1500
    assert (
        prefilter_by_keys(df, spark.range(200_000).selectExpr("id % 15000 AS id")) is df
    )


def test_users_active_on_multiple_days_are_looked_up_once(spark, capsys):
    event_day_expr = "date_add(DATE '2024-03-01', int(id DIV 100)) AS event_day"
    columns = (
        "id AS line_id",
        "string(id % 100) AS user_id",
        "'1' AS city_id",
        "'/' AS uri",
        event_day_expr,
    )
    tables = {name: make_df(spark, name) for name in SCHEMAS}
    state = ScoringState(
        *(make_df(spark, table.schema) for table in (SEEN, CITY_DEMANDS, GATES))
    )
    activity = compute_triggered_activity(
        spark.range(2000).selectExpr(*columns), tables, lambda _: state
    )
    filtered_df = activity.audience.narrow(spark.range(500), "id")
    filtered_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert_rows_equal(filtered_df, spark.range(100))
