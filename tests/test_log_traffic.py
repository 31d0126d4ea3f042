"""Tests that log shipping avoids unnecessary shuffles and write amplification."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from porchlight.operators import messages
from porchlight.streaming.batches import AVAILABLE_NOW
from porchlight.streaming.delivery import (
    deduplicate_messages,
    assign_line_ids_by_offset,
)
from porchlight.streaming.logs import start_follower
from porchlight.streaming.topics import FolderTopic
from tests.helpers import assert_rows_equal, traffic

LINES = 20_000
TEXT_BYTES = 64 * LINES


@pytest.fixture
def lines(spark):
    """Return synthetic log lines with SHA-256 digests as their text."""
    return spark.range(LINES).selectExpr(
        "id AS line_id", "DATE '2024-03-01' AS log_day", "sha2(hex(id), 256) AS line"
    )


@pytest.fixture
def topic(lines, tmp_path):
    populated_topic = FolderTopic(str(tmp_path / "topic"))
    populated_topic.publish(messages.pack(lines, "all"), "all")
    return populated_topic


def _get_compression_codecs(rows) -> set[str]:
    footers = [
        pq.read_metadata(path.removeprefix("file://")) for path in rows.inputFiles()
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_batch_without_duplicates_is_not_shuffled_or_rewritten(
    spark, store, lines, topic
):
    with traffic(spark) as metrics, store.transaction() as txn:
        assert_rows_equal(
            messages.unpack(deduplicate_messages(topic.read(spark), txn)).select(
                lines.columns
            ),
            lines,
        )
    assert metrics["shuffled_bytes"] + metrics["written_bytes"] < TEXT_BYTES / 10
    assert _get_compression_codecs(topic.read(spark)) == {"ZSTD"}


def test_only_duplicate_raw_messages_are_shuffled(spark, store, lines, topic):
    offset_columns = {"partition": F.lit(0), "offset": F.expr("line_ids[0]")}
    raw_df = topic.read(spark).withColumns(
        {**offset_columns, "line_ids": F.expr("CAST(NULL AS array<bigint>)")}
    )
    with traffic(spark) as metrics, store.transaction() as txn:
        numbered_df = assign_line_ids_by_offset(
            raw_df.union(raw_df.filter("offset = 0")), "log", txn
        )
        assert_rows_equal(
            messages.unpack(numbered_df).select("line"), lines.select("line")
        )
    assert metrics["shuffled_bytes"] < TEXT_BYTES / 2


def test_follower_has_low_write_amplification(spark, store, lines, tmp_path):
    (tmp_path / "access.20240301.log").write_text(
        "".join(f"{row.line}\n" for row in lines.collect())
    )
    output_topic = FolderTopic(str(tmp_path / "followed"))
    with traffic(spark) as metrics:
        start_follower(
            f"{tmp_path}/access.%Y%m%d.log", output_topic, store, pause=AVAILABLE_NOW
        ).awaitTermination()
    assert_rows_equal(
        messages.unpack(output_topic.read(spark)).select("line"), lines.select("line")
    )
    assert metrics["written_bytes"] < 1.5 * TEXT_BYTES


def test_get_latest_deliveries_shuffles_only_redelivered_lines(spark, lines, tmp_path):
    original_df = lines.selectExpr("*", "0L AS file_no", "line_id + 1 AS line_no")
    redelivered_df = original_df.filter("line_no = 7").withColumns(
        {"line_id": F.lit(LINES).cast("bigint"), "line": F.lit("whole")}
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    for name, shipment_df in {"first": original_df, "second": redelivered_df}.items():
        topic.publish(messages.pack(shipment_df, name), name)
    expected_df = original_df.selectExpr(
        "log_day", "line_no", "if(line_no = 7, 'whole', line)", "if(line_no = 7, 2, 1)"
    )
    with traffic(spark) as metrics:
        assert_rows_equal(
            messages.get_latest_deliveries(topic.read(spark), ["log_day", "line_no"]),
            expected_df,
        )
    assert metrics["shuffled_bytes"] + metrics["written_bytes"] < TEXT_BYTES / 4
