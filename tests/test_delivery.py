"""A topic's messages count once each, whoever sent them. The Kafka records here are made up for the tests."""

from random import Random

import pytest

from porchlight.jobs.layout import RELAYED_LOG, UNREADABLE_MESSAGES, WAITING_MESSAGES
from porchlight.operators.id_runs import encode_id_runs, with_membership_flags
from porchlight.operators.messages import MESSAGE_SCHEMA
from porchlight.streaming import logs, topics
from porchlight.streaming.batches import AVAILABLE_NOW
from porchlight.streaming.delivery import release_complete_shipments
from porchlight.streaming.topics import (
    EARLIEST,
    LATEST,
    RECORD_SCHEMA,
    KafkaTopic,
    KafkaRecordFolder,
    Subscription,
)
from tests.helpers import assert_rows_equal, make_df


def make_two_message_shipment(shipment_id: str, first_line_id: int) -> list[tuple]:
    return [
        (f"2024-03-01/{n}", "a\nb", [n, n + 1], shipment_id, 4, 7, n)
        for n in (first_line_id, first_line_id + 2)
    ]


def collect_released_messages(store, messages: list, joined_late: bool = False) -> list:
    records_df = topics.to_kafka_records(
        make_df(store.spark, MESSAGE_SCHEMA, messages)
    ).selectExpr("*", "0 partition", "0L offset")
    with store.transaction() as txn:
        return release_complete_shipments(
            topics.from_kafka_records(records_df), txn, joined_late
        ).collect()


def test_run_length_encoding_preserves_id_membership(spark):
    rng = Random(0)
    boundary_ids = [-(1 << 63), (1 << 63) - 1]
    lookup_ids = [*range(-300, 300), *range(65_400, 65_700), *boundary_ids]
    member_ids = {
        *boundary_ids,
        *range(-130, 70),
        *range(65_500, 65_600),
        *rng.sample(lookup_ids, 200),
    }
    runs_df = encode_id_runs(
        make_df(spark, "id bigint", zip([*member_ids, *member_ids])), "id"
    )
    flagged_df = with_membership_flags(
        make_df(spark, "id bigint", zip(lookup_ids)),
        "id",
        runs_df,
        {"held": "true", "other": "false"},
    )
    assert_rows_equal(
        flagged_df,
        [(lookup_id, lookup_id in member_ids, False) for lookup_id in lookup_ids],
    )
    assert_rows_equal(
        encode_id_runs(spark.range(5, 70_000), "id"), [(5, 65_535), (65_536, 69_999)]
    )


def test_kafka_records_are_deduplicated_and_buffered_until_shipment_is_complete(store):
    first, second = make_two_message_shipment("morning", 1)
    for batch, expected in (
        ([second, second], []),
        ([second, first], [first, second]),
        ([first], []),
    ):
        assert_rows_equal(collect_released_messages(store, batch), expected)
    with pytest.raises(ValueError, match="one shipper"):
        collect_released_messages(store, [(first[0], "other\nlines", *first[2:])])


def test_partial_shipment_is_released_and_logged_after_late_start_or_newer_shipment(
    store, caplog
):
    truncated, delayed, complete = (
        make_two_message_shipment(f"shipment {n}", 4 * n) for n in range(3)
    )
    assert_rows_equal(
        collect_released_messages(store, [truncated[1], delayed[0]], joined_late=True),
        [truncated[1]],
    )
    assert_rows_equal(
        collect_released_messages(store, complete, joined_late=True),
        [delayed[0], *complete],
    )
    assert_rows_equal(
        collect_released_messages(store, [delayed[1]], joined_late=True), [delayed[1]]
    )
    assert store.read(WAITING_MESSAGES).isEmpty()
    assert all(f"shipment {n} without 2 of its lines" in caplog.text for n in (0, 1))


def test_kafka_reader_options_set_starting_offsets_and_batch_size():
    topic = KafkaTopic("broker:9092", "log")
    options = topic.reader_options(Subscription("offsets", batch_size=50))
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (LATEST, 50)
    assert (
        topic.reader_options(Subscription("offsets", {0: 17}))["startingOffsets"]
        == '{"log": {"0": 17}}'
    )


@pytest.mark.parametrize(("start", "early"), [(LATEST, []), ({0: 1}, ["b", "c"])])
def test_raw_messages_are_deduplicated_by_offset_and_quarantined_if_unreadable(
    spark, inbox, store, start, early
):
    later_records = [
        (b"0", b"b\nc", 0, 1),
        (None, b"b\nc", 0, 2),
        (b"\xff", b"", 1, 0),
        (b"0", None, 0, 3),
    ]
    for records in (
        [(b"0", b"a", 0, 0), later_records[0]],
        [*later_records, *later_records, (b"0", b"\xff", 0, 9)],
    ):
        inbox.rows(RECORD_SCHEMA, records)
        subscription = Subscription(inbox.checkpoint, start)
        logs.start_relay(
            KafkaRecordFolder(inbox.path), store, subscription, AVAILABLE_NOW
        ).awaitTermination()
    relayed = store.read(RELAYED_LOG).orderBy("line_id").collect()
    assert [(row.line_id - relayed[0].line_id, row.line) for row in relayed] == list(
        enumerate([*early, "b", "c", ""])
    )
    assert_rows_equal(
        store.read(UNREADABLE_MESSAGES),
        [(0, 3, "no value", b"0", None), (0, 9, "not UTF-8", b"0", b"\xff")],
    )


def test_relay_handles_mixed_message_formats_and_offsets_reused_across_topics(
    spark, store, tmp_path
):
    for name in ("first", "second"):
        topic = topics.FolderTopic(tmp_path / name)
        subscription = Subscription(tmp_path / f"{name}-offsets", EARLIEST)
        topic.publish(
            make_df(
                spark,
                MESSAGE_SCHEMA,
                [*make_two_message_shipment("ours", 1), ("0", "c"), ("0", "c")],
            ),
            "mixed",
        )
        logs.start_relay(topic, store, subscription, AVAILABLE_NOW).awaitTermination()
    assert_rows_equal(
        store.read(RELAYED_LOG).select("line_no", "line"),
        [*enumerate("abab", 1), *[(None, "c")] * 4],
    )
