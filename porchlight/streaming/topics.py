"""Topics for packed log lines, backed by Kafka or by a directory."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators.messages import HEADER_SCHEMA, MESSAGE_SCHEMA
from porchlight.sources.files import LOG_PARQUET_OPTIONS, Folder
from porchlight.streaming.batches import create_file_reader

EARLIEST, LATEST = STARTS = ("earliest", "latest")

# Record columns provided by Spark's Kafka connector.
RECORD_SCHEMA = "key binary, value binary, partition int, offset bigint, headers array<struct<key: string, value: binary>>"

_LINES_HEADER = "lines"
_TOPIC_START_KEY = "topic_start"
_SHIPMENT_NUMBER_EXPR = (
    "bigint(left(substring_index(_metadata.file_path, '/batch-', -1), 12))"
)


@dataclass(frozen=True)
class Subscription:
    """Consumer settings for reading a topic.

    ``start`` is one of :data:`STARTS` or, for Kafka records, the starting offset of each partition. It applies only to
    the first run; later runs resume from ``checkpoint``. ``batch_size`` is the per-batch limit, counted in messages
    for Kafka and in files for a directory.
    """

    checkpoint: str
    start: str | Mapping[int, int] = LATEST
    batch_size: int | None = None

    def __post_init__(self) -> None:
        if isinstance(self.start, str) and self.start not in STARTS:
            raise ValueError(
                f"a consumer starts at one of {STARTS}, not {self.start!r}"
            )

    def settled_start(
        self, spark: SparkSession, resolve_start: Callable[[], object]
    ) -> object:
        """Return the checkpointed start position, computing it with ``resolve_start`` and saving it on the first run."""
        checkpoint_dir = Folder(spark, self.checkpoint)
        if not checkpoint_dir.exists(_TOPIC_START_KEY):
            staging_dir = checkpoint_dir.new_name("_draft-")
            checkpoint_dir.write_text(
                f"{staging_dir}/number", json.dumps(resolve_start())
            )
            checkpoint_dir.publish(staging_dir, _TOPIC_START_KEY)
        return json.loads(checkpoint_dir.read_text(f"{_TOPIC_START_KEY}/number"))


class Feed(Protocol):
    """The consumer interface of a topic. Consumers track their offsets under its ``name``."""

    name: str

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        """Return a stream of messages, each with its ``partition`` and ``offset``."""

    def delivers_whole(self, subscription: Subscription) -> bool:
        """Return whether every shipment is delivered exactly once and within a single batch."""


class Topic(Feed, Protocol):
    def publish(self, messages: DataFrame, shipment: str) -> None:
        """Publish one shipment of messages. It may be resent under the same name after a restart."""


@dataclass(frozen=True)
class FolderTopic:
    """A directory-backed topic. Shipments are numbered, and each is published atomically and exactly once."""

    path: str

    @property
    def name(self) -> str:
        return str(self.path)

    def publish(self, messages: DataFrame, shipment: str) -> None:
        folder = Folder(messages.sparkSession, self.path)
        if not folder.matching(f"batch-{'?' * 12}-{shipment}"):
            staging_dir = folder.new_name("_draft-")
            messages.write.options(maxRecordsPerFile=0, **LOG_PARQUET_OPTIONS).parquet(
                folder / staging_dir
            )
            folder.publish(
                staging_dir,
                f"batch-{_last_shipment_number(folder) + 1:012d}-{shipment}",
            )

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        if subscription.start not in STARTS:
            raise ValueError(f"a folder of shipments is read from one of {STARTS}")
        folder = Folder(spark, self.path)
        start_after = subscription.settled_start(
            spark,
            lambda: (
                _last_shipment_number(folder) if subscription.start == LATEST else 0
            ),
        )
        messages = create_file_reader(
            spark, MESSAGE_SCHEMA, subscription.batch_size
        ).parquet(folder / "batch-*")
        return messages.filter(f"{_SHIPMENT_NUMBER_EXPR} > {start_after}").selectExpr(
            "*",
            "int(split(_metadata.file_name, '-')[1]) AS partition",
            f"shiftleft({_SHIPMENT_NUMBER_EXPR}, 32) + _metadata.row_index AS offset",
        )

    def delivers_whole(self, subscription: Subscription) -> bool:
        return not subscription.batch_size

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all messages published so far."""
        if not Folder(spark, self.path).exists(""):
            return spark.createDataFrame([], MESSAGE_SCHEMA)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            str(self.path), recursiveFileLookup=True
        )


def _last_shipment_number(topic_dir: Folder) -> int:
    last_batch = topic_dir.last_matching("batch-*")
    return int(last_batch.split("-")[1]) if last_batch else 0


@dataclass(frozen=True)
class KafkaRecordFolder:
    """A read-only topic backed by a directory of incoming Parquet files of Kafka records; ``headers`` is optional."""

    path: str

    @property
    def name(self) -> str:
        return str(self.path)

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        start_offsets = subscription.settled_start(
            spark, lambda: self._first_offsets(spark, subscription.start)
        )
        when_clauses = "".join(
            f" WHEN {partition} THEN offset >= {offset}L"
            for partition, offset in start_offsets.items()
        )
        records = create_file_reader(
            spark, RECORD_SCHEMA, subscription.batch_size
        ).parquet(str(self.path))
        return from_kafka_records(
            records.filter(f"CASE partition{when_clauses} ELSE true END")
            if when_clauses
            else records
        )

    def delivers_whole(self, subscription: Subscription) -> bool:
        return False

    def _first_offsets(
        self, spark: SparkSession, start: str | Mapping[int, int]
    ) -> dict[int, int]:
        if start != LATEST:
            return {} if start == EARLIEST else dict(start)
        records = spark.read.schema(RECORD_SCHEMA).parquet(str(self.path))
        return {
            partition: max_offset + 1
            for partition, max_offset in records.groupBy("partition")
            .max("offset")
            .collect()
        }


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed to both the reader and the writer."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame, shipment: str) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._connection
        ).save(topic=self.name)

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.reader_options(subscription))
            .load()
        )

    def delivers_whole(self, subscription: Subscription) -> bool:
        return False

    def reader_options(self, subscription: Subscription) -> dict[str, object]:
        rate_limit = (
            {"maxOffsetsPerTrigger": subscription.batch_size}
            if subscription.batch_size
            else {}
        )
        start = subscription.start
        start_offsets = (
            start if start in STARTS else json.dumps({self.name: dict(start)})
        )
        base_options = {
            "subscribe": self.name,
            "includeHeaders": True,
            "startingOffsets": start_offsets,
        }
        return base_options | rate_limit | self._connection

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Serialize messages as Kafka records, with their line ids and shipment in a header."""
    fields = ", ".join(column.split()[0] for column in HEADER_SCHEMA.split(", "))
    header = f"named_struct('key', '{_LINES_HEADER}', 'value', binary(to_json(struct({fields}))))"
    return messages.selectExpr(
        "binary(key) AS key", "binary(value) AS value", f"array({header}) AS headers"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Deserialize Kafka records, keeping late and duplicate ones. Other producers' have no line ids or shipment."""
    header = f"from_json(string(get(filter(headers, header -> header.key = '{_LINES_HEADER}'), 0).value), '{HEADER_SCHEMA}')"
    string_columns = "string(key) AS key", "string(value) AS value"
    return records.selectExpr(
        *string_columns, f"inline(array({header}))", "partition", "offset"
    )
