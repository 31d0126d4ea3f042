"""Store token ids as Re-Pair grammars, which compress the ids while still allowing random access.

A token directory contains two Parquet tables. ``shards`` has one row per few megabytes of text, sorted by ``doc_id``.
Each row holds the shard's document ids and sizes and its :class:`~porchlight.llm.grammar.Grammar`, whose arrays are
stored as byte planes of little-endian 32-bit integers. ``parts`` is written last and records the offset of each write
task's shards in the global token stream. Both use Spark's writer, so task retries leave no orphaned files.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from porchlight.llm.arrays import lengths_to_bounds, from_byte_planes, to_byte_planes
from porchlight.llm.corpus import get_unique_doc_texts, low_resource_conf
from porchlight.llm.grammar import Grammar, compress
from porchlight.llm.texts import iter_chunk_slices, sanitize_text
from porchlight.llm.tokenizing import broadcast_encoder

SHARD_BYTES = 2 << 20
_GRAMMAR_ARRAYS = Grammar._fields[1:]
_SHARD_SCHEMA = (
    "part bigint, start_in_part bigint, n_ids bigint, first_doc_id bigint, last_doc_id bigint, doc_ids array<bigint>, "
    "doc_sizes array<bigint>, first_rule bigint, left binary, right binary, lengths binary, sequence binary"
)
_PART_SCHEMA = "part bigint, part_start bigint"
# Shard rows are large, so use small row groups to limit reader memory and allow row group skipping.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each text, append ``eos_id`` and write the ids to a new token directory, sorted by ``doc_id``.

    A null or empty text is encoded as just ``eos_id``, and a very long text produces an oversized shard. Null and
    duplicate document ids are handled as in :func:`~porchlight.llm.corpus.deduplicate_by_key`. Empty input produces a
    directory with no shards. If the directory already contains shards, the write fails instead of overwriting them.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_id, offset = None, 0
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], shard_bytes):
                doc_ids = batch["doc_id"][chunk].to_numpy()
                part_id = doc_ids[0] if part_id is None else part_id
                token_ids, bounds = get_encoder().encode(batch["text"][chunk])
                token_ids = np.insert(token_ids, bounds[1:], eos_id)
                location = {"part": part_id, "start_in_part": offset}
                yield pa.RecordBatch.from_pylist(
                    [location | _encode_shard(doc_ids, np.diff(bounds) + 1, token_ids)]
                )
                offset += len(token_ids)

    sorted_docs = (
        get_unique_doc_texts(docs)
        .orderBy("doc_id")
        .withColumn("text", sanitize_text("text"))
    )
    with low_resource_conf(spark):
        sorted_docs.mapInArrow(encode_partition, _SHARD_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(f"{output_dir}/shards")
    part_sizes = (
        _read_shards(spark, output_dir)
        .groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    # There is only one row per write task, so an unpartitioned window is fine for the running sum.
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{output_dir}/parts"
    )


def read_token_documents(
    spark: SparkSession,
    token_dir: str,
    min_doc_id: int = -(1 << 63),
    max_doc_id: int = (1 << 63) - 1,
) -> DataFrame:
    """Read documents from a token directory, decoding only those in the inclusive ``doc_id`` range (all by default).

    Returns ``doc_id``, ``start`` (the offset in the global token stream), ``n_tokens`` (including the EOS token) and
    ``ids`` (little-endian unsigned 32-bit integers).
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            doc_ids, doc_sizes = (
                shard[name].values.to_numpy() for name in ("doc_ids", "doc_sizes")
            )
            start = np.searchsorted(doc_ids, min_doc_id)
            stop = np.searchsorted(doc_ids, max_doc_id, "right")
            bounds = lengths_to_bounds(doc_sizes)[start : max(start, stop) + 1]
            token_ids = (
                _load_grammar(shard)
                .extract(bounds[0], bounds[-1])
                .astype("<u4", copy=False)
            )
            buffers = [
                None,
                pa.py_buffer((4 * (bounds - bounds[0])).astype(np.int32)),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": shard["start"].as_py() + bounds[:-1],
                    "n_tokens": doc_sizes[start:stop],
                    "ids": pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers),
                }
            )

    shards = _read_shards_with_offsets(spark, token_dir).filter(
        f"last_doc_id >= {min_doc_id}L AND first_doc_id <= {max_doc_id}L"
    )
    return shards.mapInArrow(
        decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, token_dir: str, start: int, stop: int
) -> DataFrame:
    """Read positions ``[start, stop)`` of the token stream, as one row of ``start`` and ``ids`` per overlapping shard."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            shard_start = shard["start"].as_py()
            token_ids = _load_grammar(shard).extract(
                max(start - shard_start, 0), stop - shard_start
            )
            yield pa.record_batch(
                {
                    "start": [max(start, shard_start)],
                    "ids": [token_ids.astype("<u4").tobytes()],
                }
            )

    shards = _read_shards_with_offsets(spark, token_dir).filter(
        f"start < {stop} AND start + n_ids > {start}"
    )
    return shards.mapInArrow(decode_range, "start bigint, ids binary")


def _encode_shard(
    doc_ids: np.ndarray, doc_sizes: np.ndarray, token_ids: np.ndarray
) -> dict:
    grammar = compress(token_ids)
    return {
        "n_ids": len(token_ids),
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "doc_ids": doc_ids,
        "doc_sizes": doc_sizes,
        "first_rule": grammar.first_rule,
    } | {
        name: to_byte_planes(getattr(grammar, name).astype("<u4"))
        for name in _GRAMMAR_ARRAYS
    }


def _load_grammar(shard: pa.StructScalar) -> Grammar:
    return Grammar(
        shard["first_rule"].as_py(),
        *(from_byte_planes(shard[name].as_py(), "<u4") for name in _GRAMMAR_ARRAYS),
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _read_shards(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{token_dir}/shards")


def _read_shards_with_offsets(spark: SparkSession, token_dir: str) -> DataFrame:
    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{token_dir}/parts")
    return (
        _read_shards(spark, token_dir)
        .join(parts, "part")
        .withColumn("start", F.expr("part_start + start_in_part"))
    )
