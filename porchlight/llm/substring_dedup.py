"""Deduplicate substrings across the corpus using Rabin-Karp hashes of every word window.

There is a window for nearly every word, so windows are shuffled in packed binary batches, at about 11 bytes each,
rather than as individual rows. Each chunk of documents is first deduplicated locally, leaving one hash per distinct
window and chunk no matter how common the passage is. Spark then groups equal hashes into buckets, whose count scales
with the corpus size.

Two windows are considered equal when two independent hashes match: one selects the bucket and the other is a 64-bit
key. A bucket holds a few million windows, so the per-window collision probability stays below 1e-12 at any corpus size.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.llm.arrays import (
    HASH_MULTIPLIER,
    modular_powers,
    concat_ranges,
    rows_from_byte_planes,
    rows_to_byte_planes,
    run_bounds,
)
from porchlight.llm.corpus import (
    covered_spans,
    get_unique_doc_texts,
    staged,
    total_span_length,
)
from porchlight.llm.texts import (
    as_bytes,
    as_list,
    iter_chunk_slices,
    split_words,
    to_utf8_bytes,
)
from porchlight.operators.frames import in_tiles
from porchlight.session import core_count

# Bytes of text per bucket. A word plus its separator takes at least 2 bytes, and about 6 in typical prose.
BUCKET_BYTES = 8 << 20
_WINDOW_BATCH_SCHEMA = "tile int, hashes binary, doc_id_steps binary, starts binary"


def remove_repeated_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by ``doc_id``, then
    by position. Windows are matched against the original input, so the first occurrence of a passage is kept.

    Returns one row per document: ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words`` before
    removal, ``n_removed``, and ``removed``, the maximal ranges of removed word positions. A null text is treated as
    empty, and a text shorter than one window is unchanged. Each text is hashed in full by a single task, regardless of
    length. Null and duplicate ids are handled as in :func:`~porchlight.llm.corpus.deduplicate_by_key`, and empty input
    returns no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = get_unique_doc_texts(docs)
    with_spans = texts.join(
        staged(_find_repeated_spans(texts, window)), "doc_id", "left"
    )
    with_spans = with_spans.withColumn("removed", F.coalesce("removed", F.array()))
    edges = F.expr("flatten(transform(removed, span -> array(span.start, span.stop)))")
    deduplicated = with_spans.withColumn(
        "cut",
        F.arrow_udf(_remove_word_spans, "text string, n_words bigint")("text", edges),
    )
    return deduplicated.select(
        "doc_id", "cut.*", total_span_length("removed").alias("n_removed"), "removed"
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(core_count(texts.sparkSession), ceil(total_bytes / BUCKET_BYTES))

    def iter_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                yield from _bucket_windows(batch[chunk_slice], window, n_buckets)

    bucketed = in_tiles(
        texts.mapInArrow(iter_window_batches, _WINDOW_BATCH_SCHEMA), n_buckets
    )
    # A document's windows are spread across all buckets, so partial aggregation before the shuffle would not help.
    duplicates = bucketed.applyInArrow(
        _find_duplicate_windows, "doc_id bigint, start int"
    ).repartition("doc_id")
    starts = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("start")).alias("starts")
    )
    return starts.select(
        "doc_id", covered_spans(F.col("starts"), window).alias("removed")
    )


def rolling_hashes(values: np.ndarray, window: int) -> np.ndarray:
    """Compute the polynomial hash modulo 2 ** 64 of every window, in O(1) per window using prefix sums."""
    n_windows = max(len(values) - window + 1, 0)
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(values * modular_powers(HASH_MULTIPLIER, len(values))),
        ]
    )
    return (prefix_sums[window:] - prefix_sums[:n_windows]) * modular_powers(
        pow(int(HASH_MULTIPLIER), -1, 1 << 64), n_windows
    )


def _bucket_windows(
    docs: pa.RecordBatch, window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's windows packed by bucket. Duplicates within the chunk are already resolved and omit their hashes."""
    words = split_words(docs["text"])
    digests = b"".join(map(xxhash.xxh3_128_digest, as_bytes(words.vocabulary)))
    window_counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    positions = concat_ranges(words.bounds[:-1], window_counts)
    digest_halves = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    hashes, bucket_hashes = (
        rolling_hashes(half[words.codes], window)[positions] for half in digest_halves
    )
    bucket_ids = ((bucket_hashes >> np.uint64(32)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), window_counts)
    starts = (positions - np.repeat(words.bounds[:-1], window_counts)).astype(np.int32)

    def encode_windows(
        indices: np.ndarray, tiles: np.ndarray, hash_bytes: int
    ) -> pa.RecordBatch:
        bounds, ids = run_bounds(tiles), doc_ids[indices]
        deltas = np.diff(ids, prepend=0)
        deltas[bounds[:-1]] = ids[bounds[:-1]]
        return pa.record_batch(
            {
                "tile": tiles[bounds[:-1]].astype(np.int32),
                "hashes": _to_binary_array(hashes[indices], hash_bytes * bounds),
                "doc_id_steps": _to_binary_array(
                    rows_to_byte_planes(deltas, bounds), 8 * bounds
                ),
                "starts": _to_binary_array(
                    rows_to_byte_planes(starts[indices], bounds), 4 * bounds
                ),
            }
        )

    is_duplicate = _is_duplicate_window(hashes, doc_ids, starts)
    if is_duplicate.any():
        arbitrary_bucket = xxhash.xxh3_64_intdigest(doc_ids[:1].tobytes()) % n_buckets
        yield encode_windows(
            np.flatnonzero(is_duplicate),
            np.full(is_duplicate.sum(), arbitrary_bucket),
            0,
        )
    if len(first_occurrences := np.flatnonzero(~is_duplicate)):
        first_occurrences = first_occurrences[
            np.argsort(bucket_ids[first_occurrences], kind="stable")
        ]
        yield encode_windows(first_occurrences, bucket_ids[first_occurrences], 8)


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _is_duplicate_window(
    hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows that are not the first occurrence of their hash."""
    order = np.argsort(hashes)
    counts = np.diff(run_bounds(hashes[order]))
    repeated = order[np.repeat(counts > 1, counts)]
    repeated = repeated[
        np.lexsort((starts[repeated], doc_ids[repeated], hashes[repeated]))
    ]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[repeated] = True
    is_duplicate[repeated[run_bounds(hashes[repeated])[:-1]]] = False
    return is_duplicate


def _find_duplicate_windows(parcels: pa.Table) -> pa.Table:
    """Return the ``doc_id`` and ``start`` of each window in a bucket that duplicates an earlier window."""
    (hashes, hash_offsets), (deltas, delta_offsets), (starts, _) = (
        to_utf8_bytes(parcels[name].combine_chunks())
        for name in ("hashes", "doc_id_steps", "starts")
    )
    bounds = delta_offsets // 8
    counts = np.diff(delta_offsets) // 8
    prefix_sums = np.cumsum(rows_from_byte_planes(deltas, bounds, np.int64))
    doc_ids = prefix_sums - np.repeat(np.append(0, prefix_sums)[bounds[:-1]], counts)
    starts = rows_from_byte_planes(starts, bounds, np.int32)
    has_hash = np.repeat(np.diff(hash_offsets) > 0, counts)

    is_duplicate = ~has_hash
    is_duplicate[has_hash] = _is_duplicate_window(
        hashes.view(np.uint64), doc_ids[has_hash], starts[has_hash]
    )
    return pa.table({"doc_id": doc_ids[is_duplicate], "start": starts[is_duplicate]})


def _remove_word_spans(texts: pa.Array, edges: pa.Array) -> pa.Array:
    """Remove the word spans in ``edges`` (flattened start/stop pairs), returning each text and its original word count."""
    cleaned_texts, word_counts = [], []
    for text, span_edges in zip(as_bytes(texts), as_list(edges), strict=True):
        text_bytes = np.frombuffer(b" " + text, np.uint8)
        is_whitespace = (text_bytes == 32) | ((text_bytes >= 9) & (text_bytes <= 13))
        word_starts = np.append(
            np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
        )
        byte_offsets = [0, *word_starts[span_edges].tolist(), len(text)]
        cleaned_texts.append(
            b"".join(
                text[start:end]
                for start, end in zip(
                    byte_offsets[::2], byte_offsets[1::2], strict=True
                )
            )
        )
        word_counts.append(len(word_starts) - 1)
    columns = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        pa.array(word_counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words"])
