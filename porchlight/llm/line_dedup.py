"""Remove exact and near-duplicate lines with a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007).

Two lines are within ``k`` edits if and only if deleting characters from both yields the same string with at most ``k``
deletions, counting deletions at the same position once. Each line emits a hash of every deletion variant along with
the deletion positions, variants are joined on the hash, and matches are verified by edit distance. Lines with the same
variant and positions are all near-duplicates of each other, so only the earliest is used as a match candidate, which
avoids expanding a group into all its pairs.

The number of variants grows as the line length to the power ``k``, so two lossless pruning steps run first: exact
duplicates are collapsed, and lines that provably have no near-duplicate are filtered out.
"""

from collections.abc import Iterator
from itertools import batched, combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.llm.arrays import HASH_MULTIPLIER, lengths_to_bounds, modular_powers
from porchlight.llm.corpus import deduplicate_by_key, staged, materialize_with_cleanup
from porchlight.llm.texts import WHITESPACE, as_list, map_texts, sanitize_text
from porchlight.operators.frames import lookup_join, estimate_task_count, union_all

_LINE_KEY = ["doc_id", "line_no"]
_VARIANT_SCHEMA = "doc_id bigint, line_no int, key bigint, gaps array<bigint>"
_VARIANTS_PER_BATCH = 1 << 16


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 1) -> DataFrame:
    """Remove the lines found by :func:`find_duplicate_lines` from each document's ``text``, preserving all columns.

    The remaining lines keep their order and whitespace. A document whose lines are all removed is kept with empty text,
    and null text stays null. A very long text is split in full by one task. Null and duplicate ids are handled by
    :func:`deduplicate_by_key`. Empty input returns no rows.
    """
    docs = deduplicate_by_key(docs)
    duplicates = (
        _find_duplicate_lines(docs, max_edits, min_chars)
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias("lost"))
    )
    joined = docs.select("doc_id", F.struct("*").alias("document")).join(
        duplicates, "doc_id", "left"
    )
    joined = joined.withColumn(
        "lines", F.when(F.col("lost").isNotNull(), F.split("document.text", "\n"))
    )
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), lost), line_no -> lines[line_no])"
    )
    text = F.coalesce(F.array_join(retained_lines, "\n"), "document.text")
    return joined.select(F.inline(F.array(F.col("document").withField("text", text))))


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Find every line that equals, or is within ``max_edits`` character edits of, an earlier line in the corpus.

    Lines are split on line feeds and trimmed before comparison; equality is tested by 128-bit hash. Blank lines are
    treated as formatting and are never duplicates. The edit threshold applies to all other lines regardless of length,
    except that lines shorter than ``min_chars`` only match exactly. Lines are ordered by ``doc_id``, then line number,
    and are compared with all input lines, including those that are themselves duplicates.

    Returns ``doc_id``, 0-based ``line_no``, ``earlier`` (the same two fields for the matched line), and the number of
    ``edits`` between them. Null texts have no lines. Null and duplicate ids are handled by :func:`deduplicate_by_key`.
    """
    return _find_duplicate_lines(
        deduplicate_by_key(docs.select("doc_id", "text")), max_edits, min_chars
    )


def _find_duplicate_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")

    def find_exact_and_near_duplicates() -> DataFrame:
        lines = texts.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        lines = staged(
            lines.select(
                *_LINE_KEY, _line_signature(F.col("line"), max_edits).alias("of")
            ).select(*_LINE_KEY, "of.*")
        )
        lines = lines.filter("chars > 0")
        exact_duplicates = staged(_find_exact_duplicates(lines))
        if not max_edits:
            return exact_duplicates
        distinct_lines = lines.filter(F.col("chars") >= min_chars).join(
            exact_duplicates, _LINE_KEY, "left_anti"
        )
        candidates = staged(
            _with_line_text(
                staged(_find_candidate_lines(distinct_lines, max_edits)), texts
            )
        )
        return union_all(exact_duplicates, _find_near_duplicates(candidates, max_edits))

    return materialize_with_cleanup(docs.sparkSession, find_exact_and_near_duplicates)


def _line_signature(line: Column, max_edits: int) -> Column:
    """Compute a line's digest, its length, and a hash of its projection onto each character class.

    There are ``2 * max_edits + 1`` classes and an edit affects at most two, so lines within ``max_edits`` of each other
    share at least one projection.
    """
    n_classes = 2 * max_edits + 1
    excluded_by_class = [
        bytes(byte for byte in range(256) if byte % n_classes != class_id)
        for class_id in range(n_classes)
    ]

    def compute_signatures(lines: pa.Array) -> pa.Array:
        hashes, lengths = [], []
        for text in as_list(lines):
            encoded = text.strip(WHITESPACE).encode("utf-32-le")
            low_bytes = encoded[::4]
            lengths.append(len(low_bytes))
            hashes.append(xxhash.xxh3_128_digest(encoded))
            hashes += [
                xxhash.xxh3_64_digest(low_bytes.translate(None, excluded), class_id)
                for class_id, excluded in enumerate(excluded_by_class)
            ]
        hash_matrix = np.frombuffer(b"".join(hashes), "<i8").reshape(len(lines), -1)
        projections = pa.ListArray.from_arrays(
            np.arange(len(lines) + 1) * n_classes, hash_matrix[:, 2:].ravel()
        )
        columns = [
            hash_matrix[:, 0],
            hash_matrix[:, 1],
            np.array(lengths, np.int32),
            projections,
        ]
        return pa.StructArray.from_arrays(
            columns, ["digest_high", "digest_low", "chars", "projections"]
        )

    return map_texts(
        compute_signatures,
        "digest_high bigint, digest_low bigint, chars int, projections array<bigint>",
        line,
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    digest_cols = ["digest_high", "digest_low"]
    groups = lines.groupBy(*digest_cols).agg(
        F.min(F.struct(*_LINE_KEY)).alias("earlier"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(lines, groups.filter("copies > 1"), digest_cols)
    return duplicates.filter(F.struct(*_LINE_KEY) != F.col("earlier")).selectExpr(
        *_LINE_KEY, "earlier", "0 AS edits"
    )


def _filter_duplicate_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Keep only the rows whose key occurs more than once."""
    return lookup_join(
        rows,
        rows.groupBy(*key).count().filter("count > 1").drop("count"),
        key,
        "left_semi",
    )


def _find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Collect, per document, the numbers of the lines that share a projection with another line of similar length."""
    collisions = staged(
        _filter_duplicate_keys(
            lines.selectExpr(*_LINE_KEY, "chars", "explode(projections) AS projection"),
            "projection",
        )
    )
    by_length = collisions.selectExpr(
        *_LINE_KEY,
        "projection",
        f"explode(sequence(chars - {max_edits}, chars)) AS shortened",
    )
    return (
        _filter_duplicate_keys(by_length, "projection", "shortened")
        .groupBy("doc_id")
        .agg(F.collect_set("line_no").alias("wanted"))
    )


def _with_line_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    split_docs = texts.join(candidates, "doc_id").select(
        "doc_id", "wanted", F.split("text", "\n").alias("lines")
    )
    lines = split_docs.select("doc_id", "lines", F.explode("wanted").alias("line_no"))
    return lines.select(
        *_LINE_KEY,
        F.btrim(sanitize_text(F.expr("lines[line_no]")), F.lit(WHITESPACE)).alias(
            "line"
        ),
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    repartitioned = lines.repartition(estimate_task_count(lines), *_LINE_KEY)
    variants = repartitioned.mapInArrow(
        lambda batches: _iter_variant_batches(batches, max_edits), _VARIANT_SCHEMA
    )
    join_keys = _build_join_keys(
        staged(_filter_duplicate_keys(variants, "key")), max_edits
    )
    earliest = join_keys.groupBy(
        "point", F.col("partner").alias("own"), F.col("own").alias("partner")
    )
    earliest = earliest.agg(F.min(F.struct(*_LINE_KEY)).alias("earlier"))
    matches = lookup_join(join_keys, earliest, ["point", "own", "partner"]).filter(
        F.col("earlier") < F.struct(*_LINE_KEY)
    )
    candidates = matches.select(*_LINE_KEY, "earlier").distinct().join(lines, _LINE_KEY)
    earlier_lines = lines.select(
        F.struct(*_LINE_KEY).alias("earlier"), F.col("line").alias("other")
    )
    pairs = lookup_join(candidates, earlier_lines, ["earlier"])

    def compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                edit_distance(a, b, max_edits)
                for a, b in zip(as_list(left), as_list(right))
            ],
            pa.int32(),
        )

    with_edits = pairs.withColumn(
        "edits", F.arrow_udf(compute_distances, "int")("line", "other")
    )
    first_match = F.expr(
        f"min(struct(earlier, edits)) FILTER (WHERE edits <= {max_edits}) AS match"
    )
    return (
        with_edits.groupBy(*_LINE_KEY)
        .agg(first_match)
        .filter("match IS NOT NULL")
        .select(*_LINE_KEY, "match.*")
    )


def edit_distance(a: str, b: str, max_edits: int) -> int:
    """Return the Levenshtein distance, capped at ``max_edits + 1``. Unlike Spark's, this is linear in the length."""
    if a == b or not max_edits:
        return int(a != b)
    prefix_len = len(commonprefix([a, b]))
    return 1 + min(
        edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _build_join_keys(variants: DataFrame, max_edits: int) -> DataFrame:
    """Build hashed join keys that match a variant with ``own`` gaps to variants with ``partner`` gaps.

    The combined deletions stay within ``max_edits`` when the variants share ``own + partner - max_edits`` gaps, so each
    key hashes the variant with a subset of that many gaps. Equal keys therefore imply near-duplicate lines, and only
    the earliest match per key is needed.
    """
    with_gap_counts = variants.selectExpr(
        "*", "size(gaps) AS own", f"explode(sequence(0, {max_edits})) AS partner"
    )
    gap_subsets = with_gap_counts.selectExpr(
        "*", "explode(sequence(0, shiftleft(1, own) - 1)) AS choice"
    )
    return gap_subsets.filter(
        f"bit_count(choice) = greatest(own + partner - {max_edits}, 0)"
    ).selectExpr(
        *_LINE_KEY,
        "own",
        "partner",
        "xxhash64(key, filter(gaps, (gap, i) -> getbit(choice, i) = 1)) AS point",
    )


def _iter_variant_batches(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for doc_id, line_no, line in zip(*map(as_list, batch.columns), strict=True):
            for keys, gaps in deletion_variants(line, max_edits):
                buffer.append((doc_id, line_no, keys, gaps))
                if (n_buffered := n_buffered + len(keys)) >= _VARIANTS_PER_BATCH:
                    yield _build_variant_batch(buffer)
                    buffer, n_buffered = [], 0
    if buffer:
        yield _build_variant_batch(buffer)


def _build_variant_batch(buffer: list[tuple]) -> pa.RecordBatch:
    doc_ids, line_nos, keys, gaps = zip(*buffer, strict=True)
    block_sizes = [len(block) for block in keys]
    gap_counts = np.repeat([block.shape[1] for block in gaps], block_sizes)
    gap_lists = pa.ListArray.from_arrays(
        lengths_to_bounds(gap_counts), np.concatenate([block.ravel() for block in gaps])
    )
    return pa.record_batch(
        {
            "doc_id": np.repeat(np.array(doc_ids, np.int64), block_sizes),
            "line_no": np.repeat(np.array(line_nos, np.int32), block_sizes),
            "key": np.concatenate(keys).view(np.int64),
            "gaps": gap_lists,
        }
    )


def deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of hashes and gaps (deletion positions) for all variants with up to ``max_edits`` deletions.

    A gap id encodes its position in the variant and the number of earlier deletions at that position, so the gaps of
    two lines can be combined by set union. Hashes are computed from prefix sums without materialising the variants.
    """
    code_points = np.frombuffer(line.encode("utf-32-le"), "<u4") + np.uint64(1)
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(code_points * modular_powers(HASH_MULTIPLIER, len(code_points))),
        ]
    )
    inverse_powers = modular_powers(
        pow(int(HASH_MULTIPLIER), -1, 1 << 64), max_edits + 1
    )
    for n_deletions in range(min(max_edits, len(code_points)) + 1):
        for block in batched(
            combinations(range(len(code_points)), n_deletions), _VARIANTS_PER_BATCH
        ):
            deleted_idx = np.array(block, np.int64).reshape(len(block), n_deletions)
            starts = np.column_stack([np.zeros(len(block), np.int64), deleted_idx + 1])
            ends = np.column_stack([deleted_idx, np.full(len(block), len(code_points))])
            keys = (
                (prefix_sums[ends] - prefix_sums[starts])
                * inverse_powers[: n_deletions + 1]
            ).sum(axis=1, dtype=np.uint64)
            positions = deleted_idx - np.arange(n_deletions)
            rank_at_position = np.tril(
                positions[:, :, None] == positions[:, None, :], -1
            ).sum(axis=2)
            yield keys, positions * max_edits + rank_at_position
