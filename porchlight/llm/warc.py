"""Read and write deduplicated WARC archives: a payload's first capture is a response, and later ones are revisits.

Only headers are shuffled by payload digest, and map-side aggregation first reduces them to one per digest, so a payload
that makes up a third of a crawl causes no skew. A revisit is written from its header alone. Reading restores payloads
by joining revisits to their responses, and adaptive execution can split skewed partitions of that join.

Archives use Spark's own file writer and reader, so they work on any file system available to the session, and a failed
task leaves no partial file.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from porchlight.llm.corpus import deduplicate_by_key, low_resource_conf, staged
from porchlight.llm.warc_records import (
    RESPONSE,
    REVISIT,
    capture_record,
    iter_captures,
    build_warcinfo_record,
    rewritten_record,
)
from porchlight.operators.frames import lookup_join, union_all
from porchlight.sources.files import NO_SUCCESS_FILE_OPTIONS, Folder
from porchlight.sources.scratch import scratch_scope

# Size at which to roll over to a new archive. A task holds a few copies of one archive in memory at a time.
ARCHIVE_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20
# Approximate record size without the payload, so that an archive of revisits is also read in batches.
_HEADER_BYTES = 1 << 10
_HEADER_SCHEMA = (
    "page_id bigint, url string, date string, record_id string, record_type string, original_id string, "
    "payload_digest string, payload_bytes bigint"
)
_CONTENT_SCHEMA = "content_type string, profile string, truncated string, http_head binary, payload binary"
_RESPONSE_KEY_EXPR = "coalesce(original_id, payload_digest)"
# A gzip member that decompresses to zero bytes.
_EMPTY_GZIP_MEMBER = bytes.fromhex("1f8b08000000000000ff 0300 00000000 00000000")


def write_archives(
    pages: DataFrame,
    path: str,
    min_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Among pages with identical payloads of at least ``min_bytes``, the one with the smallest id becomes a response and
    the rest become revisits; smaller payloads are always responses. Payloads are compared by both SHA-1 and SHA-256,
    since SHA-1 collisions can be forged. Every record gets new headers, dated ``captured_at`` or the current time. The
    directory is published atomically once complete.

    ``html`` is a string, written as UTF-8, or binary; null is treated as empty. Payloads are never truncated, so a very
    large one can exceed the target archive size. A missing URL becomes ``about:blank``, and spaces, control characters
    and non-ASCII characters in URLs are percent-encoded. Null and duplicate ids are handled by
    :func:`~porchlight.llm.corpus.deduplicate_by_key`, other columns are ignored, and empty input produces an empty
    directory.
    """
    spark = pages.sparkSession
    date = _format_warc_date(captured_at or datetime.now(UTC))
    columns = (
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "nvl(binary(html), X'') AS html",
    )
    with _staged_archive_writer(spark, path) as write:
        pages = deduplicate_by_key(
            pages.selectExpr(*columns), "page_id", ["html"]
        ).withColumnRenamed("html", "payload")
        revisits = staged(_find_duplicate_pages(pages, min_bytes))
        records = pages.join(revisits, "page_id", "left_anti").unionByName(
            revisits, allowMissingColumns=True
        )
        write(
            records,
            partial(
                _build_archives,
                partial(capture_record, date=date),
                "page_id",
                date,
                archive_bytes,
            ),
        )


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    path: str,
    min_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Merge a directory or glob of archives from any writers or crawls into a new directory, deduplicating payloads.

    Among responses with identical payloads of at least ``min_bytes``, the earliest is kept and the rest become
    revisits; ties are broken by archive and position, and missing dates sort last. An existing revisit is joined to its
    response and updated to refer to the retained one. If its response is missing, it keeps its reference and digest.

    Every response and revisit produces one record with new headers and its original date, URL and HTTP headers, so a
    duplicate record counts as another capture. Other record types are dropped, and empty input produces an empty
    directory. The source is read twice: only headers are shuffled by digest, and the result is joined back to the
    payloads on ``place``.
    """
    with _staged_archive_writer(spark, path) as write:
        headers = staged(
            _read_capture_fields(
                spark, source, f"{_HEADER_SCHEMA}, place string, sha256 binary"
            )
        )
        captures = _read_capture_fields(
            spark, source, f"{_HEADER_SCHEMA}, {_CONTENT_SCHEMA}, place string"
        )
        records = captures.join(
            staged(_find_original_responses(headers, min_bytes)), "place", "left"
        )
        write(
            records,
            partial(
                _build_archives,
                rewritten_record,
                "place",
                _format_warc_date(datetime.now(UTC)),
                archive_bytes,
            ),
        )


def _format_warc_date(timestamp: datetime) -> str:
    return f"{timestamp.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


@contextmanager
def _staged_archive_writer(
    spark: SparkSession, path: str
) -> Iterator[Callable[[DataFrame, Callable], None]]:
    """Yield a function that writes records as archives to a staging directory, then commit them to ``path`` on exit."""
    parent, _, name = str(path).rstrip("/").rpartition("/")
    folder = Folder(spark, parent or ".")
    if folder.exists(name):
        raise FileExistsError(path)
    staging_dir = folder.new_name("_draft-")

    def write(records: DataFrame, build_archives: Callable) -> None:
        archives = records.mapInArrow(build_archives, "archive binary").selectExpr(
            "string(archive)"
        )
        writer = archives.write.options(maxRecordsPerFile=1, **NO_SUCCESS_FILE_OPTIONS)
        writer.text(folder / f"{staging_dir}/written", compression="none", lineSep="\0")

    with scratch_scope(), low_resource_conf(spark):
        yield write
    folder.write_text(f"{staging_dir}/named/_SUCCESS", "")
    non_empty_files = (
        file
        for file in folder.visible(f"{staging_dir}/written")
        if folder.size(f"{staging_dir}/written/{file}")
    )
    for index, file in enumerate(non_empty_files):
        folder.move(
            f"{staging_dir}/written/{file}", f"{staging_dir}/named/{index:08d}.warc.gz"
        )
    folder.move(f"{staging_dir}/named", name)
    folder.discard(staging_dir)


def _find_original_responses(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``place`` of each record to write as a revisit of a known response, and that ``original``."""
    time_expr = "nvl(try_cast(date AS timestamp), TIMESTAMP '9999-12-31') AS time"
    responses = headers.where(F.col("record_type") == RESPONSE).selectExpr(
        "place",
        "record_id",
        "payload_digest",
        f"if(payload_bytes < {min_bytes}, binary(place), sha256) AS content",
        f"struct({time_expr}, place, date, url, payload_digest) AS own",
    )
    dedup_keys = ["payload_digest", "content"]
    originals = responses.groupBy(*dedup_keys).agg(F.min("own").alias("original"))
    resolved_responses = staged(
        lookup_join(responses.drop("own"), originals, dedup_keys)
    )

    response_keys = resolved_responses.selectExpr(
        "explode(array(record_id, payload_digest)) AS name", "original"
    )
    revisits = headers.where(F.col("record_type") == REVISIT).withColumn(
        "name", F.expr(_RESPONSE_KEY_EXPR)
    )
    resolved_revisits = lookup_join(
        revisits,
        response_keys.groupBy("name").agg(F.min("original").alias("original")),
        ["name"],
    )
    duplicates = resolved_responses.where("place != original.place")
    return union_all(
        *(df.select("place", "original") for df in (duplicates, resolved_revisits))
    )


def _find_duplicate_pages(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the headers of pages that duplicate the payload of a page with a smaller id, and that ``original``."""
    digest_columns = ["sha1", "sha256"]
    headers = pages.where(F.octet_length("payload") >= min_bytes).selectExpr(
        "page_id",
        "url",
        "bigint(octet_length(payload)) AS size",
        "unhex(sha1(payload)) AS sha1",
        "unhex(sha2(payload, 256)) AS sha256",
    )
    headers = staged(headers)
    first_page = F.expr("min(struct(page_id, url, size, sha1)) AS original")
    originals = (
        headers.groupBy(*digest_columns)
        .agg(first_page, F.expr("count(*) AS copies"))
        .where("copies > 1")
    )
    duplicates = lookup_join(headers, originals, digest_columns).where(
        "page_id > original.page_id"
    )
    return duplicates.select("page_id", "url", "original")


def _build_archives(
    compose: Callable[[dict], bytes],
    key: str,
    date: str,
    archive_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize rows with ``compose`` and pack the records into archives. Each row must have a unique ``key``."""
    archive = bytearray()
    for row in (row for batch in batches for row in batch.to_pylist()):
        archive += (
            b"" if archive else build_warcinfo_record(row[key], date)
        ) + compose(row)
        if len(archive) >= archive_bytes:
            yield _to_text_writer_batch(archive)
            archive.clear()
    if archive:
        yield _to_text_writer_batch(archive)


def _to_text_writer_batch(archive: bytearray) -> pa.RecordBatch:
    """Return the archive without its trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with the high byte of its length, which is zero below 16 MiB.
    """
    padded = bytes(archive) + (_EMPTY_GZIP_MEMBER if archive[-1] else b"")
    return pa.record_batch({"archive": [padded[:-1]]})


def read_records(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Read the responses and unresolved revisits from a directory or glob of ``.warc`` and ``.warc.gz`` files.

    Returns ``page_id`` (null in third-party archives), ``url``, ``date``, ``record_id``, ``record_type``, the
    ``original_id`` that a revisit refers to, ``payload_digest`` in base32, and a response's ``payload_bytes``; with
    ``payloads``, also its ``payload``. A corrupt archive fails the job with an error that includes its path.
    """
    return _read_capture_fields(
        spark, path, _HEADER_SCHEMA + ", payload binary" * payloads
    )


def _read_capture_fields(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read the given fields of every capture. ``place`` is the archive path plus the capture's index within it."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    compute_sha256 = "sha256" in schema.names

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            try:
                yield from (
                    pa.RecordBatch.from_pylist(rows, arrow_schema)
                    for rows in _iter_capture_batches(file, compute_sha256)
                )
            except Exception as error:
                error.add_note(f"in the archive {file['path']}")
                raise

    files = spark.read.load(str(path), "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("path", "content").mapInArrow(parse_archives, schema)


def _iter_capture_batches(file: dict, compute_sha256: bool) -> Iterator[list[dict]]:
    rows, batch_bytes = [], 0
    for index, capture in enumerate(iter_captures(file["content"])):
        capture["place"] = f"{file['path']}#{index:010d}"
        if compute_sha256 and capture["payload"] is not None:
            capture["sha256"] = sha256(capture["payload"]).digest()
        rows.append(capture)
        if (
            batch_bytes := batch_bytes + (capture["payload_bytes"] or 0) + _HEADER_BYTES
        ) >= _BATCH_BYTES:
            yield rows
            rows, batch_bytes = [], 0
    yield rows


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit from :func:`read_records` with its response's payload columns and page id (``refers_to``).

    A revisit matches the record it refers to or, without a reference, the earliest response with the same digest.
    Unmatched revisits are kept, with nulls. Responses pass through unchanged, with a null ``refers_to``.
    """
    records = staged(records)
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    join_key_expr = "explode(array(record_id, payload_digest)) AS name"
    response_keys = responses.selectExpr(
        join_key_expr,
        "struct(date, page_id, record_id, payload_bytes, payload_digest) AS found",
    )
    originals = response_keys.groupBy("name").agg(F.min("found").alias("found"))
    keyed_revisits = revisits.withColumn("name", F.expr(_RESPONSE_KEY_EXPR))
    resolved_columns = {
        "refers_to": F.col("found.page_id"),
        "original_id": F.coalesce("original_id", "found.record_id"),
        "payload_digest": F.coalesce("found.payload_digest", "payload_digest"),
        "payload_bytes": F.col("found.payload_bytes"),
    }
    resolved = (
        lookup_join(keyed_revisits, originals, ["name"], "left")
        .withColumns(resolved_columns)
        .drop("name", "found")
    )
    if "payload" in records.columns:
        response_payloads = responses.selectExpr(
            "record_id AS original_id", "payload"
        ).dropDuplicates(["original_id"])
        resolved = lookup_join(
            resolved.drop("payload"), response_payloads, ["original_id"], "left"
        )
    return responses.unionByName(resolved, allowMissingColumns=True)
