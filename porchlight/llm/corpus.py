"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.operators.frames import union_all
from porchlight.session import changed_settings
from porchlight.sources.scratch import materialize, new_scratch_path, scratch_scope

_LOW_RESOURCE_CONF = {
    # Delete shuffle files as soon as the write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, since each one is copied several times when transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def deduplicate_by_key(
    docs: DataFrame, key: str = "doc_id", content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Return one row per ``key``, as required by operators that compare documents with each other.

    Rows with a null key are dropped. Rows with the same key and the same values in ``content_cols`` are deduplicated.
    A key with conflicting content raises ``ValueError``, since picking one row would silently lose data. The initial
    check for duplicates shuffles only the keys.
    """
    non_null_docs = docs.filter(F.col(key).isNotNull())
    if non_null_docs.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_docs
    digest = F.sha2(F.to_json(F.struct(*content_cols)), 256)
    packed = non_null_docs.select(key, F.struct("*"), digest).toDF(
        "id", "row", "digest"
    )
    deduplicated = packed.groupBy("id").agg(
        F.expr("max_by(row, to_json(row)) AS row"),
        F.expr("min(digest) != max(digest) AS conflicts"),
    )
    if conflict := deduplicated.filter("conflicts").select("id").first():
        raise ValueError(
            f"rows with {key} {conflict.id} differ in {' or '.join(content_cols)}"
        )
    return deduplicated.select("row.*")


def get_unique_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replace null texts with empty strings and apply :func:`deduplicate_by_key`."""
    return deduplicate_by_key(
        docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``. Spark avoids shuffling ``docs`` if few ids are rejected."""
    rejected_ids = staged(rejected.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def sample_labelled_rows(
    rows: DataFrame, labels: DataFrame, max_rows: int, per_class: bool = False
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows, in total or per class, and attach their ``label``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicts resolve to 1.
    """
    valid_labels = labels.selectExpr("doc_id", "int(label) AS label").filter(
        "label IN (0, 1)"
    )
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(rows, "doc_id", "left_semi")
    )
    strata = (
        [matched_labels.filter(f"label = {label}") for label in (0, 1)]
        if per_class
        else [matched_labels]
    )
    sampled = union_all(
        *(
            stratum.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
            for stratum in strata
        )
    )
    return rows.join(F.broadcast(sampled), "doc_id")


def covered_spans(starts: Column, length: int) -> Column:
    """Merge fixed-length windows, given their sorted start positions, into maximal ``[start, stop)`` spans."""
    first_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(start > F.get(starts, i - 1) + length, F.lit(True)),
    )
    last_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(F.get(starts, i + 1) > start + length, F.lit(True)),
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(
            first.alias("start"), (last + length).alias("stop")
        ),
    )


def total_span_length(spans: Column | str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )


def low_resource_conf(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that applies Spark settings to reduce disk and memory use during writes."""
    return changed_settings(spark, _LOW_RESOURCE_CONF)


def staged(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and read it back, freeing its upstream shuffle files."""
    with low_resource_conf(rows.sparkSession):
        return materialize(rows)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build_df`` like :func:`staged`, then delete the intermediate tables it staged."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(), low_resource_conf(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
