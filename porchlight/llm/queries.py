"""Predefined queries over the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``.

Each query applies one operator to a whole table in the given folder. Where the operator's output is as large as the
corpus, the query returns counts and digests instead, which are enough to compare two runs.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.llm.corpus import get_unique_doc_texts
from porchlight.llm.decontamination import find_benchmark_overlap
from porchlight.llm.exact_dedup import find_exact_duplicates
from porchlight.llm.filter_audit import (
    compute_lattice_edges,
    expand_filter_orders,
    compute_text_signals,
)
from porchlight.llm.hard_negatives import mine_hard_negatives
from porchlight.llm.language_id import fit_language_model, identify_languages
from porchlight.llm.line_dedup import dedup_lines
from porchlight.llm.packing import pack_documents
from porchlight.llm.quality import fit_quality_model, score_quality
from porchlight.llm.simhash import find_near_duplicate_groups
from porchlight.llm.substring_dedup import remove_repeated_substrings
from porchlight.llm.texts import WHITESPACE
from porchlight.llm.token_shards import read_token_documents, write_token_shards
from porchlight.llm.tokenizing import resolve_tokenizer_path
from porchlight.llm.toxicity import fit_toxicity_model, score_toxicity
from porchlight.llm.warc import read_records, resolve_revisits, write_archives
from porchlight.operators.frames import repartition_across_cores
from porchlight.plans.sql import statement
from porchlight.sources.scratch import new_scratch_path
from porchlight.sources.tables import table_path

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
END_OF_DOCUMENT = 0

# DuckDB reference SQL for six of the queries. The tests check the Spark results against it.
CONTAMINATION_REPORT_SQL = statement("contamination_report", Path(__file__).parent)
REPEAT_REPORT_SQL = statement("repeat_report", Path(__file__).parent)
EXACT_DUPLICATE_REPORT_SQL = statement("exact_duplicate_report", Path(__file__).parent)
TRAINING_TRIPLETS_SQL = statement("training_triplets", Path(__file__).parent)
ARCHIVED_PAGES_SQL = statement("archived_pages", Path(__file__).parent)
FILTER_INTERACTIONS_SQL = statement("filter_interactions", Path(__file__).parent)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_across_cores(read_table(spark, folder, "documents"))


def held_out() -> Column:
    """Flag the 20% of ids that are held out from training to evaluate model accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def read_training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read one column of ``labels`` as ``label``, excluding :func:`held_out` documents."""
    return (
        read_table(spark, folder, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(column).alias("label"))
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document fall in a 10-gram shared with a benchmark item, and which items match."""
    docs = read_documents(spark, folder)
    benchmark = read_table(spark, folder, "benchmark")
    return find_benchmark_overlap(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on ``labels.toxic``."""
    docs = read_documents(spark, folder)
    return _apply_threshold(
        score_toxicity(
            docs, fit_toxicity_model(docs, read_training_labels(spark, folder, "toxic"))
        ),
        TOXICITY_THRESHOLD,
    )


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words 20-word substring deduplication removes from each document, and a digest of the rest."""
    normalized_text = F.col("text")
    for char in WHITESPACE.replace(" ", ""):
        normalized_text = F.replace(normalized_text, F.lit(char), F.lit(" "))
    digest = F.sha2(
        F.concat_ws(" ", F.array_remove(F.split(normalized_text, " "), "")), 256
    )
    deduplicated = remove_repeated_substrings(read_documents(spark, folder), window=20)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and language mix, training on ``lang`` of the non-held-out documents."""
    docs = read_documents(spark, folder)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out(), F.col("lang").alias("lang_pred"), "score", "languages"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's placement in 2048-token sequences that contain no duplicate source or text."""
    return pack_documents(
        read_documents(spark, folder), resolve_tokenizer_path(), capacity=2048
    )


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, token count and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_shards(
        read_documents(spark, folder),
        output_path,
        resolve_tokenizer_path(),
        END_OF_DOCUMENT,
    )
    return read_token_documents(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on ``labels.quality``."""
    docs = read_documents(spark, folder)
    return _apply_threshold(
        score_quality(
            docs,
            fit_quality_model(docs, read_training_labels(spark, folder, "quality")),
        ),
        QUALITY_THRESHOLD,
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and return each document's text and bytes removed."""
    docs = read_documents(spark, folder).selectExpr(
        "doc_id", "text", "octet_length(text) AS size"
    )
    deduplicated = dedup_lines(docs, max_edits=1)
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        "bigint(coalesce(size - octet_length(text), 0)) AS n_bytes_removed",
    )


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact-duplicate group, marking the largest id in each group as the one to keep."""
    docs = read_documents(spark, folder)
    digests = get_unique_doc_texts(docs).selectExpr(
        "doc_id", "sha2(text, 256) AS text_sha256"
    )
    return find_exact_duplicates(docs, keep_last=True).join(digests, "doc_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash of 4-word shingles and its near-duplicate group at Hamming distance <= 4."""
    groups = find_near_duplicate_groups(
        read_documents(spark, folder), shingle=4, radius=4
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def training_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`build_training_triplets` on the folder's ``embeddings`` table."""
    return build_training_triplets(read_table(spark, folder, "embeddings"))


def build_training_triplets(embeddings: DataFrame) -> DataFrame:
    """For every 100th id, return its top 5 positives, each with the top 10 negatives at 30-90% of that positive's score."""
    return mine_hard_negatives(
        embeddings,
        F.col("vec_id") % 100 == 0,
        positives=5,
        negatives=10,
        percent=(30, 90),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``pages`` as deduplicated WARC archives, then read back each page's record."""
    output_path = new_scratch_path(spark, "archives")
    write_archives(
        repartition_across_cores(read_table(spark, folder, "pages")),
        output_path,
        min_bytes=0,
    )
    records = resolve_revisits(read_records(spark, output_path))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per language, what five filters remove at each step of every ordering, including good and toxic documents.

    The filters reject texts that (A) are short, (B) are repetitive, (C) have too many capitals, (D) contain symbols or
    (E) are duplicates.
    """
    reject_conditions = {
        "A": F.expr("n_words < 200"),
        "B": F.expr("100 * n_distinct_words < 50 * n_words"),
        "C": F.expr("100 * n_capitals > 3 * n_chars"),
        "D": F.col("has_symbol"),
        "E": F.col("is_copy"),
    }
    labels = read_table(spark, folder, "labels").groupBy("doc_id")
    labels = labels.agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    docs = compute_text_signals(read_documents(spark, folder), ["lang"]).join(
        labels, "doc_id", "left"
    )
    edges = compute_lattice_edges(
        docs,
        reject_conditions,
        F.col("lang"),
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )
    return expand_filter_orders(edges, list(reject_conditions))


def _apply_threshold(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
