"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input schema, including any extra
columns. Null texts are treated as empty, and every stage accepts an empty table. Very long texts are processed in full
by every stage and split into chunks for packing. Ties are broken by the smaller id. The toxicity filter evaluates rows
independently; from line deduplication on, rows with a null id are dropped, duplicate rows count as one document, and an
id with conflicting texts is an error. ``sf_dir`` is the directory containing ``documents``, ``labels`` and ``benchmark``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.llm.corpus import materialize_with_cleanup
from porchlight.llm.decontamination import drop_contaminated
from porchlight.llm.line_dedup import dedup_lines
from porchlight.llm.packing import pack_documents
from porchlight.llm.queries import (
    TOXICITY_THRESHOLD,
    read_documents,
    read_table,
    read_training_labels,
)
from porchlight.llm.simhash import drop_near_duplicates
from porchlight.llm.tokenizing import resolve_tokenizer_path
from porchlight.llm.toxicity import filter_toxic_documents, fit_toxicity_model


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop those it flags. Without labels, nothing is dropped."""
    return filter_toxic_documents(
        docs,
        fit_toxicity_model(docs, read_training_labels(spark, sf_dir, "toxic")),
        TOXICITY_THRESHOLD,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and recompute ``n_chars``.

    Documents that lose all their lines are kept with empty text; the next stage deduplicates them to one.
    """
    deduped_df = dedup_lines(docs, max_edits=1)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(deduped_df.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash fingerprints within Hamming distance 4."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2048-token sequences, with no duplicate text or ``source`` (if present) in a sequence."""
    return pack_documents(
        docs,
        resolve_tokenizer_path(),
        capacity=2048,
        source="source" if "source" in docs.columns else None,
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet in the shared checkpoint directory and read by the next stage. Only
    the final output is retained.
    """

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, run_stages)
