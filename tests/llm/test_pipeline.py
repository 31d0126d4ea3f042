"""End-to-end tests for the corpus pipeline, and empty-input tests for every query."""

from random import Random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from porchlight.llm import queries
from porchlight.llm.corpus import staged
from porchlight.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import make_arrow_table, assert_rows_equal
from tests.llm.corpora import INSULTS, documents, generate_words, write_corpus

QUERIES = [
    queries.contamination_report,
    queries.toxicity_scores,
    queries.repeat_report,
    queries.language_predictions,
    queries.packed_sequences,
    queries.token_index,
    queries.quality_scores,
    queries.deduplicated_lines,
    queries.exact_duplicate_report,
    queries.near_duplicate_report,
    queries.training_triplets,
    queries.archived_pages,
    queries.filter_interactions,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, str(write_corpus(tmp_path))).collect() == []


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = Random(8)
    texts = [" ".join(generate_words(rng, 200)) for _ in range(90)]
    benchmark_text = " ".join(generate_words(rng, 12))
    footer = "All rights are made up for the test"
    toxic_ids = set(range(60, 90))
    near_duplicate_id = 2
    contaminated_id = 3
    for doc_id in toxic_ids:
        texts[doc_id] += f" {INSULTS[doc_id % 4]}"
    texts[0] += f"\n{footer}."
    texts[4] += f"\n{footer}!"
    texts[near_duplicate_id] = texts[1].upper().replace(" ", "  ")
    texts[contaminated_id] += f" {benchmark_text}"
    texts[5] = None
    labels = [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id in range(90)]
    corpus_dir = str(
        write_corpus(tmp_path, labels=labels, benchmark=[(1, benchmark_text)])
    )

    docs_df = documents(spark, [*enumerate(texts), (6, texts[6]), (None, "kari")])
    docs_df = docs_df.selectExpr(
        "*", "string(doc_id % 3) AS source", "bigint(length(text)) AS n_chars"
    )
    remaining_ids, rows_by_stage = set(range(90)), {}
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES,
        [toxic_ids, set(), {near_duplicate_id}, {contaminated_id}, set()],
        strict=True,
    ):
        result_df = staged(stage(spark, docs_df, corpus_dir))
        remaining_ids -= removed_ids
        rows_by_stage[name] = {row.doc_id: row for row in result_df.collect()}
        assert set(rows_by_stage[name]) - {None} == remaining_ids
        assert name == "best_fit_packing" or result_df.dtypes == docs_df.dtypes
        docs_df = result_df
    final_docs = rows_by_stage["decontamination"]
    assert footer in final_docs[0].text and footer not in final_docs[4].text
    assert final_docs[4].n_chars == len(final_docs[4].text)


def test_pipeline_handles_very_long_text_and_missing_source_column(spark, tmp_path):
    rng = Random(9)
    clean_texts = [
        " ".join(generate_words(rng, word_count)) for word_count in (60_000, *[80] * 40)
    ]
    benchmark_text = " ".join(generate_words(rng, 12))
    toxic_texts = [" ".join([*generate_words(rng, 80), INSULTS[0]]) for _ in range(15)]
    texts = [
        *clean_texts,
        clean_texts[1].upper(),
        f"{' '.join(generate_words(rng, 20_000))} {benchmark_text}",
        *toxic_texts,
    ]
    labels = [
        (doc_id, 1, int(text in toxic_texts)) for doc_id, text in enumerate(texts)
    ]
    write_corpus(tmp_path, labels=labels, benchmark=[(1, benchmark_text)])
    pq.write_table(
        make_arrow_table("doc_id bigint, text string", enumerate(texts)),
        tmp_path / "documents.parquet",
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows_equal(
        packed_df.groupBy("doc_id").sum("n_tokens"),
        enumerate(len(tokenizer.encode(text)) + 1 for text in clean_texts),
    )
