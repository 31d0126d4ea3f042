"""Tests that block-based deduplication assigns the same ID to texts if and only if they are identical."""

from random import Random

from porchlight.llm import queries
from porchlight.llm.exact_dedup import FREQUENT_BLOCK_THRESHOLD, find_exact_duplicates
from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents


def test_report_matches_reference_sql(any_corpus):
    any_corpus.assert_matches(
        any_corpus.run(queries.exact_duplicate_report),
        queries.EXACT_DUPLICATE_REPORT_SQL,
    )


def test_distinct_texts_with_shared_blocks_are_not_duplicates(spark, all_tables_large):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["ab", "é", "\0"], [8, 2, 1], k=rng.randint(0, 7)))
        for _ in range(400)
    ]
    texts += ["hot text"] * 2 * FREQUENT_BLOCK_THRESHOLD
    expected = [
        (i, texts.index(text), texts.count(text), i == texts.index(text))
        for i, text in enumerate(texts)
    ]
    assert_rows_equal(
        find_exact_duplicates(documents(spark, texts), block_bytes=2), expected
    )


def test_null_and_duplicate_ids(spark):
    docs = documents(
        spark, [(1, "b"), (1, "b"), (2, "b"), (2, "b"), (None, "b"), (3, None), (4, "")]
    )
    expected = [(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True)]
    assert_rows_equal(find_exact_duplicates(docs, keep_last=True), expected)
