"""Check report digests against brute-force reference results."""

from hashlib import sha256

import pytest

from porchlight.llm import queries
from porchlight.llm.corpus import deduplicate_by_key
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import documents


def digest(parts, separator: str) -> str:
    return sha256(separator.join(parts).encode()).hexdigest()


@pytest.mark.parametrize("bucket_bytes", [8 << 20, 6000])
def test_repeat_report_is_independent_of_bucket_count(
    odd_corpus, monkeypatch, bucket_bytes
):
    monkeypatch.setattr("porchlight.llm.substring_dedup.BUCKET_BYTES", bucket_bytes)
    deduplicated = brute_force.find_unrepeated_words(odd_corpus.texts, 20).items()
    expected = [
        (doc_id, word_count, word_count - len(words), digest(words, " "))
        for doc_id, (word_count, words) in deduplicated
    ]
    assert_rows_equal(odd_corpus.run(queries.repeat_report).to_pylist(), expected)


def test_contamination_report_matches_brute_force(odd_corpus):
    hits = brute_force.find_benchmark_hits(
        odd_corpus.texts, odd_corpus.database.sql("FROM benchmark").fetchall(), 10
    )
    expected = [
        (doc_id, hit_count, digest(sorted(map(str, item_ids)), ","))
        for doc_id, (hit_count, item_ids) in hits.items()
    ]
    actual = odd_corpus.run(queries.contamination_report).select(
        ["doc_id", "n_hit", "items_sha256"]
    )
    assert_rows_equal(actual.to_pylist(), expected)


def test_duplicate_id_with_conflicting_text_raises(spark):
    with pytest.raises(ValueError, match="doc_id 1 differ in text"):
        deduplicate_by_key(
            documents(spark, [(1, "a leaked item"), (1, "zzz"), (2, "a"), (2, "a")])
        )
