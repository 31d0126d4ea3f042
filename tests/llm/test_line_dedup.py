"""Tests that the deletion-neighbourhood join removes the same lines as a brute-force comparison."""

from random import Random

import pytest

from porchlight.llm import queries
from porchlight.llm.line_dedup import dedup_lines, find_duplicate_lines, edit_distance
from tests.helpers import assert_rows_equal, make_df
from tests.llm import brute_force
from tests.llm.corpora import documents


def test_query_matches_brute_force(any_corpus):
    actual = any_corpus.run(queries.deduplicated_lines).select(["doc_id", "text"])
    assert_rows_equal(
        actual.to_pylist(), brute_force.remove_repeated_lines(any_corpus.texts).items()
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_dense_neighbourhoods_match_brute_force(spark, all_tables_large, edits):
    rng = Random(edits)
    lines = [
        "".join(rng.choices("abé😀 ", k=rng.randint(0, 6 + 3 * edits)))
        for _ in range(500)
    ]
    texts = {doc_id: "\n".join(lines[doc_id::100]) for doc_id in range(100)}
    actual = dedup_lines(documents(spark, texts.items()), edits).select(
        "doc_id", "text"
    )
    assert_rows_equal(actual, brute_force.remove_repeated_lines(texts, edits).items())


def test_bounded_edit_distance_matches_spark_levenshtein(spark):
    rng = Random(0)
    pairs = [
        ["".join(rng.choices("ab😀", k=rng.randint(0, 5))) for _ in "ab"]
        for _ in range(500)
    ]
    for a, b, distance in (
        make_df(spark, "a string, b string", pairs)
        .selectExpr("*", "levenshtein(a, b)")
        .collect()
    ):
        assert edit_distance(a, b, 2) == min(distance, 3)


def test_duplicates_reference_earlier_input_line_even_if_removed(spark):
    docs = documents(
        spark,
        [
            "page 10 of the book\nOf.",
            " page 11 of the book\r\nOn.\npage 21 of the book\nOf.\n\n",
        ],
    )
    long_or_exact_matches = [(1, 0, (0, 0), 1), (1, 2, (1, 0), 1), (1, 3, (0, 1), 0)]
    assert_rows_equal(
        find_duplicate_lines(docs), [*long_or_exact_matches, (1, 1, (0, 1), 1)]
    )
    assert_rows_equal(find_duplicate_lines(docs, min_chars=16), long_or_exact_matches)


def test_long_single_character_runs_do_not_cause_join_explosion(spark):
    """Each line has 100,000 identical deletion variants, so a pairwise join would produce ten billion rows."""
    run = "y" * 100_000
    actual = find_duplicate_lines(
        documents(spark, [run, run[1:], f"{run[:500]}z{run[501:]}", run[3:]])
    )
    assert_rows_equal(actual, [(1, 0, (0, 0), 1), (2, 0, (0, 0), 1)])


def test_null_and_duplicate_ids_and_extra_columns(spark):
    docs = documents(
        spark,
        [
            (1, "a\n\na\nbb"),
            (1, "a\n\na\nbb"),
            (None, "cc"),
            (2, None),
            (3, "bb"),
            (4, "cc"),
        ],
    )
    actual = dedup_lines(docs)
    assert actual.columns == docs.columns
    assert_rows_equal(
        actual, documents(spark, [(1, "a\n\nbb"), (2, None), (3, ""), (4, "cc")])
    )
