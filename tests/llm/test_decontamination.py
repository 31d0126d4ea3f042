"""Tests that winnowing finds exactly the same windows as a brute-force comparison."""

from random import Random

import pytest

from porchlight.llm import queries
from porchlight.llm.decontamination import find_benchmark_overlap, drop_contaminated
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import SCHEMAS, documents


def test_report_matches_reference_sql(any_corpus):
    any_corpus.assert_matches(
        any_corpus.run(queries.contamination_report), queries.CONTAMINATION_REPORT_SQL
    )


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (6, 1), (7, 7)])
def test_finds_all_windows_with_many_tied_hashes(spark, all_tables_large, window, gram):
    rng = Random(window)
    texts, items = (
        [rng.choices("ab", k=rng.randint(window, 40)) for _ in range(n)]
        for n in (60, 3)
    )
    item_windows = {
        tuple(item[i : i + window])
        for item in items
        for i in range(len(item) - window + 1)
    }
    expected = [
        (
            doc_id,
            len(
                {
                    i + j
                    for i in range(len(text))
                    if tuple(text[i : i + window]) in item_windows
                    for j in range(window)
                }
            ),
        )
        for doc_id, text in enumerate(texts)
    ]
    benchmark = make_df(spark, SCHEMAS["benchmark"], enumerate(map(" ".join, items)))
    actual = find_benchmark_overlap(
        documents(spark, map(" ".join, texts)), benchmark, window, gram
    )
    assert_rows_equal(actual.select("doc_id", "n_hit"), expected)


def test_null_and_duplicate_ids(spark):
    docs = documents(
        spark,
        [
            (1, "x One, two y one two"),
            (1, "x One, two y one two"),
            (None, "one two"),
            (2, None),
        ],
    )
    benchmark = make_df(
        spark, SCHEMAS["benchmark"], [(4, "one two"), (4, "one two"), (None, "x")]
    )
    assert_rows_equal(
        find_benchmark_overlap(docs, benchmark),
        [(1, 6, 5, [(0, 3), (4, 6)], [4]), (2, 0, 0, [], [])],
    )
    assert_rows_equal(drop_contaminated(docs, benchmark), docs.filter("doc_id = 2"))


def test_empty_benchmark_has_no_overlap(spark):
    assert_rows_equal(
        find_benchmark_overlap(
            documents(spark, ["a b"]), make_df(spark, SCHEMAS["benchmark"])
        ),
        [(0, 2, 0, [], [])],
    )
