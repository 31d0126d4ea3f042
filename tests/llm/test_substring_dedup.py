"""Check that substring deduplication keeps only the first occurrence of each repeated window."""

import numpy as np

from porchlight.llm import queries
from porchlight.llm.arrays import HASH_MULTIPLIER
from porchlight.llm.substring_dedup import remove_repeated_substrings, rolling_hashes
from porchlight.session import changed_settings
from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents


def test_report_matches_reference_sql(spark, any_corpus):
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        any_corpus.assert_matches(
            any_corpus.run(queries.repeat_report), queries.REPEAT_REPORT_SQL
        )


def test_rolling_hashes_match_polynomial_definition():
    values = np.random.default_rng(0).integers(0, 2**64, 30, np.uint64)
    expected = [
        sum(int(values[i + j]) * int(HASH_MULTIPLIER) ** j for j in range(5)) % 2**64
        for i in range(26)
    ]
    assert rolling_hashes(values, 5).tolist() == expected
    assert rolling_hashes(values[:3], 5).tolist() == []


def test_merges_windows_into_maximal_ranges_and_preserves_whitespace(spark):
    docs_df = documents(
        spark, ["a b c d e f", "x\ta b c\nd e f  y\n\nz b c d w", "q q q q q", "A b c"]
    )
    expected = [
        (0, "a b c d e f", 6, 0, []),
        (1, "x\ty\n\nz w", 13, 9, [(1, 7), (9, 12)]),
        (2, "q ", 5, 4, [(1, 5)]),
        (3, "A b c", 3, 0, []),
    ]
    assert_rows_equal(remove_repeated_substrings(docs_df, window=3), expected)


def test_handles_null_and_duplicate_ids(spark):
    docs_df = documents(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (2, None)])
    assert_rows_equal(
        remove_repeated_substrings(docs_df, window=2),
        [(1, "a b", 2, 0, []), (2, "", 0, 0, [])],
    )
