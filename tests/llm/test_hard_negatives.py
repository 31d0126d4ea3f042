"""Tests that the spanning-tree search matches brute force and scores far fewer pairs when anchors are close."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from porchlight.llm import queries
from porchlight.llm.anchor_tree import (
    VectorBlock,
    minimum_spanning_tree,
    search_anchors,
)
from porchlight.llm.hard_negatives import TilingConfig, mine_hard_negatives
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label string"


def brute_force_triplets(
    rows: list[tuple],
    anchors,
    max_positives=5,
    max_negatives=10,
    percent_range=(30, 90),
) -> list[tuple]:
    quantized = {
        vec_id: ([int(256 * x // 1) for x in vector], label)
        for vec_id, vector, label in rows
    }
    triplets = []
    for anchor in anchors:
        scores = {
            vec_id: sum(
                a * b for a, b in zip(quantized[anchor][0], quantized[vec_id][0])
            )
            for vec_id in quantized
        }
        ranked = sorted(
            set(quantized) - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked if quantized[vec_id][1] == quantized[anchor][1]
        ][:max_positives]:
            lower, upper = (percent * scores[positive] for percent in percent_range)
            hard_negatives = [
                vec_id
                for vec_id in ranked
                if quantized[vec_id][1] != quantized[anchor][1]
                and lower <= 100 * scores[vec_id] <= upper
            ]
            for rank, negative in enumerate(hard_negatives[:max_negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return triplets


def test_query_matches_reference_sql(any_corpus):
    actual = any_corpus.run(queries.training_triplets)
    assert len(actual) > 100
    any_corpus.assert_matches(actual, queries.TRAINING_TRIPLETS_SQL)


@pytest.mark.parametrize("size", [0.02, 1, 300, 100_000])
def test_small_tiles_and_skewed_labels_across_magnitudes(spark, all_tables_large, size):
    rng = np.random.default_rng(0)
    points = size * (
        rng.normal(size=(6, 5))[rng.integers(6, size=400)]
        + 0.1 * rng.normal(size=(400, 5))
    )
    rows = [
        (n, point, "hot" if n % 2 else f"rare {n % 26}")
        for n, point in enumerate(points.tolist())
    ]
    df = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    is_anchor = F.expr("vec_id % 3 = 0")
    actual = mine_hard_negatives(
        df, is_anchor, 3, 4, (50, 95), tiling=TilingConfig(40, 70)
    )
    assert_rows_equal(
        actual, brute_force_triplets(rows, range(0, 400, 3), 3, 4, (50, 95))
    )


def test_close_anchors_rescore_few_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-100, 100, (5000, 16))
    anchor_vectors = rng.integers(-100, 100, (4, 16))[
        rng.integers(4, size=200)
    ] + rng.integers(-1, 2, (200, 16))
    anchors = VectorBlock(-1 - np.arange(200), np.zeros(200), anchor_vectors)
    candidates = VectorBlock(np.arange(5000), np.ones(5000), vectors)
    results = list(
        search_anchors(anchors, [[(9000, 27_000)]] * 200, candidates, 10, alike=False)
    )
    assert sorted(result.anchor for result in results) == list(range(200))
    for anchor, [(_, scores)], _ in results:
        exact_scores = vectors @ anchor_vectors[anchor]
        assert (
            scores.tolist()
            == sorted(exact_scores[exact_scores <= 27_000], reverse=True)[:10]
        )
    assert sum(result.rescored for result in results) < 0.1 * 200 * 5000


def test_mst_connects_nearest_neighbours_and_lists_largest_subtree_first():
    assert minimum_spanning_tree(np.array([[0], [-1], [30], [10], [11]])) == [
        [3, 1],
        [],
        [],
        [4],
        [2],
    ]


def test_inclusive_score_bounds_and_edge_case_rows(spark):
    rows = [
        (0, [1 / 256], "a"),
        (1, [100 / 256, 5.0], "a"),
        (2, [], "a"),
        (3, [-1.0], "a"),
        (4, [], "b"),
    ]
    rows += [(10 + score, [score / 256], "b") for score in (29, 30, 90, 91)] + [
        (9, [90 / 256], "c")
    ]
    invalid_rows = [
        (None, [0.3], "b"),
        (5, None, "b"),
        (6, [0.3], None),
        (7, [0.3, None], "b"),
    ]
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES if name != "label"
    }
    df = make_df(spark, EMBEDDINGS_SCHEMA, rows * 2 + invalid_rows).withColumns(
        extra_columns
    )
    expected = [
        (0, 1, 1, 9, 100, 90),
        (0, 1, 2, 100, 100, 90),
        (0, 1, 3, 40, 100, 30),
        (0, 2, 1, 4, 0, 0),
    ]
    assert_rows_equal(mine_hard_negatives(df, F.expr("vec_id = 0")), expected)
    assert mine_hard_negatives(df, F.lit(False)).isEmpty()


def test_raises_on_conflicting_rows_and_score_overflow(spark):
    with pytest.raises(ValueError, match="vec_id 1 differ"):
        mine_hard_negatives(
            make_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0], "a"), (1, [1.0], "b")]),
            F.lit(True),
        )
    with pytest.raises(PythonException, match="smaller scale"):
        mine_hard_negatives(
            make_df(spark, EMBEDDINGS_SCHEMA, [(1, [1e9], "a"), (2, [1e9], "a")]),
            F.lit(True),
        )
