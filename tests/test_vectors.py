"""Tests for factor models and nearest-neighbour search, using NumPy as the reference."""

import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from porchlight.plans import factors as plans
from tests.helpers import assert_rows_equal

VECTORS = "id bigint, vector array<double>"
RATINGS = "user_id bigint, item_id bigint, rating int"


def _features_by_key(rows) -> dict:
    return {(row.side, row.id): np.array(row.features, float) for row in rows}


def _cosine_similarity_matrix(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def _recall(neighbours, vectors: dict) -> float:
    hits = expected_hits = 0
    for dimension in {len(vector) for vector in vectors.values()}:
        index_by_id = {
            key: i
            for i, key in enumerate(
                key for key, vector in vectors.items() if len(vector) == dimension
            )
        }
        similarities = _cosine_similarity_matrix(
            np.array([vectors[key] for key in index_by_id])
        ) - 9 * np.eye(len(index_by_id))
        k = min(10, len(index_by_id) - 1)
        kth_best = np.sort(similarities)[:, -k]
        expected_hits = expected_hits + k * len(index_by_id)
        for item, rank, neighbour, score in (
            row for row in neighbours if row[0] in index_by_id
        ):
            assert rank <= k and score == pytest.approx(
                similarities[index_by_id[item], index_by_id[neighbour]], abs=1e-9
            )
            hits += score >= kth_best[index_by_id[item]] - 1e-9
    assert (
        len({(row[0], row[2]) for row in neighbours})
        == len(neighbours)
        <= expected_hits
    )
    return hits / expected_hits


def test_approximate_nearest_items(spark, data):
    vectors = {key: vector for key, vector, _ in data.rows("usable_vectors")}
    assert (
        _recall(
            plans.find_approximate_nearest_items(spark, data.folder).collect(), vectors
        )
        >= 0.9
    )


@pytest.fixture(scope="module")
def explicit(spark, sample):
    return plans.train_explicit_factors(spark, sample.folder).collect()


def test_explicit_factors_reconstruct_ratings(sample, explicit):
    ratings = sample.rows("ratings")
    factors = _features_by_key(explicit)
    rating_counts = Counter(
        key for user, item, _ in ratings for key in (("user", user), ("item", item))
    )
    assert_rows_equal(
        [(row[:2], row.n_ratings, len(row.features)) for row in explicit],
        [(*entry, 50) for entry in rating_counts.items()],
    )
    errors = [
        factors["user", user] @ factors["item", item] - rating
        for user, item, rating in ratings
    ]
    assert (
        np.sqrt(np.mean(np.square(errors))) <= np.std([row[2] for row in ratings]) / 2
    )


def test_implicit_factors_score_viewed_items_higher(spark, sample):
    factors = _features_by_key(
        plans.train_implicit_factors(spark, sample.folder).collect()
    )
    viewed_pairs = {
        (user, item) for user, item, rating in sample.rows("ratings") if rating > 0
    }
    user_mean, item_mean = (
        np.mean([v for key, v in factors.items() if key[0] == side], axis=0)
        for side in ("user", "item")
    )
    assert np.mean(
        [factors["user", user] @ factors["item", item] for user, item in viewed_pairs]
    ) > 2 * abs(user_mean @ item_mean)


def test_predictions_match_factor_dot_products(spark, sample, explicit):
    factors = _features_by_key(explicit)
    ratings_by_pair = defaultdict(list)
    for user, item, rating in sample.rows("ratings"):
        ratings_by_pair[user, item].append(rating)
    liked_pairs = {
        row[:2]
        for row in sample.tables["member_likes"]
        .filter("status = 1 AND a_id = 0")
        .collect()
    }
    predictions = plans.predict_ratings(spark, sample.folder).collect()
    assert_rows_equal(
        [row[:2] for row in predictions],
        {
            (u, i)
            for u, i in liked_pairs | set(ratings_by_pair)
            if {("user", u), ("item", i)} <= factors.keys()
        },
    )
    for user, item, rating, prediction in predictions:
        assert rating == (
            pytest.approx(np.mean(ratings_by_pair[user, item]))
            if ratings_by_pair[user, item]
            else None
        )
        assert prediction == pytest.approx(
            factors["user", user] @ factors["item", item], abs=1e-2
        )


def test_suggestions_have_highest_predicted_scores(spark, sample, explicit):
    factors = _features_by_key(explicit)
    scores_by_user = defaultdict(list)
    item_factors = np.array(
        [vector for key, vector in factors.items() if key[0] == "item"]
    )
    for user, _, _, score in sorted(
        plans.get_top_predictions(spark, sample.folder).collect()
    ):
        scores_by_user[user].append(score)
    assert len(scores_by_user) == len(factors) - len(item_factors)
    for user, scores in scores_by_user.items():
        assert scores == pytest.approx(
            np.sort(item_factors @ factors["user", user])[::-1][:10], abs=1e-2
        )
