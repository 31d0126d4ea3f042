"""Tests that subset lattice counts match the results of applying the filters in every order."""

from collections import Counter
from itertools import permutations
from math import factorial
from random import Random

import pytest
from pyspark.sql import functions as F

from porchlight.llm import queries
from porchlight.llm.filter_audit import (
    MAX_FILTERS,
    compute_lattice_edges,
    expand_filter_orders,
    count_lattice_paths,
    compute_text_signals,
)
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import documents


def test_query_matches_reference_sql(any_corpus):
    any_corpus.assert_matches(
        any_corpus.run(queries.filter_interactions), queries.FILTER_INTERACTIONS_SQL
    )


def test_counts_incoming_and_outgoing_lattice_paths():
    incoming, outgoing = count_lattice_paths(6)
    assert incoming == [factorial(state.bit_count()) for state in range(64)]
    assert outgoing == [factorial(6 - state.bit_count()) for state in range(64)]


def test_step_counts_match_brute_force(spark):
    rng = Random(0)
    names = ["short", "part", "bit", "rows"]
    choices = {"site": ["a", "", None]} | dict.fromkeys(
        (*names, "good"), [True, False, None]
    )
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(200)
    ]
    expected, shapley = [], Counter()
    for site in ("a", ""):
        site_rows = [row for row in rows if (row["site"] or "") == site]
        for order in permutations(names):
            remaining = site_rows
            for step, name in enumerate(order, 1):
                removed, remaining = [row for row in remaining if row[name]], [
                    row for row in remaining if not row[name]
                ]
                failing = [row for row in site_rows if row[name]]
                unique_failures = sum(
                    not any(row[other] for other in names if other != name)
                    for row in failing
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    unique_failures,
                )
                expected.append(
                    (
                        site,
                        ">".join(order),
                        step,
                        *counts,
                        sum(bool(row["good"]) for row in removed),
                        name,
                    )
                )
                shapley[site, name] += len(removed)

    df = make_df(
        spark,
        f"site string, {', '.join(f'{name} boolean' for name in (*names, 'good'))}",
        rows,
    )
    edges = compute_lattice_edges(
        df,
        {name: F.col(name) for name in names},
        F.col("site"),
        {"lost": F.col("good")},
    )
    assert_rows_equal(
        expand_filter_orders(edges, names, ">"),
        [(*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in expected],
    )


def test_shapley_values_sum_to_total_without_enumerating_orders(spark):
    filters = {
        f"by {divisor}": F.col("id") % divisor == 0
        for divisor in range(2, 2 + MAX_FILTERS)
    }
    edges = compute_lattice_edges(spark.range(1000), filters, F.lit("all"))
    removed_count = sum(
        any(row_id % divisor == 0 for divisor in range(2, 2 + MAX_FILTERS))
        for row_id in range(1000)
    )
    assert edges.filter("applied = 0").agg(F.sum("shapley")).first()[
        0
    ] == removed_count * factorial(MAX_FILTERS)
    with pytest.raises(ValueError, match="read the edges"):
        expand_filter_orders(edges, list(filters))
    with pytest.raises(ValueError, match="takes 1 to"):
        compute_lattice_edges(spark.range(1), {}, F.lit("all"))


def test_text_signals_for_edge_case_documents(spark, all_tables_large):
    rows = [
        (5, None),
        (3, ""),
        (3, ""),
        (None, "É A\ta\xa0b A"),
        (7, "É A\ta\xa0b A"),
        (8, "😀|"),
        (9, "la " * 200_000),
    ]
    assert_rows_equal(
        compute_text_signals(documents(spark, rows), ["digest", "words"]).drop(
            "digest", "words"
        ),
        [
            (3, 0, 0, 0, 0, False, False),
            (5, 0, 0, 0, 0, False, True),
            (7, 4, 3, 9, 2, False, False),
            (8, 1, 1, 2, 0, True, False),
            (9, 200_000, 1, 600_000, 0, False, False),
        ],
    )
