"""Tests that sparse matrix multiplication matches a brute-force product regardless of partitioning."""

import random
import tracemalloc
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from porchlight.kernels.sparse import MultiplyOptions, multiply_tile
from porchlight.operators.frames import in_tiles
from porchlight.operators.sparse import PartitionLimits, ScoringRule, multiply
from tests.helpers import assert_rows_equal, make_df, traffic

LEFT = "source string, via string, weight int, skip string"
RIGHT = "via string, target string, value int"
RULES = {
    "sum": ScoringRule(),
    "at least two": ScoringRule(at_least=2),
    "top sums": ScoringRule(top=3),
    "strongest": ScoringRule(strongest=True),
    "top strongest": ScoringRule(strongest=True, top=3),
}
LIMIT_CONFIGS = {
    "whole lists": PartitionLimits(),
    "cut lists": PartitionLimits(long_list=2),
    "tiles and hubs": PartitionLimits(
        tile_terms=45, hub_terms=200, long_list=10, lane_rows=8
    ),
}


def make_skewed_matrices(rule: ScoringRule, seed: int = 0):
    """Generate matrices with two hot join keys and many short adjacency lists, using small weights to force ties."""
    rng = random.Random(seed)
    max_weight = 1 if rule.at_least > 1 else 2
    densities = (
        {"hub a": 0.7, "hub b": 0.5}
        | {f"via {n}": 0.06 for n in range(25)}
        | {"a first": 0.1}
    )
    sources = [f"s{n}" for n in range(40)]
    targets = [f"t{n}" for n in range(48)] + ["𝄞", "～"]
    left = [
        (s, via, rng.randint(1, max_weight), None)
        for s in sources
        for via, density in densities.items()
        if rng.random() < density
    ]
    left += [
        (rng.choice(sources), None, None, rng.choice(targets[:15])) for _ in range(60)
    ]
    right = [
        (via, t, rng.randint(1, max_weight))
        for via, density in densities.items()
        for t in targets
        if rng.random() < density
    ]
    return [*left, ("alone", "nowhere", 1, "unknown")], right


def brute_force_product(left, right, rule: ScoringRule) -> dict[str, list[tuple]]:
    terms = defaultdict(list)
    excluded_pairs = {(source, skip) for source, _, _, skip in left}
    for source, via, weight, _ in left:
        for _, target, value in (row for row in right if row[0] == via):
            terms[source, target].append((-weight, via, value))
    entries_by_source = defaultdict(list)
    for (source, target), pair_terms in terms.items():
        weight, via, value = min(pair_terms)
        entry = (
            (target, -weight, via, value)
            if rule.strongest
            else (target, sum(-w * v for w, _, v in pair_terms))
        )
        if (source, target) not in excluded_pairs and entry[1] >= rule.at_least:
            entries_by_source[source].append(entry)
    break_ties_by_value = rule.strongest and rule.top
    return {
        s: sorted(
            entries, key=lambda e: (-e[1], -e[3] if break_ties_by_value else 0, e[0])
        )[: rule.top]
        for s, entries in entries_by_source.items()
    }


@pytest.mark.parametrize("cut", LIMIT_CONFIGS)
@pytest.mark.parametrize("name", RULES)
def test_product_equals_brute_force(spark, name, cut):
    rule = RULES[name]
    left, right = make_skewed_matrices(rule)
    product = multiply(
        make_df(spark, LEFT, left),
        make_df(spark, RIGHT, right),
        rule,
        LIMIT_CONFIGS[cut],
    ).materialized()
    expected = brute_force_product(left, right, rule)
    assert (product.loose is None) == (cut != "tiles and hubs")
    assert_rows_equal(product.lists(), expected.items())
    if rule.top:
        assert_rows_equal(
            product.ranked(),
            [
                (s, n, *e)
                for s, entries in expected.items()
                for n, e in enumerate(entries, 1)
            ],
        )
    else:
        assert_rows_equal(
            product.rows(),
            [(s, *e) for s, entries in expected.items() for e in entries],
        )


def test_top_k_is_complete_when_most_targets_are_excluded(spark):
    rule = RULES["top strongest"]
    left, right = make_skewed_matrices(rule, seed=1)
    left += [
        (f"s{source}", None, None, f"t{target}")
        for source in range(20)
        for target in range(40)
    ]
    product = multiply(
        make_df(spark, LEFT, left),
        make_df(spark, RIGHT, right),
        rule,
        LIMIT_CONFIGS["tiles and hubs"],
    )
    assert_rows_equal(product.lists(), brute_force_product(left, right, rule).items())


@pytest.mark.parametrize("left", [[], [("s", "v", 1, "t")]])
def test_empty_operand_returns_empty_product(spark, left):
    assert (
        multiply(
            make_df(spark, LEFT, left), make_df(spark, RIGHT), RULES["top strongest"]
        )
        .ranked()
        .isEmpty()
    )


def test_long_adjacency_list_is_replicated_to_few_tiles(spark):
    """Each of 2,000 sources selects the top target from one of ten adjacency lists, whose targets total 1.6 MB."""
    left_df = spark.range(2000).selectExpr(
        "id AS source", "id % 10 AS via", "1 AS weight", "bigint(NULL) AS skip"
    )
    right_df = spark.range(200_000).selectExpr(
        "id % 10 AS via", "xxhash64(id) AS target", "if(id < 10, 2, 1) AS value"
    )
    expected = left_df.selectExpr("source", "xxhash64(via)", "2").collect()
    with traffic(spark) as metrics:
        assert_rows_equal(
            multiply(
                left_df,
                right_df,
                ScoringRule(top=1),
                PartitionLimits(tile_terms=1_000_000),
            ).rows(),
            expected,
        )
    assert metrics["shuffled_bytes"] < 10_000_000


@pytest.mark.parametrize("name", RULES)
def test_source_exceeding_planned_tile_size_falls_back_to_joins(spark, name):
    """The large source is close to the per-tile term limit, which is several times the planned tile size."""
    rule = RULES[name]
    left = [("large", f"v{via}", 1, "t0") for via in range(50)] + [
        ("small", f"v{via}", 1, "t1") for via in range(2)
    ]
    right = [
        (f"v{via}", f"t{via + offset}", 1) for via in range(50) for offset in range(10)
    ]
    product = multiply(
        make_df(spark, LEFT, left),
        make_df(spark, RIGHT, right),
        rule,
        PartitionLimits(tile_terms=600),
    )
    assert_rows_equal(product.packed.select("source"), [("small",)])
    assert_rows_equal(product.lists(), brute_force_product(left, right, rule).items())


@pytest.mark.parametrize("name", ["sum", "strongest"])
def test_large_sources_are_balanced_across_tiles(spark, name):
    """Each of 60 sources takes 90% of the planned tile size, so a tile should hold at most two."""
    rule = RULES[name]
    left_df = spark.range(6000).selectExpr(
        "id DIV 100 AS source", "id % 100 AS via", "1 AS weight", "-1L AS skip"
    )
    right_df = spark.range(9000).selectExpr(
        "id DIV 90 AS via", "id % 90 AS target", "1 AS value"
    )
    with patch("porchlight.operators.sparse.in_tiles", wraps=in_tiles) as in_tiles_spy:
        product = multiply(left_df, right_df, rule, PartitionLimits(tile_terms=60_000))
    edges_df, _ = in_tiles_spy.call_args_list[0].args
    source_counts_df = (
        edges_df.select("tile", "source").distinct().groupBy("tile").count()
    )
    assert product.loose is None
    assert source_counts_df.selectExpr("max(count)").first()[0] <= 2
    entry = (1, 0, 1) if rule.strongest else (100,)
    assert_rows_equal(
        product.rows(),
        [(source, target, *entry) for source in range(60) for target in range(90)],
    )


def test_oversized_source_shuffles_only_referenced_adjacency_lists(spark):
    left_df = spark.range(20).selectExpr(
        "0L AS source", "id AS via", "1 AS weight", "bigint(NULL) AS skip"
    )
    right_df = spark.range(50_000).selectExpr(
        "id DIV 10 AS via", "id AS target", "1 AS value"
    )
    product = multiply(
        left_df, right_df, ScoringRule(), PartitionLimits(tile_terms=100)
    )
    with traffic(spark) as metrics:
        assert_rows_equal(product.loose, [(0, target, 1) for target in range(200)])
    assert metrics["shuffled_rows"] < 1000


def test_adjacency_lists_are_not_replicated_by_generate_nodes(spark):
    """Spark buffers all rows generated from one input row, so adjacency lists must not pass through a generator."""
    left, right = make_skewed_matrices(ScoringRule())
    packed_df = multiply(
        make_df(spark, LEFT, left), make_df(spark, RIGHT, right)
    ).packed
    plan_lines = packed_df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in plan_lines if "Generate" in line and "targets" in line]


def test_tile_peak_memory_is_close_to_output_size():
    ids = np.arange(1500)
    ones = np.ones(1500, np.int64)
    edges = pa.table({"source": ids, "via": ones, "weight": ones, "skip": ids})
    adjacency_lists = pa.table({"owner": [1], "targets": [ids], "amounts": [ones]})
    tracemalloc.start()
    try:
        packed = multiply_tile(
            edges, adjacency_lists, MultiplyOptions(False, ["score"], 1, None, 2000)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(map(len, packed["entries"])) == 1500 * 1499
    assert peak_bytes < 1.5 * packed.nbytes
