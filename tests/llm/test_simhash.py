"""Check that tiled SimHash comparison finds the same groups as all-pairs comparison."""

from random import Random

import pytest

from porchlight.llm import queries
from porchlight.llm.components import connected_components
from porchlight.llm.simhash import drop_near_duplicates, group_fingerprints, simhash
from tests.helpers import assert_rows_equal, make_df
from tests.llm import brute_force
from tests.llm.corpora import documents


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_report_matches_brute_force(any_corpus):
    fingerprints = {
        doc_id: brute_force.fingerprint(text)
        for doc_id, text in any_corpus.texts.items()
    }
    components = brute_force.fingerprint_components(fingerprints, 4)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(
        any_corpus.run(queries.near_duplicate_report).to_pylist(), expected
    )


@pytest.mark.parametrize(("radius", "tile_rows"), [(4, 5), (1, 1000)])
def test_finds_near_duplicates_across_tiles(spark, all_tables_large, radius, tile_rows):
    rng = Random(radius)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(600):
        flipped_bits = rng.sample(
            range(64), rng.choice([0, 1, radius, radius, radius + 1])
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = dict(zip(rng.sample(range(10_000), len(values)), values))
    fingerprints_df = make_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()],
    )
    actual_df = group_fingerprints(fingerprints_df, radius, tile_rows).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        actual_df, brute_force.fingerprint_components(fingerprints, radius).items()
    )


def test_long_chain_forms_single_component(spark):
    nodes = Random(2).sample(range(-100, 100), 40)
    edges_df = make_df(
        spark,
        "a bigint, b bigint",
        [*zip(nodes, nodes[1:]), (500, 500), (600, 601), (601, 600)],
    )
    assert_rows_equal(
        connected_components(edges_df),
        [(node, min(nodes)) for node in sorted(nodes)[1:]] + [(601, 600)],
    )


def test_simhash_counts_all_shingles_in_very_long_text(spark):
    text = "a " * 70_000 + "b " * 70_010
    assert documents(spark, [text]).select(simhash("text")).first()[
        0
    ] == to_signed_int64(brute_force.fingerprint("b b b b"))


def test_handles_null_and_duplicate_ids(spark):
    docs_df = documents(
        spark, [(2, "a b"), (2, "a b"), (3, "A\nb"), (None, "c"), (4, None), (5, " ")]
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df), docs_df.filter("doc_id IN (2, 4)").distinct()
    )
