"""Tests that sequence packing assigns every token exactly once, to the best-fit bin without conflicts."""

from collections import defaultdict
from random import Random

from tokenizers import Tokenizer

from porchlight.llm import queries
from porchlight.llm.packing import best_fit, pack_items, pack_documents
from porchlight.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import assert_rows_equal, make_df, to_row_multiset
from tests.llm import brute_force
from tests.llm.corpora import documents

ITEMS_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"


def assert_valid_packing(
    pieces: list[dict], token_counts: dict[int, int], capacity: int
) -> float:
    """Assert that pieces cover their documents and bins without gaps, overlaps or conflicts. Return bin utilization."""
    doc_offsets = defaultdict(int)
    bin_offsets = defaultdict(int)
    seen_keys = set()
    for piece in sorted(pieces, key=lambda piece: piece["token_start"]):
        assert piece["token_start"] == doc_offsets[piece["doc_id"]]
        doc_offsets[piece["doc_id"]] += piece["n_tokens"]
    for piece in sorted(pieces, key=lambda piece: piece["bin_offset"]):
        assert piece["bin_offset"] == bin_offsets[piece["bin_id"]]
        bin_offsets[piece["bin_id"]] += piece["n_tokens"]
        conflict_keys = {
            (piece["bin_id"], name, piece[name])
            for name in ("source", "cluster")
            if piece[name] is not None
        }
        assert not conflict_keys & seen_keys
        seen_keys |= conflict_keys
    assert doc_offsets == token_counts
    assert max(bin_offsets.values()) <= capacity
    return sum(token_counts.values()) / (capacity * len(bin_offsets))


def test_best_fit_successor_search_matches_brute_force():
    rng = Random(0)
    items = [
        (rng.randint(1, 20), rng.randrange(5), rng.randrange(30)) for _ in range(400)
    ]
    sizes, sources, clusters = zip(*items)
    bins, _ = best_fit(
        sizes, [1 << bit for bit in sources], [1 << bit for bit in clusters], 32
    )
    assert bins == brute_force.pack_best_fit(items, 32)


def test_query_packs_all_tokens_and_matches_brute_force(any_corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    token_counts = {
        doc_id: len(tokenizer.encode(text or "")) + 1
        for doc_id, text in any_corpus.texts.items()
    }
    pieces = any_corpus.run(queries.packed_sequences).to_pylist()
    assert_valid_packing(pieces, token_counts, 2048)
    pieces.sort(key=lambda piece: (-piece["n_tokens"], piece["doc_id"], piece["piece"]))
    sources = any_corpus.column("source")
    texts = any_corpus.texts
    items = [
        (
            row["n_tokens"],
            sources[row["doc_id"]] or object(),
            texts[row["doc_id"]] or "",
        )
        for row in pieces
    ]
    assert [piece["bin_id"] for piece in pieces] == brute_force.pack_best_fit(
        items, 2048
    )


def test_packing_is_dense_and_deterministic_with_skewed_source_and_cluster(spark):
    rng = Random(1)
    items = [
        (
            i,
            rng.randint(1, 250),
            f"s{i % 20}" if i % 3 else "hot",
            i if rng.random() > 1 / 3 else -1,
        )
        for i in range(6000)
    ]
    pieces = (
        pack_items(make_df(spark, ITEMS_SCHEMA, items), 100, shard_pieces=2000)
        .toArrow()
        .to_pylist()
    )
    assert (
        assert_valid_packing(pieces, {item[0]: item[1] for item in items}, 100) > 0.97
    )
    assert to_row_multiset(
        pack_items(make_df(spark, ITEMS_SCHEMA, items[::-1]), 100, shard_pieces=2000)
    ) == to_row_multiset(pieces)


def test_nulls_ties_and_duplicate_rows(spark):
    items = [(2, 4, None, None), (1, 4, None, None), (3, 1, "a", 7), (3, 1, "a", 7)]
    items += [(None, 1, "b", 8), (4, None, "b", 9)]
    actual = pack_items(make_df(spark, ITEMS_SCHEMA, items), 10).select(
        "doc_id", "bin_id", "bin_offset"
    )
    assert_rows_equal(actual, [(1, 0, 0), (2, 0, 4), (3, 0, 8), (3, 1, 0)])


def test_duplicates_are_packed_separately_unless_cluster_column_is_set(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (2, "a"), (None, "b")]).selectExpr(
        "*", "string(doc_id) AS source"
    )
    assert_rows_equal(
        pack_documents(docs, resolve_tokenizer_path()).select("doc_id", "bin_id"),
        [(1, 0), (2, 1)],
    )
    assert_rows_equal(
        pack_documents(docs, resolve_tokenizer_path(), cluster="doc_id").select(
            "doc_id", "bin_id"
        ),
        [(1, 0), (2, 0)],
    )


def test_same_source_documents_are_packed_separately_unless_source_is_ignored(spark):
    docs = documents(spark, ["a", None]).selectExpr("*", "'web' AS source")
    for source, expected_bins in (("source", [0, 1]), (None, [0, 0])):
        assert_rows_equal(
            pack_documents(docs, resolve_tokenizer_path(), source=source).select(
                "bin_id"
            ),
            zip(expected_bins),
        )


def test_shard_size_is_configurable(spark):
    docs = documents(spark, map(str, range(40)))
    for shard_pieces, expected_bin_count in ((40, 1), (20, 2)):
        pieces = pack_documents(
            docs, resolve_tokenizer_path(), source=None, shard_pieces=shard_pieces
        )
        assert pieces.select("bin_id").distinct().count() == expected_bin_count
