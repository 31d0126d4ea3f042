"""Check that token shards return exactly the token IDs produced by encoding each full text."""

import json
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from porchlight.llm import queries
from porchlight.llm.grammar import MIN_PAIR_FREQUENCY, compress
from porchlight.llm.token_shards import (
    read_token_documents,
    read_token_range,
    write_token_shards,
)
from porchlight.llm.tokenizing import Encoder, resolve_tokenizer_path
from porchlight.session import changed_settings
from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents

FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0\u2003\u3000aé1.'漢😀",
    " ",
    " ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str(), cached_pieces=200)


def encode_token_stream(tokenizer, text) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


def assert_encodes_whole_texts(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert_encodes_whole_texts(encoder, tokenizer, texts)


def test_tokenizer_with_normalizer_falls_back_to_full_text_encoding():
    tokenizer_json = Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    assert json.loads(tokenizer_json)["normalizer"]
    assert_encodes_whole_texts(
        Encoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
        ["Two  Words", "", "né à"],
    )


@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 70_000]), max_size=400),
    st.integers(0, 400),
    st.integers(0, 400),
)
@settings(deadline=None, database=None, max_examples=200)
def test_grammar_extracts_arbitrary_ranges(ids, start, length):
    ids = ids * 3
    assert (
        compress(np.array(ids, np.uint32)).extract(start, start + length).tolist()
        == ids[start : start + length]
    )


def test_nested_rules_store_expanded_lengths():
    grammar = compress(np.tile(np.arange(16), 500))
    assert len(grammar.sequence) + 2 * len(grammar.left) < 200
    assert grammar.lengths.max() >= 256
    for rule, length in enumerate(grammar.lengths):
        assert (
            len(
                grammar._replace(
                    sequence=np.array([grammar.first_rule + rule])
                ).extract(0, 10_000)
            )
            == length
        )


def assert_fully_compressed(ids):
    grammar = compress(np.array(ids, np.uint32))
    assert np.array_equal(grammar.extract(0, len(ids)), ids)
    pair_counts, last_match_end = Counter(), {}
    for position, pair in enumerate(pairwise(grammar.sequence.tolist())):
        if position >= last_match_end.get(pair, 0):
            pair_counts[pair] += 1
            last_match_end[pair] = position + 2
    max_pair_count = max(pair_counts.values(), default=0)
    assert max_pair_count < MIN_PAIR_FREQUENCY


@pytest.mark.parametrize(("vocabulary", "gap"), [(50_000, 5001), (1 << 23, 40_001)])
def test_repeated_passage_in_noise_is_fully_compressed(vocabulary, gap):
    """In the second case, a token pair and its position cannot be packed into 64 bits."""
    rng = np.random.default_rng(0)
    passage = rng.integers(vocabulary, size=300)
    assert_fully_compressed(
        np.concatenate(
            [np.append(rng.integers(vocabulary, size=gap), passage) for _ in range(8)]
        )
    )


@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 70_000]), max_size=200), st.integers(1, 6)
)
@settings(deadline=None, database=None, max_examples=200)
def test_compression_replaces_all_frequent_pairs(ids, copies):
    assert_fully_compressed(ids * copies)


def test_token_index_matches_tokenizer(any_corpus, tokenizer):
    expected, start = [], 0
    for doc_id, text in any_corpus.texts.items():
        token_bytes = encode_token_stream(tokenizer, text)
        expected.append((doc_id, start, len(token_bytes) // 4, zlib.crc32(token_bytes)))
        start += len(token_bytes) // 4
    assert_rows_equal(any_corpus.run(queries.token_index).to_pylist(), expected)


def test_random_access_across_shards_and_tasks(
    spark, odd_corpus, tokenizer, tmp_path, all_tables_large
):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        docs_df = queries.read_table(spark, odd_corpus.folder, "documents")
        write_token_shards(
            docs_df, str(tmp_path), resolve_tokenizer_path(), 0, shard_bytes=3000
        )
    streams = {
        doc_id: encode_token_stream(tokenizer, text)
        for doc_id, text in odd_corpus.texts.items()
    }
    segments = sorted(read_token_range(spark, str(tmp_path), 1001, 70_003).collect())
    assert len(segments) > 5
    assert (
        b"".join(segment.ids for segment in segments)
        == b"".join(streams.values())[4 * 1001 : 4 * 70_003]
    )
    subset_df = read_token_documents(spark, str(tmp_path), 100, 300).select(
        "doc_id", "ids"
    )
    assert_rows_equal(
        subset_df,
        [
            (doc_id, token_bytes)
            for doc_id, token_bytes in streams.items()
            if 100 <= doc_id <= 300
        ],
    )


def test_handles_null_and_duplicate_ids_and_rejects_overwrite(
    spark, tokenizer, tmp_path
):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (None, "b"), (2, None)])
    write_token_shards(docs_df, str(tmp_path), resolve_tokenizer_path(), 0)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(docs_df, str(tmp_path), resolve_tokenizer_path(), 0)
    expected = [
        (1, 0, 2, encode_token_stream(tokenizer, "a")),
        (2, 2, 1, encode_token_stream(tokenizer, "")),
    ]
    assert_rows_equal(read_token_documents(spark, str(tmp_path)), expected)
