"""The helpers with which tasks read texts."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from porchlight.llm.piece_index import PieceIndex
from porchlight.llm.texts import (
    WordCache,
    iter_chunk_slices,
    split_words,
    to_utf8_bytes,
)

TEXTS = st.lists(
    st.text(" \t\n\v\f\r\x1c\xa0\0aé", max_size=20), min_size=1, max_size=30
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_chunks_hold_every_word_of_every_text(texts):
    found, column = [], pa.array(texts)
    for part in iter_chunk_slices(column, size=25):
        words = split_words(column[part])
        spelled = [
            word.encode() for word in words.vocabulary.take(words.codes).to_pylist()
        ]
        found += [spelled[first:last] for first, last in pairwise(words.bounds)]
    assert found == [text.encode().split() for text in texts]


@given(TEXTS, TEXTS)
@settings(deadline=None, database=None)
def test_equal_pieces_and_no_others_share_a_number(first, second):
    pieces = first + second + first
    index = PieceIndex(capacity=len(pieces))
    numbers = [
        number
        for part in (first, second + first)
        for number in index.numbers(*to_utf8_bytes(pa.array(part)))
    ]
    assert len(set(zip(pieces, numbers))) == len(set(pieces)) == index.size
    assert set(numbers) == set(range(index.size))


def test_a_full_cache_starts_afresh():
    asked = []
    cache = WordCache(
        lambda words: asked.extend(words.to_pylist()) or words, capacity=3
    )
    for words in (["a", "b"], ["c", "b"], ["a", "d"]):
        assert cache(pa.array(words)).to_pylist() == words
    assert asked == ["a", "b", "c", "a", "d"]
