"""Executor-side text utilities: size-bounded chunking, dictionary-encoded words and per-word caching.

Texts are never split or truncated. A text that exceeds the chunk size produces an oversized chunk.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from porchlight.llm.arrays import lengths_to_bounds, run_bounds

WHITESPACE = " \t\n\v\f\r"
CHUNK_BYTES = 2 << 20
WORD_CACHE_SIZE = 2_000_000


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices that each cover about ``size`` bytes of text."""
    lengths = pc.binary_length(texts).to_numpy()
    return (
        slice(start, stop)
        for start, stop in pairwise(
            run_bounds(lengths_to_bounds(lengths)[:-1] // size).tolist()
        )
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a sanitized text column as an Arrow UDF, one chunk at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts, size)]
        )
        # Python workers are reused across tasks and would otherwise hold on to their peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return values

    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text(text))


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def as_bytes(texts: pa.Array) -> list[bytes]:
    return as_list(texts.cast(pa.large_binary()))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the bounds of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts and the bounds of each text."""
    code_points = np.frombuffer(
        str(to_utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_bounds(pc.utf8_length(texts).to_numpy())


def to_padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`to_code_points`, but pad each word with a space on both sides to mark its boundaries."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    return to_code_points(pc.binary_join_element_wise(space, words, space, separator))


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` index a ``vocabulary`` of distinct words, and ``bounds`` delimit each text."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def respelled(self, replacements: pa.Array) -> "Words":
        """Map each vocabulary entry to its replacement, dropping words that become empty."""
        encoded = pc.dictionary_encode(replacements)
        codes = encoded.indices.to_numpy()[self.codes]
        return Words(encoded.dictionary, codes, self.bounds).without_empty()

    def without_empty(self) -> "Words":
        empty_indices = np.flatnonzero(
            self.codes == pc.index(self.vocabulary, "").as_py()
        )
        return Words(
            self.vocabulary,
            np.delete(self.codes, empty_indices),
            self.bounds - np.searchsorted(empty_indices, self.bounds),
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on :data:`WHITESPACE` without normalizing the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(word_lists.flatten())
    bounds = lengths_to_bounds(pc.list_value_length(word_lists).to_numpy())
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds).without_empty()


def letters_only(words: pa.Array) -> pa.Array:
    """Lowercase words and remove every character that is not a Unicode letter."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"\PL+", "")


class WordCache:
    """Memoizes an expensive per-word function. The cache is reset once it holds ``capacity`` words."""

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], capacity: int = WORD_CACHE_SIZE
    ):
        self._compute, self._capacity = func, capacity
        self._words = self._values = None

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing only cache misses. ``words`` must be distinct."""
        if self._words is None or len(self._words) >= self._capacity:
            self._words, self._values = words, self._compute(words)
            return self._values
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._values = pa.concat_arrays(
                [self._values, self._compute(words.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._values.take(cache_indices)


def worker_singleton(spark: SparkSession, factory: Callable[[], object]) -> Callable:
    """Return a getter that tasks call to obtain an object created lazily, once per Python worker.

    The object is stored in a broadcast variable, which workers cache across tasks and release after the job ends.
    """
    holder = spark.sparkContext.broadcast([])

    def get_instance() -> object:
        if not holder.value:
            holder.value.append(factory())
        return holder.value[0]

    return get_instance
