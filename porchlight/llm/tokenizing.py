"""Encode text to token ids using a Hugging Face ``tokenizers`` file.

Encoding is the expensive step, and a corpus consists mostly of repeated words. A byte-level BPE tokenizer never merges
across the space before a word, so texts are split into pieces there and each worker caches the ids of every distinct
piece. The result is identical to encoding the whole text. Other tokenizer types fall back to encoding whole texts.
"""

import json
import os
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from porchlight.llm.arrays import lengths_to_bounds, concat_ranges, row_sums
from porchlight.llm.piece_index import PieceIndex
from porchlight.llm.texts import as_list, map_texts, worker_singleton, to_utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# A worker resets its cache when it could exceed this many distinct pieces (about 60 bytes each).
PIECE_CACHE_SIZE = 4_000_000
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PIECES_PER_STRING = 32


def resolve_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes chunks of texts without adding special tokens."""

    def __init__(self, tokenizer_json: str, cached_pieces: int = PIECE_CACHE_SIZE):
        # Each task has one core, so the library's thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._token_bytes = (
            _token_bytes(config) if _is_plain_byte_level_bpe(config) else None
        )
        self._cached_pieces = cached_pieces
        self._forget(room=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        if self._token_bytes is None:
            return self._encode_whole(as_list(texts))
        starts, lengths, bounds = self._look_up(texts)
        return self._ids[concat_ranges(starts, lengths)], lengths_to_bounds(
            row_sums(lengths, bounds)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        if self._token_bytes is None:
            return np.diff(self.encode(texts)[1])
        return row_sums(*self._look_up(texts)[1:])

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), np.uint32
        ), lengths_to_bounds([len(ids) for ids in ids_per_text])

    def _forget(self, room: int) -> None:
        self._index = PieceIndex(max(self._cached_pieces, room))
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(
            self._index.capacity + 1, np.int64
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's cache offset and token count, and the bounds of each text's pieces. Caches any misses."""
        data, text_bounds = to_utf8_bytes(texts)
        is_word_boundary = _word_boundary_mask(data, text_bounds)
        is_piece_boundary = is_word_boundary.copy()
        is_piece_boundary[text_bounds] = True
        piece_bounds = np.flatnonzero(is_piece_boundary)
        if self._index.size + len(piece_bounds) > self._index.capacity:
            self._forget(room=len(piece_bounds))

        num_cached = self._index.size
        piece_ids = self._index.numbers(data, piece_bounds)
        misses = np.flatnonzero(piece_ids >= num_cached)
        unique_misses = np.empty(self._index.size - num_cached, np.int64)
        unique_misses[piece_ids[misses] - num_cached] = misses
        sizes = piece_bounds[unique_misses + 1] - piece_bounds[unique_misses]
        self._learn(
            num_cached,
            data[concat_ranges(piece_bounds[unique_misses], sizes)].tobytes(),
            lengths_to_bounds(sizes),
            is_word_boundary[piece_bounds[unique_misses]],
        )
        starts = self._bounds[piece_ids]
        return (
            starts,
            self._bounds[1:][piece_ids] - starts,
            np.searchsorted(piece_bounds, text_bounds),
        )

    def _learn(
        self,
        num_cached: int,
        pieces: bytes,
        bounds: np.ndarray,
        starts_word: np.ndarray,
    ) -> None:
        """Encode and cache new pieces, batching several per string for speed and splitting the ids by byte offset."""
        batch_starts = np.flatnonzero(
            ~starts_word | (np.arange(len(starts_word)) % _PIECES_PER_STRING == 0)
        )
        ids, _ = self._encode_whole(
            [
                pieces[start:stop].decode()
                for start, stop in pairwise([*bounds[batch_starts].tolist(), None])
            ]
        )
        offset = self._bounds[num_cached]
        self._bounds[num_cached : num_cached + len(bounds)] = offset + np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), bounds
        )
        if offset + len(ids) > len(self._ids):
            self._ids = np.pad(self._ids, (0, offset + len(ids)))
        self._ids[offset : offset + len(ids)] = ids


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a getter for the per-worker encoder. The file is read on the driver, so executors do not need it."""
    tokenizer_json = spark.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )
    return worker_singleton(spark, lambda: Encoder(tokenizer_json.value))


def token_count(spark: SparkSession, text: Column | str, path: str) -> Column:
    """Count the tokens in each text using the tokenizer at ``path``. Returns 0 for null."""
    get_encoder = broadcast_encoder(spark, path)
    return map_texts(lambda texts: pa.array(get_encoder().count(texts)), "bigint", text)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer, whose tokens reproduce the text exactly and split before each word."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in _get_added_tokens(config)
        )
    )


def _get_added_tokens(config: dict) -> list[dict]:
    return config.get("added_tokens") or []


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode())
        for token in _get_added_tokens(config)
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _word_boundary_mask(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces followed by a byte that cannot start whitespace."""
    starts_word = np.arange(256) > ord(" ")
    starts_word[list(_UNICODE_SPACE_LEAD_BYTES)] = False
    mask = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    mask[space_indices] = starts_word[data[1:][space_indices]]
    mask[bounds - 1] = False
    return mask
