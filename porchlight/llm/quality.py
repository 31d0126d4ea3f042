"""Score document quality with gradient-boosted trees over document-level text statistics.

The features describe structure rather than vocabulary: character classes, word lengths, repetition and line structure.
A single model therefore works for all languages.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    reduce_rows,
    bounds_to_row_indices,
    row_sums,
    run_bounds,
)
from porchlight.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from porchlight.llm.corpus import sample_labelled_rows
from porchlight.llm.texts import Words, to_code_points, map_texts, split_words

MAX_TRAINING_DOCUMENTS = 40_000
# Maps each character class to its Unicode category prefix.
_CHAR_CLASSES = {
    "letter": "L",
    "capital": "Lu",
    "digit": "N",
    "punctuation": "P",
    "symbol": "S",
    "control": "C",
}
_REPEAT_NGRAM_LENGTHS = (2, 5)
_SENTENCE_END_PATTERN = r"""[.!?。！？]["')\]]*\s*$"""
STATISTICS = (
    "words",
    "mean_word_length",
    *(f"{name}_share" for name in _CHAR_CLASSES),
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "plain_word_share",
    "sentence_end_share",
    "repeated_word_share",
    "top_word_share",
    *(f"repeated_{length}_gram_share" for length in _REPEAT_NGRAM_LENGTHS),
    "lines",
    "words_per_line",
    "finished_line_share",
    "repeated_line_share",
)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> BoostedTrees:
    """Train on ``labels`` (``doc_id``, ``label``; 1 is good), using a uniform sample of at most ``max_documents``.

    Features are computed on the executors, so the text is never collected to the driver. Null labels and labels with
    no matching document are ignored, and duplicate ids count once. With a single class the model predicts the smoothed
    class prior; with no training data it predicts 0.5.
    """
    sample = sample_labelled_rows(docs.select("doc_id", "text"), labels, max_documents)
    featurized = sample.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    )
    deduplicated = featurized.groupBy("doc_id", "label").agg(
        F.max("statistics").alias("statistics")
    )
    table = deduplicated.toArrow().sort_by("doc_id")
    features = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_boosted_trees(features, table["label"].to_numpy())


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Return the probability that a text is high quality. Null is scored as empty, and long texts are not truncated."""
    return map_texts(
        lambda texts: pa.array(model.predict(statistics(texts))), "double", text
    )


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``doc_id`` and :func:`quality_score` as ``score`` for every row, even those with null or duplicate ids."""
    return docs.select("doc_id", quality_score("text", model).alias("score"))


def text_statistics(text: Column | str) -> Column:
    """Return a text's features as an array in :data:`STATISTICS` order. Ratios with a zero denominator are 0."""

    def compute_feature_arrays(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTICS), statistics(texts).ravel()
        )

    return map_texts(compute_feature_arrays, "array<float>", text)


def statistics(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    features = (
        _word_statistics(words)
        | _repetition_statistics(words)
        | _line_statistics(texts)
    )
    features["words_per_line"] = features["words"] / np.maximum(features["lines"], 1)
    return np.column_stack([features[name] for name in STATISTICS]).astype(np.float32)


def _sum_per_text(words: Words, vocab_values: np.ndarray) -> np.ndarray:
    return row_sums(vocab_values[words.codes], words.bounds)


def _ends_sentence(strings: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(strings, _SENTENCE_END_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    code_points, bounds = to_code_points(words.vocabulary)
    alphabet = np.flatnonzero(np.bincount(code_points))
    categories = [unicodedata.category(chr(code_point)) for code_point in alphabet]
    class_counts = {}
    for name, prefix in _CHAR_CLASSES.items():
        in_class = np.zeros(code_points.max(initial=0) + 1, bool)
        in_class[alphabet] = [category.startswith(prefix) for category in categories]
        class_counts[name] = row_sums(in_class[code_points], bounds)

    lengths = np.diff(bounds)
    n_letters = class_counts["letter"]
    n_words = np.diff(words.bounds)
    n_chars = _sum_per_text(words, lengths)
    word_masks = {
        "short_word": (n_letters > 0) & (n_letters <= 3),
        "long_word": lengths >= 15,
        "letterless_word": n_letters == 0,
        "plain_word": n_letters == lengths,
        "sentence_end": _ends_sentence(words.vocabulary),
    }
    return (
        {"words": n_words, "mean_word_length": n_chars / np.maximum(n_words, 1)}
        | {
            f"{name}_share": _sum_per_text(words, class_counts[name])
            / np.maximum(n_chars, 1)
            for name in _CHAR_CLASSES
        }
        | {
            f"{name}_share": _sum_per_text(words, mask) / np.maximum(n_words, 1)
            for name, mask in word_masks.items()
        }
    )


def _repetition_statistics(words: Words) -> dict[str, np.ndarray]:
    repeated_share, top_share = _ngram_repeat_shares(words, 1)
    ngram_shares = {
        f"repeated_{length}_gram_share": _ngram_repeat_shares(words, length)[0]
        for length in _REPEAT_NGRAM_LENGTHS
    }
    return {
        "repeated_word_share": repeated_share,
        "top_word_share": top_share,
    } | ngram_shares


def _ngram_repeat_shares(items: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the share of n-grams that repeat an earlier one and the share of the most frequent n-gram."""
    text_idx = bounds_to_row_indices(items.bounds)
    n_texts = len(items.bounds) - 1
    n_windows = max(len(text_idx) - length + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(length):
        hashes = (
            hashes + items.codes[offset : offset + n_windows].astype(np.uint64)
        ) * HASH_MULTIPLIER
    # Store the text index in the high bits of the key so that a single sort groups the n-grams of all texts.
    text_bits = np.uint64(n_texts.bit_length())
    keys = (
        text_idx[:n_windows].astype(np.uint64) << np.uint64(64) - text_bits
        | hashes >> text_bits
    )
    keys = np.sort(keys[text_idx[:n_windows] == text_idx[length - 1 :]])
    key_bounds = run_bounds(keys)
    ngram_counts = np.maximum(np.diff(items.bounds) - length + 1, 0)
    text_bounds = np.searchsorted(key_bounds, lengths_to_bounds(ngram_counts))
    top_counts = reduce_rows(np.maximum, np.diff(key_bounds), text_bounds)
    return (ngram_counts - np.diff(text_bounds)) / np.maximum(
        ngram_counts, 1
    ), top_counts / np.maximum(ngram_counts, 1)


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    encoded = pc.dictionary_encode(pc.ascii_trim_whitespace(line_lists.flatten()))
    bounds = lengths_to_bounds(pc.list_value_length(line_lists).to_numpy())
    lines = Words(
        encoded.dictionary, encoded.indices.to_numpy(), bounds
    ).without_empty()
    n_lines = np.diff(lines.bounds)
    return {
        "lines": n_lines,
        "finished_line_share": _sum_per_text(lines, _ends_sentence(lines.vocabulary))
        / np.maximum(n_lines, 1),
        "repeated_line_share": _ngram_repeat_shares(lines, 1)[0],
    }
