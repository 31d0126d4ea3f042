"""Identify a document's languages and their proportions with a mixture model (after Lui, Lau and Baldwin, 2014).

Each language is a distribution over character n-grams. A document draws its n-grams from its languages, in proportions
estimated by expectation-maximisation (EM). The language is assumed constant within a *segment*: a word, or a few
characters of a long word or of a script without spaces. Segments are weighted by their n-gram count. The result is the
language subset with the highest likelihood after a penalty for each additional language, so an isolated foreign name
does not add a language, while a translated paragraph does.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    concat_ranges,
    row_sums,
)
from porchlight.llm.texts import (
    CHUNK_BYTES,
    Words,
    iter_chunk_slices,
    letters_only,
    map_texts,
    to_padded_code_points,
    sanitize_text,
    split_words,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# N-grams up to this length are hashed to 2 ** NGRAM_HASH_BITS buckets, which takes half a megabyte per language.
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 17
# Log-likelihood gain required for each additional language, on top of half the log of the word count.
LANGUAGE_PENALTY = 10.0
# Fraction of each language's probability mass that is spread uniformly over all buckets.
_SMOOTHING = 0.01
# Maximum n-gram start positions (characters) per segment, and how many of them carry the weight of one word.
STRETCH, _WORD_WORTH = 16, 7
# Lower bound on a segment's likelihood in any language, relative to its most likely language.
_FLOOR = 1e-3
# EM stops when the log-likelihood is provably within this absolute plus per-word tolerance of the optimum.
TOLERANCE, _TOLERANCE_PER_WORD = 0.05, 1e-4
_MIXTURE_SCHEMA = (
    "lang string, score double, languages array<struct<lang: string, share: double>>"
)


class LanguageModel(NamedTuple):
    """``log_chances[i, bucket]`` is the log-probability of an n-gram bucket in ``languages[i]``."""

    languages: list[str]
    log_chances: np.ndarray


def fit_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit an n-gram distribution for each ``lang`` from the full ``text`` of its rows.

    Rows with a null language or no letters are ignored, duplicate rows are all counted, and empty input gives a model
    with no languages. Raises ``ValueError`` for more than ``max_languages`` languages, which bounds the model size.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, count double"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((len(languages), 1 << NGRAM_HASH_BITS))
    lang_idx = pc.index_in(
        totals["lang"], value_set=pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts[lang_idx, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    probs = (1 - _SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / counts.shape[1]
    return LanguageModel(languages, np.log(probs).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Identify the languages in each row's full text, including rows with null or duplicate ids.

    Returns ``doc_id``; ``languages``, the selected languages with their ``share`` of the n-grams, in descending order;
    ``lang``, the top language; and ``score``, its share in the mixture over all languages, which is lower for mixed or
    ambiguous texts. Ties are broken by language name, ascending. If the text is null or has no letters, or the model
    has no languages, the result is ``und`` with score 0 and an empty ``languages`` array.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(model))
    # A chunk holds one likelihood per word and language, so use smaller chunks for models with more languages.
    chunk_bytes = 4 * CHUNK_BYTES // max(len(model.languages), 4)
    mixture = map_texts(
        lambda texts: predict_mixtures(texts, LanguageModel(*model_bc.value), penalty),
        _MIXTURE_SCHEMA,
        "text",
        chunk_bytes,
    )
    return docs.select("doc_id", mixture.alias("mixture")).select("doc_id", "mixture.*")


def _tokenize_letter_words(texts: pa.Array) -> Words:
    words = split_words(texts)
    return words.respelled(letters_only(words.vocabulary))


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash buckets of all words' n-grams and their per-word bounds."""
    code_points, bounds = to_padded_code_points(vocabulary)
    chars_remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
        len(code_points)
    )
    hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (hashes + np.roll(code_points, 1 - length)) * HASH_MULTIPLIER
        buckets = (
            hashes[chars_remaining >= length] >> np.uint64(64 - NGRAM_HASH_BITS)
        ).view(np.int64)
        yield buckets, lengths_to_bounds(np.maximum(np.diff(bounds) - length + 1, 0))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << NGRAM_HASH_BITS))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunk_slices(texts):
                words = _tokenize_letter_words(texts[chunk])
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                for buckets, bounds in _hash_ngrams(words.vocabulary):
                    counts[language.as_py()] += np.bincount(
                        buckets,
                        np.repeat(word_counts, np.diff(bounds)),
                        1 << NGRAM_HASH_BITS,
                    )
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": bucket_counts[nonzero],
            }
        )


def predict_mixtures(
    texts: pa.Array, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> pa.Array:
    """Compute the prediction columns of :func:`identify_languages` for a chunk of texts."""
    lang_names = pa.array([*model.languages, UNDETERMINED])
    shares, full_shares = np.zeros((2, len(lang_names), len(texts)))
    if model.languages:
        words = _tokenize_letter_words(texts)
        has_words = np.diff(words.bounds) > 0
        shares[:-1, has_words], full_shares[:-1, has_words] = select_languages(
            _compute_segment_likelihoods(words, model), penalty
        )

    order = np.argsort(-shares, axis=0, kind="stable").T
    sorted_shares = np.take_along_axis(shares.T, order, axis=1)
    is_present = sorted_shares > 0
    top_lang = np.where(is_present[:, 0], order[:, 0], len(lang_names) - 1)
    components = pa.StructArray.from_arrays(
        [lang_names.take(order[is_present]), sorted_shares[is_present]],
        ["lang", "share"],
    )
    columns = [
        lang_names.take(top_lang),
        np.minimum(full_shares[top_lang, np.arange(len(texts))], 1),
        pa.ListArray.from_arrays(lengths_to_bounds(is_present.sum(axis=1)), components),
    ]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "languages"])


class Evidence(NamedTuple):
    """Likelihoods (languages by segments), segment weights and per-text bounds. Every text has at least one segment."""

    likelihoods: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: np.ndarray) -> "Evidence":
        sizes = np.diff(self.bounds)[text_idx]
        segment_idx = concat_ranges(self.bounds[text_idx], sizes)
        return Evidence(
            self.likelihoods.take(segment_idx, axis=1),
            self.weights[segment_idx],
            lengths_to_bounds(sizes),
        )


def _compute_segment_likelihoods(words: Words, model: LanguageModel) -> Evidence:
    """Compute segment likelihoods for the texts that have words, scaled so each segment's top language has 1."""
    padded_lengths = pc.utf8_length(words.vocabulary).to_numpy() + 2
    n_segments = -(-padded_lengths // STRETCH)
    word_idx = np.repeat(np.arange(len(padded_lengths)), n_segments)
    offsets = STRETCH * concat_ranges(np.zeros_like(n_segments), n_segments)
    log_probs = np.zeros((len(model.languages), len(word_idx)))
    for buckets, bounds in _hash_ngrams(words.vocabulary):
        starts = np.minimum(bounds[word_idx] + offsets, bounds[word_idx + 1])
        log_probs += row_sums(
            model.log_chances.take(buckets, axis=1), np.append(starts, bounds[-1])
        )
    # N-grams of different lengths cover the same characters, so average their log-likelihoods to avoid overcounting.
    likelihoods = np.maximum(
        np.exp((log_probs - log_probs.max(axis=0)) / MAX_NGRAM_LENGTH), _FLOOR
    )
    vocab_evidence = Evidence(
        likelihoods,
        np.minimum(padded_lengths[word_idx] - offsets, STRETCH) / _WORD_WORTH,
        lengths_to_bounds(n_segments),
    )
    token_evidence = vocab_evidence.of(words.codes)
    return token_evidence._replace(
        bounds=token_evidence.bounds[np.unique(words.bounds)]
    )


def estimate_shares(
    evidence: Evidence, initial_shares: np.ndarray, max_steps: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from ``initial_shares`` (languages by texts) and return the shares and each text's log-likelihood.

    A share initialised to zero stays zero. The log-likelihood is concave, so the largest multiplicative update to any
    share bounds the remaining improvement. Each text stops when that bound is within the tolerance, or after
    ``max_steps`` iterations if given.
    """
    shares = initial_shares / initial_shares.sum(axis=0)
    loglik = np.zeros(initial_shares.shape[1])
    active = np.arange(len(loglik))
    total_weights = row_sums(evidence.weights, evidence.bounds)
    for step in count():
        if not len(active):
            return shares, loglik
        likelihoods, weights, bounds = evidence
        marginals = np.einsum(
            "ij,ij->j",
            likelihoods,
            np.repeat(shares[:, active], np.diff(bounds), axis=1),
        )
        factors = (
            row_sums(likelihoods * (weights / marginals), bounds)
            / total_weights[active]
            * (initial_shares[:, active] > 0)
        )
        is_done = (
            np.log(factors.max(axis=0))
            < TOLERANCE / total_weights[active] + _TOLERANCE_PER_WORD
        ) | (step == max_steps)
        shares[:, active] *= np.where(is_done, 1, factors)
        if is_done.mean() >= 0.5:
            loglik[active] = row_sums(weights * np.log(marginals), bounds)
            active = active[~is_done]
            evidence = evidence.of(np.flatnonzero(~is_done))


def select_languages(
    evidence: Evidence, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shares for its best language subset, and for the mixture over all languages.

    Subsets are searched by branch and bound, vectorised across texts. Languages are included or excluded in descending
    order of share. The likelihood over all languages not yet excluded is an upper bound for any subset of them, so for
    most texts the best single language prunes the whole search.
    """
    n_languages = len(evidence.likelihoods)
    all_text_idx = np.arange(len(evidence.bounds) - 1)
    penalties = penalty + np.log1p(row_sums(evidence.weights, evidence.bounds)) / 2
    monolingual_loglik = row_sums(
        np.log(evidence.likelihoods) * evidence.weights, evidence.bounds
    )
    best_shares = np.eye(n_languages)[:, monolingual_loglik.argmax(axis=0)]
    best_score = monolingual_loglik.max(axis=0)
    full_shares, full_loglik = estimate_shares(
        evidence, np.exp(monolingual_loglik - best_score) + _FLOOR
    )
    order = np.argsort(-full_shares, axis=0, kind="stable")

    stack = [(0, 0, all_text_idx, np.ones(order.shape, bool), full_shares, full_loglik)]
    while stack:
        depth, n_included, text_idx, *state = stack.pop()
        upper_bounds = state[-1] - max(n_included - 1, 1) * penalties[text_idx]
        can_improve = upper_bounds > best_score[text_idx]
        text_idx, (allowed, shares, loglik) = text_idx[can_improve], (
            values[..., can_improve] for values in state
        )
        if depth == n_languages or not len(text_idx):
            best_shares[:, text_idx], best_score[text_idx] = (
                shares,
                upper_bounds[can_improve],
            )
            continue
        stack.append((depth + 1, n_included + 1, text_idx, allowed, shares, loglik))
        if n_included + n_languages - depth > 2:
            remaining = allowed & (
                np.arange(n_languages)[:, None] != order[depth, text_idx]
            )
            refitted = estimate_shares(
                evidence.of(text_idx), (shares + _FLOOR) * remaining
            )
            stack.append((depth + 1, n_included, text_idx, remaining, *refitted))
    return best_shares, full_shares
