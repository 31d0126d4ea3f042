"""Toxicity scoring with a sentence-level support vector machine (SVM) and a subsequence string kernel.

The kernel between two sentences is the :mod:`~porchlight.llm.string_kernel` summed over all pairs of their
:mod:`~porchlight.llm.windows`. It is approximated with a few hundred landmark windows (Nystroem method; Williams and
Seeger, 2001), so a sentence's margin decomposes into a sum of per-window scores. Each distinct window is therefore
scored once, and a document of any length is scored by its most toxic sentences. Because the kernel allows gaps,
``idxiot`` scores like the unobfuscated word, and cross-word windows do the same for ``id iot`` and ``i d i o t``.

Labels are per document, so sentence labels are inferred by multiple-instance learning (Andrews et al., 2002): every
sentence of a clean document is clean, and the top-scoring sentences of a toxic document are toxic. Training alternates
between selecting each document's top-scoring sentences on the executors and refitting on them. With single-sentence
documents, this reduces to ordinary supervised learning.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain, cycle, pairwise
from os.path import commonprefix
from random import Random
from string import ascii_lowercase
from sys import intern
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from porchlight.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
    row_sums,
)
from porchlight.llm.corpus import deduplicate_by_key, sample_labelled_rows, staged
from porchlight.llm.linear_models import fit_logistic, fit_svm, sigmoid
from porchlight.llm.string_kernel import LandmarkIndex
from porchlight.llm.texts import WordCache, as_list, map_texts, worker_singleton
from porchlight.llm.windows import WindowExtractor, tokenize_sentences
from porchlight.operators.frames import lookup_join, top_k_per_group
from porchlight.session import core_count
from porchlight.sources.scratch import scratch_scope

MAX_DOCUMENTS_PER_CLASS = 4000
NUM_LANDMARKS = 448
SENTENCES_PER_DOCUMENT = 4
SENTENCES_PER_INSULT = 30
# Fraction of the landmarks allocated to seed words. The rest go to their stems and to similar-looking benign words,
# which lets the SVM distinguish those from insults.
_CUE_SHARE = 1 / 2
# Prefix lengths used as stems, so that variants of the same insult pool their counts.
_STEM_LENGTHS = range(4, 8)
_PRIOR_DOCUMENTS = 5
_VOTES_PER_DOCUMENT = 5
_CLOSE_LIFT = 0.7
# Log-likelihood ratio threshold that about one word in a thousand reaches by chance.
_CONFIDENT_LOG_ODDS = 5
# A clean document contributes its top-scoring sentence, plus any others that score above this threshold.
_UNCERTAIN_TOTAL = 0.2
_NUM_REFITS = 3
_SVM_COST = 5.0
_ROWS_PER_BATCH = 32

WordScorer = Callable[[pa.Array], pa.Array]


class ToxicityModel(NamedTuple):
    """Fitted parameters of the sentence-level SVM and the document-level logistic regression.

    A sentence's margin is ``bias`` plus the sum over its windows of the kernel to the ``landmarks`` times ``weights``.
    Cross-word windows are built where they may match one of the ``cues``, the seed words the landmarks derive from.
    A document's log-odds are ``intercept`` plus ``slopes`` times its features from :func:`build_document_features`.
    """

    cues: list[str]
    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slopes: np.ndarray
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = MAX_DOCUMENTS_PER_CLASS,
    num_landmarks: int = NUM_LANDMARKS,
    sentences_per_document: int = SENTENCES_PER_DOCUMENT,
    sentences_per_insult: int = SENTENCES_PER_INSULT,
) -> ToxicityModel:
    """Fit a model from ``labels`` (``doc_id``, ``label``; 1 is toxic) on at most ``max_per_class`` documents per class.

    The SVM is trained on the top ``sentences_per_document`` sentences of each document, capped at
    ``sentences_per_insult`` for any one insult. These limits apply only to training; scoring uses the full text.

    Null labels and labels for unknown documents are ignored, and duplicate rows count once. If either class is missing,
    the model predicts the smoothed toxic rate for every text, which is below 0.5 when there are no toxic labels.
    """
    with scratch_scope():
        sample = sample_labelled_rows(
            deduplicate_by_key(docs.select("doc_id", "text")),
            labels,
            max_per_class,
            per_class=True,
        )
        sample = staged(sample.repartition(core_count(docs.sparkSession)))
        num_docs, num_toxic = sample.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        seeds = (
            _select_seed_words(
                sample, num_toxic / num_docs, round(num_landmarks * _CUE_SHARE)
            )
            if 0 < num_toxic < num_docs
            else []
        )
        if not seeds:
            log_odds = float(np.log((num_toxic + 0.5) / (num_docs - num_toxic + 1)))
            return ToxicityModel([], [], np.zeros(0), 0.0, np.zeros(3), log_odds)

        lifts = {seed.word: seed.lift for seed in seeds}
        landmarks = seed_landmarks = _select_landmark_terms(seeds)[:num_landmarks]
        examples = _TrainingExamples(
            {seed.word for seed in seeds if seed.odds >= _CONFIDENT_LOG_ODDS},
            sentences_per_insult,
        )
        top_sentences = _extract_most_toxic_sentences(
            sample,
            sentences_per_document,
            [],
            lambda: partial(_initial_word_scores, lifts),
        )
        for iteration in range(_NUM_REFITS):
            examples.add(top_sentences)
            if iteration:
                landmarks = seed_landmarks + [
                    f" {word} "
                    for word in examples.lookalikes(
                        lifts, num_landmarks - len(seed_landmarks)
                    )
                ]
            weights, bias = _fit_sentence_classifier(
                LandmarkIndex(landmarks), examples.toxic(), sorted(examples.clean)
            )
            top_sentences = _extract_most_toxic_sentences(
                sample,
                sentences_per_document,
                [*lifts],
                partial(_build_kernel_scorer, landmarks, weights),
            )
    sentence_scores = top_sentences["totals"].combine_chunks()
    features = build_document_features(
        sentence_scores.flatten().to_numpy(),
        lengths_to_bounds(sentence_scores.value_lengths().to_numpy()),
        bias,
    )
    slopes, intercept = fit_logistic(features, top_sentences["label"].to_numpy())
    return ToxicityModel([*lifts], landmarks, weights, bias, slopes, intercept)


def toxicity_score(
    spark: SparkSession, text: Column | str, model: ToxicityModel
) -> Column:
    """Return the probability that a text is toxic, based on all its sentences. Null is scored as an empty string."""
    get_scorer = worker_singleton(
        spark, partial(_build_kernel_scorer, model.landmarks, model.weights)
    )
    get_extractor = worker_singleton(spark, partial(WindowExtractor, model.cues))

    def score_texts(texts: pa.Array) -> pa.Array:
        windows, sentence_bounds = get_extractor().windows(texts)
        sentence_scores = row_sums(
            get_scorer()(windows.vocabulary).to_numpy()[windows.codes], sentence_bounds
        )
        features = build_document_features(
            sentence_scores,
            np.searchsorted(sentence_bounds, windows.bounds),
            model.bias,
        )
        return pa.array(sigmoid(features @ model.slopes + model.intercept))

    return map_texts(score_texts, "double", text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and :func:`toxicity_score` as ``score`` for every row, even those with null or duplicate ids."""
    return docs.select(
        "doc_id", toxicity_score(docs.sparkSession, "text", model).alias("score")
    )


def filter_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring below ``threshold``, with all columns. Rows are scored independently, without a shuffle."""
    return docs.filter(toxicity_score(docs.sparkSession, "text", model) < threshold)


def _top_sentences(
    scores: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each text's top ``k`` sentences by descending score, and the number selected per text."""
    counts = np.minimum(np.diff(bounds), k)
    return (
        np.lexsort((-scores, bounds_to_row_indices(bounds)))[
            concat_ranges(bounds[:-1], counts)
        ],
        counts,
    )


def build_document_features(
    sentence_scores: np.ndarray, bounds: np.ndarray, bias: float
) -> np.ndarray:
    """Return each text's top two sentence margins, and the top sentence's uncertainty times the text's log-length.

    Margins are clipped between that of an empty sentence and 1, where the SVM is confident, so a plain insult weighs
    no more than an obfuscated one. Uncertainty peaks between those limits. It is scaled by length because a long text
    may contain a borderline sentence by chance, whereas a confidently toxic sentence counts at any length.
    """
    top_indices, counts = _top_sentences(sentence_scores, bounds, 2)
    top_scores = np.zeros((len(counts), 2))
    top_scores[np.arange(2) < counts[:, None]] = np.maximum(
        sentence_scores[top_indices], 0
    )
    margins = np.minimum(top_scores + bias, 1)
    return np.column_stack(
        [margins, top_scores[:, 0] * (1 - margins[:, 0]) * np.log1p(np.diff(bounds))]
    )


def _select_landmark_terms(seeds: list[Row]) -> list[str]:
    """Return landmark terms: the seed words, their most predictive stems, and prefixes shared by two seed words."""
    common_prefixes = (
        commonprefix(pair) for pair in pairwise(sorted(seed.word for seed in seeds))
    )
    stem_counts = Counter(
        stem for stem in common_prefixes if len(stem) >= _STEM_LENGTHS[0]
    )
    forms = [
        *(f"{seed.word} " for seed in seeds),
        *(seed.form for seed in seeds),
        *dict(stem_counts.most_common()),
    ]
    return [f" {form}" for form in dict.fromkeys(forms)]


def _build_kernel_scorer(words: list[str], weights: np.ndarray) -> WordScorer:
    landmark_index = LandmarkIndex(words)

    def score_words(vocabulary: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        block @ weights
                        for block in landmark_index.kernel_blocks(vocabulary)
                    ),
                ]
            )
        )

    return WordCache(score_words)


def _initial_word_scores(lifts: dict[str, float], vocabulary: pa.Array) -> pa.Array:
    """Score words by lift before the first fit. The exponent lets one strong seed word outweigh several weak ones."""
    return pa.array(
        [lifts.get(word, 0.0) ** 4 for word in as_list(vocabulary)], pa.float64()
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    words, _ = tokenize_sentences(texts)
    doc_word_keys = np.unique(bounds_to_row_indices(words.bounds) << 32 | words.codes)
    bounds = np.searchsorted(doc_word_keys >> 32, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        bounds, words.vocabulary.take(doc_word_keys & 0xFFFFFFFF)
    )


def _select_seed_words(
    sample: DataFrame, toxic_rate: float, max_words: int
) -> list[Row]:
    """Return the words most predictive of toxicity, with their ``lift`` in toxic rate and log-likelihood ratio (``odds``).

    Both statistics come from the word's most predictive ``form``: the word with a trailing space, or one of its stems.

    Each toxic document votes for only its top few words, so that many duplicates of one document cannot dominate the
    list. Those words must also be close to the document's highest lift, which excludes words that are merely rare.
    """
    distinct_words = map_texts(_distinct_words, "array<string>", "text")
    doc_words = staged(
        sample.select("doc_id", "label", F.explode(distinct_words).alias("word"))
    )
    stems_sql = ", ".join(f"left(word, {length})" for length in _STEM_LENGTHS)
    forms = doc_words.withColumn(
        "form", F.expr(f"explode(array_distinct(array(word || ' ', {stems_sql})))")
    )
    form_counts = forms.select("doc_id", "label", "form").distinct().groupBy("form")
    form_counts = form_counts.agg(
        F.expr("sum(label) AS toxic"), F.expr("count(*) AS total")
    )
    predictive_forms = (
        form_counts.selectExpr("*", f"total * {toxic_rate}D AS expected")
        .filter("toxic > expected")
        .selectExpr(
            "form",
            f"(toxic - expected) / (total + {_PRIOR_DOCUMENTS}) AS lift",
            "toxic * ln(toxic / expected) + nvl((total - toxic) * ln((total - toxic) / (total - expected)), 0) AS odds",
        )
    )
    candidates = lookup_join(forms.filter("label = 1"), predictive_forms, ["form"])
    candidates = candidates.groupBy("doc_id", "word").agg(
        F.max(F.struct("lift", "odds", "form")).alias("best")
    )
    votes = candidates.select("doc_id", "word", "best.*")
    votes = top_k_per_group(
        votes, ["doc_id"], [F.desc("lift"), "word"], _VOTES_PER_DOCUMENT
    )
    votes = votes.selectExpr("*", "max(lift) OVER (PARTITION BY doc_id) AS top").filter(
        f"lift >= {_CLOSE_LIFT} * top"
    )
    vote_counts = votes.groupBy("word", "lift", "odds", "form").count()
    return (
        vote_counts.orderBy(F.desc(F.col("count") * F.col("lift")), "word")
        .limit(max_words)
        .collect()
    )


def _extract_most_toxic_sentences(
    sample: DataFrame,
    k: int,
    seed_words: list[str],
    scorer_factory: Callable[[], WordScorer],
) -> pa.Table:
    """Collect each document's ``label``, top ``k`` ``sentences`` and their scores (``totals``).

    Sentences, and the windows within each sentence, are sorted by descending score.
    """
    get_scorer, get_extractor = (
        worker_singleton(sample.sparkSession, factory)
        for factory in (scorer_factory, partial(WindowExtractor, seed_words))
    )

    def select_top_sentences(texts: pa.Array) -> pa.Array:
        windows, sentence_bounds = get_extractor().windows(texts)
        window_scores = get_scorer()(windows.vocabulary).to_numpy()[windows.codes]
        sentence_scores = row_sums(window_scores, sentence_bounds)
        top_indices, counts = _top_sentences(
            sentence_scores, np.searchsorted(sentence_bounds, windows.bounds), k
        )
        lengths = np.diff(sentence_bounds)[top_indices]
        window_indices = concat_ranges(sentence_bounds[top_indices], lengths)
        window_indices = window_indices[
            _top_sentences(
                window_scores[window_indices],
                lengths_to_bounds(lengths),
                len(window_indices),
            )[0]
        ]
        sentences = pa.ListArray.from_arrays(
            lengths_to_bounds(lengths),
            windows.vocabulary.take(windows.codes[window_indices]),
        )
        columns = [
            pa.ListArray.from_arrays(lengths_to_bounds(counts), values)
            for values in (sentence_scores[top_indices], sentences)
        ]
        return pa.StructArray.from_arrays(columns, ["totals", "sentences"])

    top_sentences_col = map_texts(
        select_top_sentences,
        "totals array<double>, sentences array<array<string>>",
        "text",
    )
    top_sentences_df = sample.select(
        "doc_id", "label", top_sentences_col.alias("worst")
    ).select("doc_id", "label", "worst.*")
    return top_sentences_df.toArrow().sort_by("doc_id")


class _TrainingExamples:
    """Accumulates labelled sentences across training iterations.

    A toxic document contributes its top-scoring sentence, plus any others whose top-scoring word is in
    ``confident_insults``. Sentences are grouped by that word and capped at ``max_per_insult`` per group, so that the
    most frequent insults do not dominate the training set.
    """

    def __init__(self, confident_insults: set[str], max_per_insult: int):
        self._sure = confident_insults
        self._per_insult = max_per_insult
        self.clean: set[tuple] = set()
        self._blame = Counter()
        self._by_insult: dict[str, set[tuple]] = defaultdict(set)

    def add(self, top_sentences: pa.Table) -> None:
        for row in chain.from_iterable(
            batch.to_pylist() for batch in top_sentences.to_batches(_ROWS_PER_BATCH)
        ):
            for rank, (score, sentence) in enumerate(
                zip(row["totals"], row["sentences"], strict=True)
            ):
                top_word, *context = map(intern, sentence)
                if not row["label"]:
                    if not rank or score > _UNCERTAIN_TOTAL:
                        self.clean.add((top_word, *context))
                        self._blame[top_word] += score**2
                elif top_word in self._sure or (not rank and score > 0):
                    if len(contexts := self._by_insult[top_word]) < self._per_insult:
                        contexts.add(tuple(sorted(context)))

    def lookalikes(self, lifts: dict[str, float], max_words: int) -> list[str]:
        """Return hard negatives: the non-seed words in clean documents most often mistaken for insults so far."""
        return [word for word, _ in self._blame.most_common() if word not in lifts][
            :max_words
        ]

    def toxic(self) -> Iterator[tuple]:
        """Yield each toxic sentence, plus augmented copies with a random letter inserted at each position of the insult."""
        rng = Random(0)
        for insult, contexts in self._by_insult.items():
            yield from ((insult, *context) for context in sorted(contexts))
            for position, context in zip(
                range(len(insult) + 1), cycle(sorted(contexts))
            ):
                yield insult[:position] + rng.choice(ascii_lowercase) + insult[
                    position:
                ], *context


def _fit_sentence_classifier(
    landmark_index: LandmarkIndex, toxic: Iterator[tuple], clean: list[tuple]
) -> tuple[np.ndarray, float]:
    """Fit the SVM and return its per-landmark weights and bias."""
    sentences = [*clean, *toxic]
    feature_map = landmark_index.nystroem_map()
    features = np.empty((len(sentences), feature_map.shape[1]), np.float32)
    for batch_indices in batched(range(len(sentences)), _ROWS_PER_BATCH):
        batch = [sentences[i] for i in batch_indices]
        kernel = landmark_index.kernel(list(chain.from_iterable(batch)))
        features[list(batch_indices)] = (
            row_sums(kernel.T, lengths_to_bounds([len(words) for words in batch])).T
            @ feature_map
        )
    weights, bias = fit_svm(
        features, np.arange(len(sentences)) >= len(clean), _SVM_COST
    )
    return feature_map @ weights, bias
