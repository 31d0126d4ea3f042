"""Tests for the toxicity, quality and language classifiers: held-out accuracy, algorithm invariants and edge cases."""

import zlib
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from porchlight.llm import queries, string_kernel
from porchlight.llm.boosted_trees import fit_boosted_trees
from porchlight.llm.language_id import (
    Evidence,
    estimate_shares,
    fit_language_model,
    identify_languages,
    select_languages,
)
from porchlight.llm.quality import (
    STATISTICS,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from porchlight.llm.toxicity import (
    filter_toxic_documents,
    fit_toxicity_model,
    score_toxicity,
)
from porchlight.llm.windows import WindowExtractor
from tests.helpers import assert_rows_equal, make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    INSULTS,
    SYLLABLES,
    Corpus,
    documents,
    generate_words,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_ROWS = [(1, None), (1, None), (None, ""), (2, " \n"), (3, "?! 12")]


def collect_held_out_predictions(
    corpus, query, column: str, true_labels: dict
) -> list[tuple]:
    """Assert that every document has a valid row, then return (actual, predicted) pairs for the held-out set."""
    rows = corpus.run(query).to_pylist()
    assert sorted(row["doc_id"] for row in rows) == list(corpus.texts)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    return [
        (true_labels[row["doc_id"]], row[column])
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]


@pytest.mark.parametrize(
    ("query", "column", "table", "truth", "least_recall"),
    [
        (queries.toxicity_scores, "predicted", "labels", "toxic", 0.8),
        (queries.quality_scores, "predicted", "labels", "quality", 0.9),
        (queries.language_predictions, "lang_pred", "documents", "lang", 0.95),
    ],
)
def test_held_out_recall_per_class(
    corpus, odd_corpus, query, column, table, truth, least_recall
):
    pairs = collect_held_out_predictions(
        corpus, query, column, corpus.column(truth, table)
    )
    for label in {actual for actual, _ in pairs}:
        assert (
            np.mean(
                [predicted == label for actual, predicted in pairs if actual == label]
            )
            >= least_recall
        )
    assert collect_held_out_predictions(
        odd_corpus, query, column, odd_corpus.column(truth, table)
    )


@pytest.mark.parametrize(
    "query",
    [queries.toxicity_scores, queries.quality_scores, queries.language_predictions],
)
def test_held_out_labels_do_not_leak_into_training(spark, odd_corpus, tmp_path, query):
    def relabel_held_out(table: str, *values) -> list:
        rows = odd_corpus.database.sql(f"FROM {table}").fetchall()
        return [
            (
                row
                if zlib.crc32(str(row[0]).encode()) % 5
                else (*row[: -len(values)], *values)
            )
            for row in rows
        ]

    relabeled_dir = write_corpus(
        tmp_path,
        documents=relabel_held_out("documents", "west", "z", 1),
        labels=relabel_held_out("labels", 0, 1),
    )
    assert_rows_equal(
        Corpus(spark, relabeled_dir).run(query).to_pylist(),
        odd_corpus.run(query).to_pylist(),
    )


def reference_kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    parameters = string_kernel.ORDER, string_kernel.MAX_SKIPS, string_kernel.DECAY
    containment = [
        [
            brute_force.subsequence_containment(word, landmark, *parameters)
            for landmark in landmarks
        ]
        for word in words
    ]
    return np.array(containment) ** string_kernel.DEGREE


def test_subsequence_kernel_matches_reference():
    landmark_words = ["nitwit", "banana", "жалить"]
    words = ["nitxwit", "bananana", "a", "", "жаль", "nitwit"]
    landmarks = [" nitwit ", " banana ", " жали"]
    index = string_kernel.LandmarkIndex(landmarks)
    assert index.kernel(words) == pytest.approx(reference_kernel(words, landmarks))
    features = index.kernel(landmark_words) @ index.nystroem_map()
    assert features @ features.T == pytest.approx(
        index.kernel(landmark_words), abs=1e-9
    )


def test_windows_are_words_and_spans_that_may_match_known_words():
    rng = Random(2)
    known_words = ["abc", "cabba", "bб"]
    texts = [
        ["".join(rng.choices("abcб", k=rng.randint(1, 3))) for _ in range(size)]
        for size in range(50)
    ]
    windows, _ = WindowExtractor(known_words).windows(pa.array(map(" ".join, texts)))
    for words, codes in zip(
        texts, np.split(windows.codes, windows.bounds[1:-1]), strict=True
    ):
        spans = [
            "".join(words[start:stop])
            for stop in range(len(words) + 1)
            for start in range(stop - 1)
        ]
        candidates = [
            (span, word)
            for span in spans
            for word in known_words
            if (span[0], span[-1]) == (word[0], word[-1])
        ]
        matches = [
            span
            for span, word in candidates
            if len(span) - len(word) in (0, 1) and set(word) <= set(span)
        ]
        assert sorted(windows.vocabulary.take(codes).to_pylist()) == sorted(
            words + matches
        )


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = Random(3)
    texts = [generate_words(rng, 40) for _ in range(300)]
    for words in texts[:100]:
        words.insert(rng.randrange(40), rng.choice(INSULTS))
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, map(" ".join, texts)), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_detects_obfuscated_insults_in_long_text(spark, toxicity):
    # These misspellings are synthetic test data.
    obfuscated = [
        "Blockhead!",
        "blockxhead",
        "bloockhead",
        "n.i.t.w.i.t",
        "n i t w i t",
        "half-wit",
        "dunqderpate",
    ]
    filler = " ".join(generate_words(Random(4), 30_000))
    texts = [f"{filler} {word} kari." for word in obfuscated] + [
        filler,
        "k a r i stovel",
    ]
    scores = dict(score_toxicity(documents(spark, texts), toxicity).collect())
    assert [scores[doc_id] >= 0.5 for doc_id in range(len(texts))] == [True] * len(
        obfuscated
    ) + [False, False]


def test_detects_insults_with_letter_or_space_inserted_at_any_position(spark, toxicity):
    # These misspellings are synthetic test data.
    obfuscated = [
        word[:pos] + char + word[pos:]
        for word in INSULTS
        for pos in range(len(word))
        for char in "q "
    ]
    obfuscated += [
        " ".join("nitwit" * 40),
        "sto" * 20 + "nitwit" + "vel" * 30,
        "ka " * 30 + "nit wit",
    ]
    docs = documents(spark, [f"Kari {word} stovel." for word in obfuscated])
    assert_rows_equal(filter_toxic_documents(docs, toxicity).select("text"), [])


def test_toxicity_score_matches_reference_kernel(spark, toxicity):
    sentences = ["kari nitwi stovel", "halfit akmun blockhea", "sko"]
    kernels = (reference_kernel(text.split(), toxicity.landmarks) for text in sentences)
    sentence_scores = sorted((kernel @ toxicity.weights).sum() for kernel in kernels)
    margins = np.minimum(np.maximum(sentence_scores[:0:-1], 0) + toxicity.bias, 1)
    uncertainty = (
        max(sentence_scores[-1], 0) * (1 - margins[0]) * np.log(len(sentences) + 1)
    )
    expected = 1 / (
        1
        + np.exp(
            -np.append(margins, uncertainty) @ toxicity.slopes - toxicity.intercept
        )
    )
    assert score_toxicity(
        documents(spark, [". ".join(sentences)]), toxicity
    ).first().score == pytest.approx(expected)


def test_toxicity_score_is_independent_of_batch(spark, toxicity):
    texts = ["kari n i t", "w i t sto", "dunderpate" * 300_000, "nitwit", ""]
    individual_scores = [
        score_toxicity(documents(spark, [row]), toxicity).first()
        for row in enumerate(texts)
    ]
    assert_rows_equal(
        score_toxicity(documents(spark, texts).coalesce(1), toxicity), individual_scores
    )


def test_texts_without_words_are_not_toxic(spark, toxicity):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert_rows_equal(filter_toxic_documents(docs, toxicity), docs)


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 0), (1, 1)]])
def test_keeps_all_documents_when_trained_without_toxic_words(spark, labels):
    docs = documents(spark, ["kari sto", None])
    assert (
        filter_toxic_documents(
            docs, fit_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))
        ).count()
        == 2
    )


def test_boosted_trees_learn_xor_and_match_manual_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4)).astype(np.float32)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.2)).astype(int)
    model = fit_boosted_trees(rows[:2000], labels[:2000])
    assert np.mean((model.predict(rows[2000:]) > 0.5) == labels[2000:]) > 0.97
    for row, predicted in zip(rows[:20], model.predict(rows[:20])):
        margin = model.bias
        for features, thresholds, leaves in zip(*model[1:]):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert predicted == pytest.approx(1 / (1 + np.exp(-margin)))


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(1)
    rows = rng.integers(10, size=(600, 3)).astype(np.float32)
    labels = (rows @ [1, -2, 1.5] + rng.normal(0, 4, 600) > 2).astype(int)
    model = fit_boosted_trees(rows, labels, trees=1, depth=2)
    base_prob = 1 / (1 + np.exp(-model.bias))

    def split_score(node_mask: np.ndarray, feature: int, threshold: float) -> float:
        child_masks = (
            node_mask & (rows[:, feature] > threshold),
            node_mask & (rows[:, feature] <= threshold),
        )
        return sum(
            (base_prob - labels[mask]).sum() ** 2
            / (mask.sum() * base_prob * (1 - base_prob) + 1)
            for mask in child_masks
        )

    right = rows[:, model.features[0, 0]] > model.thresholds[0, 0]
    for node_mask, *split in zip(
        [right | ~right, ~right, right],
        model.features[0],
        model.thresholds[0],
        strict=True,
    ):
        best_score = max(
            split_score(node_mask, *candidate)
            for candidate in product(range(3), range(9))
        )
        assert split_score(node_mask, *split) == pytest.approx(best_score)


def test_text_statistics_do_not_leak_across_adjacent_rows(spark):
    docs = documents(spark, ["Go on 12.\n\nGo on 12.\n$", None, "12. $ go"]).coalesce(1)
    first, null, last = (
        dict(zip(STATISTICS, row[0]))
        for row in docs.select(text_statistics("text")).collect()
    )
    expected = {
        "words": 7,
        "capital_share": 2 / 15,
        "digit_share": 4 / 15,
        "symbol_share": 1 / 15,
        "letterless_word_share": 3 / 7,
        "repeated_word_share": 3 / 7,
        "top_word_share": 2 / 7,
        "repeated_2_gram_share": 2 / 6,
        "lines": 3,
        "finished_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: first[name] for name in expected} == pytest.approx(expected)
    assert set(null.values()) == {0}
    assert last["repeated_word_share"] == last["repeated_2_gram_share"] == 0


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(1, 1), (1, 1), (2, 1), (3, None)], 0.75, 1)],
)
def test_quality_model_with_fewer_than_two_classes(spark, labels, low, high):
    docs = documents(spark, EDGE_CASE_ROWS)
    scores = score_quality(
        docs, fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(low <= row.score <= high for row in scores)


@pytest.fixture(scope="module")
def spoken(spark):
    rows = [
        (language, " ".join(generate_words(Random(5), 2000, language)))
        for language in SYLLABLES
    ]
    return make_df(
        spark,
        "lang string, text string",
        [*rows, (None, "kari"), ("mute", None), ("mute", "12")],
    )


def test_recovers_language_mixtures_and_ignores_single_foreign_word(spark, spoken):
    rng = Random(6)
    mixtures = [
        {"north": 300, "east": 1},
        {"south": 210, "north": 90},
        {"east": 15_000, "south": 9000, "north": 6000},
    ]
    samples = [
        {lang: generate_words(rng, count, lang) for lang, count in mixture.items()}
        for mixture in mixtures
    ]
    texts = [
        " ".join(word for words in sample.values() for word in words)
        for sample in samples
    ]
    rows = sorted(
        identify_languages(
            documents(spark, texts), fit_language_model(spoken)
        ).collect()
    )
    assert [row.lang for row in rows] == ["north", "south", "east"]
    ngram_counts = [
        {
            lang: sum(len(word.strip(".")) + 2 for word in words)
            for lang, words in sample.items()
        }
        for sample in samples
    ]
    expected = [
        {"north": 1},
        *(
            {lang: n / sum(counts.values()) for lang, n in counts.items()}
            for counts in ngram_counts[1:]
        ),
    ]
    assert [dict(row.languages) for row in rows] == [
        pytest.approx(weights, abs=0.02) for weights in expected
    ]


def test_em_increases_likelihood_until_convergence():
    evidence = Evidence(
        np.random.default_rng(0).random((3, 50)), np.ones(50), np.array([0, 20, 50])
    )
    log_likelihoods = [
        estimate_shares(evidence, np.ones((3, 2)), steps)[1]
        for steps in (*range(6), None)
    ]
    assert (np.diff(log_likelihoods, axis=0) > 0).all()
    grid = (
        np.array([(a, b, 100 - a - b) for a in range(101) for b in range(101 - a)])
        / 100
    )
    assert log_likelihoods[-1][0] == pytest.approx(
        np.log(grid @ evidence.likelihoods[:, :20]).sum(axis=1).max(), abs=0.06
    )


def test_language_selection_matches_exhaustive_search():
    rng, penalty = np.random.default_rng(1), 0.5
    likelihoods = np.maximum(
        rng.random((5, 60 * 40)) ** np.repeat(rng.integers(2, 30, (5, 60)), 40, axis=1),
        1e-3,
    )
    selected, _ = select_languages(
        Evidence(likelihoods, np.ones(2400), np.arange(61) * 40), penalty
    )
    assert len(set((selected > 0).sum(axis=0))) >= 3
    for weights, doc_likelihoods in zip(
        selected.T, np.split(likelihoods, 60, axis=1), strict=True
    ):
        candidates = np.array(list(product([0.0, 1.0], repeat=5))[1:])
        for _ in range(300):
            candidates *= 1 / (candidates @ doc_likelihoods) @ doc_likelihoods.T / 40
        candidates = np.vstack([candidates, weights])
        scores = np.log(candidates @ doc_likelihoods).sum(axis=1) - (
            penalty + np.log(41) / 2
        ) * (candidates > 0).sum(axis=1)
        assert scores[-1] >= scores.max() - 0.06


def test_text_without_spaces_is_weighted_by_length(spark):
    rng = Random(7)
    han_chars = [chr(0x4E00 + offset) for offset in range(300)]
    han = "".join(rng.choices(han_chars, k=9000))
    north = generate_words(rng, 2000)
    model = fit_language_model(
        make_df(
            spark,
            "lang string, text string",
            [("zh", han[3000:]), ("north", " ".join(north))],
        )
    )
    unsegmented = "".join(north).replace(".", "")[:1000]
    docs = documents(spark, [f"{han[:3000]} kari sto", han[:3000] + unsegmented])
    with_footer, mixed = sorted(identify_languages(docs, model).collect())
    assert (with_footer.lang, with_footer.score) == ("zh", pytest.approx(1, abs=0.01))
    assert dict(mixed.languages) == pytest.approx({"zh": 0.75, "north": 0.25}, abs=0.02)


def test_language_ties_are_broken_by_name(spark):
    model = fit_language_model(
        make_df(
            spark, "lang string, text string", [("b", "kari sto"), ("a", "kari sto")]
        )
    )
    assert_rows_equal(
        identify_languages(documents(spark, ["kari"]), model),
        [(0, "a", 0.5, [("a", 1)])],
    )


def test_undetermined_languages(spark, spoken):
    actual = identify_languages(
        documents(spark, EDGE_CASE_ROWS), fit_language_model(spoken)
    )
    assert_rows_equal(actual, [(doc_id, "und", 0, []) for doc_id, _ in EDGE_CASE_ROWS])
    assert_rows_equal(
        identify_languages(
            documents(spark, ["kari"]), fit_language_model(spoken.limit(0))
        ),
        [(0, "und", 0, [])],
    )
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(spoken, max_languages=2)
