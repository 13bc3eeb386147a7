"""Test the lattice against brute-force segmentation, and evaluate the language model on held-out texts."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cellmill.llm import queries
from cellmill.llm.language import Lattice, Vocabulary, fit_language_model
from cellmill.operators.joins import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents, generate_text, values

PIECES = ["▁", "a", "b", "ab", "ba", "▁a", "abab", "▁bb"]
SYLLABLES = {"abish": "ab abab a", "bbish": "bb ba b", "greek": "λο γος α"}


def enumerate_segmentations(text):
    if not text:
        return [[]]
    prefix_matches = [
        (piece_id, text.removeprefix(piece))
        for piece_id, piece in enumerate(PIECES)
        if text.startswith(piece)
    ]
    return [
        [piece_id, *suffix_ids]
        for piece_id, suffix in prefix_matches
        for suffix_ids in enumerate_segmentations(suffix)
    ]


def create_labeled_df(spark, rows):
    return create_small_table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    edge_case_rows = [(None, "abish"), ("bb bb", None), ("123", "digits only")]
    return fit_language_model(
        create_labeled_df(spark, rows + edge_case_rows), Vocabulary.of(PIECES)
    )


def test_forward_backward_sums_over_all_segmentations():
    vocabulary = Vocabulary.of(PIECES)
    words = ["ababab", "b", "bbaab"]
    frequencies = np.array([2, 5, 1])
    probs = np.random.default_rng(0).random((vocabulary.size, 2))
    lattice = Lattice(pa.array(words), vocabulary)
    counts = np.zeros(vocabulary.size)
    likelihoods = []
    for word, frequency in zip(words, frequencies):
        paths = enumerate_segmentations("▁" + word)
        likelihoods.append(sum(probs[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(
                counts, path, frequency * math.prod(probs[path, 0]) / likelihoods[-1][0]
            )
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(probs)), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(probs[:, 0]), frequencies), counts
    )


def test_model_has_normalized_distribution_for_each_language_with_words(model):
    assert model.languages == sorted(SYLLABLES)
    np.testing.assert_allclose(np.exp(model.log_p).sum(axis=0), 1)


def test_identifies_unseen_texts_and_out_of_vocabulary_scripts(spark, model):
    docs_df = create_documents(
        spark,
        [
            (doc_id, generate_text(99, 30, syllables).upper())
            for doc_id, syllables in enumerate(SYLLABLES.values())
        ],
    )
    assert values(model.identify(docs_df), "doc_id", "lang_pred") == list(
        enumerate(SYLLABLES)
    )


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(1, 20_000, SYLLABLES["abish"])
        + " "
        + generate_text(2, 60_000, SYLLABLES["greek"])
    )
    assert (
        model.identify(create_documents(spark, [(1, text)])).first().lang_pred
        == "greek"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = create_documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "🙂 — ٣"] * 2]
    ).withColumn("score", lit("old"))
    predictions = values(model.identify(docs_df), "text", "lang_pred", "score")
    assert len(predictions) == docs_df.count()
    for text, language, score in predictions:
        assert (
            (language == "und")
            == (not any(map(str.isalpha, text or "")))
            == (score == 0)
        )
        assert 0 <= score <= 1


def test_filter_keeps_rows_unchanged(spark, model):
    docs_df = create_documents(
        spark, [(1, "abab ab abab"), (2, "λογος"), (3, None), (4, "42")]
    ).withColumn("score", lit("own"))
    assert values(model.keep_identified(docs_df)) == [
        (1, "abab ab abab", "own"),
        (2, "λογος", "own"),
    ]
    assert values(model.keep_identified(docs_df, wanted=["greek"]), "doc_id") == [(2,)]


def test_filter_rejects_unknown_script(spark, model):
    docs_df = create_documents(spark, [(1, "abab ab"), (2, "совсем другой алфавит")])
    assert values(model.keep_identified(docs_df), "doc_id") == [(1,)]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_labeled_df(spark, [("ab", "y"), ("ab", "x")]),
        Vocabulary.of(PIECES),
        n_rounds=1,
    )
    assert values(
        tied_model.identify(create_documents(spark, [(1, "ba")])), "lang_pred", "score"
    ) == [("x", 0.5)]


def test_empty_tables(spark, model):
    untrained_model = fit_language_model(
        create_labeled_df(spark, []), Vocabulary.of(PIECES)
    )
    assert values(
        untrained_model.identify(create_documents(spark, [(1, "ab")])),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert model.identify(create_documents(spark, [])).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    predictions_df = queries.document_languages(spark, medium_data).where("held_out")
    label_pairs = values(
        predictions_df.join(
            queries.read_table(spark, medium_data, "documents"), "doc_id"
        ),
        "lang",
        "lang_pred",
    )
    assert np.mean([label == predicted for label, predicted in label_pairs]) >= 0.98
