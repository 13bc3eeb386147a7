"""Check the toxicity model against a reference FTRL-Proximal and held-out labels. The insults are invented words."""

import math
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from cellmill.llm import queries
from cellmill.llm.toxicity import FeatureConfig, TrainingConfig, fit_toxicity_model
from cellmill.operators.joins import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents, generate_text, values


def create_labels_df(spark, rows):
    return create_small_table(spark, rows, "doc_id long, toxic int")


def test_extracts_stems_ngrams_and_skipgrams_per_document():
    doc_indices, _ = FeatureConfig().of(
        pa.array(["one two three four", None, "one", "One, one!"])
    )
    n_stems = len(["one", "two", "thr", "thre", "three", "fou", "four"])
    assert np.bincount(doc_indices).tolist() == [n_stems + 4 + 3 + 2 + 1, 0, 2, 4]


def test_inflections_share_a_stem_and_repeated_stem_adds_a_feature():
    stem_config = FeatureConfig(patterns=(), stem_lengths=(3,))
    texts = ["grümph", "grüne", "grümph grüne", "grüß grüß grüne", "grämen"]
    once, inflected, twice, three_times, other_stem = (
        set(stem_config.of(pa.array([text]))[1]) for text in texts
    )
    assert once == inflected < twice == three_times and not once & other_stem


@pytest.mark.parametrize(("noise_l1", "monotone"), [(0.0, False), (0.5, True)])
def test_weights_match_ftrl_proximal_update_rule(spark, noise_l1, monotone):
    rows = [(n, generate_text(n, 6) + " grumph" * (n % 3 == 0)) for n in range(30)]
    training = TrainingConfig(
        alpha=0.3, l1=0.6, noise_l1=noise_l1, l2=0.1, monotone=monotone, epochs=1
    )
    docs = create_documents(spark, rows)
    features = FeatureConfig(bits=12)
    model = fit_toxicity_model(
        docs,
        create_labels_df(spark, [(n, int(n % 3 == 0)) for n in range(30)]),
        features,
        training,
    )

    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(slot):
        if monotone and slot != "bias" and z[slot] > 0:
            return 0
        excess = max(
            abs(z[slot])
            - (0 if slot == "bias" else training.l1 + noise_l1 * math.sqrt(n[slot])),
            0,
        )
        return -math.copysign(excess, z[slot]) / (
            (training.beta + math.sqrt(n[slot])) / training.alpha + training.l2
        )

    for doc_id, text in docs.orderBy(xxhash64("doc_id", lit(1), "text")).collect():
        weights = {
            slot: compute_weight(slot)
            for slot in ["bias", *features.of(pa.array([text]))[1]]
        }
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - (doc_id % 3 == 0)
        for slot, weight in weights.items():
            z[slot] += (
                gradient
                - (math.sqrt(n[slot] + gradient**2) - math.sqrt(n[slot]))
                / training.alpha
                * weight
            )
            n[slot] += gradient**2
    expected = {slot: compute_weight(slot) for slot in z if compute_weight(slot)}
    assert {
        "bias": model.bias,
        **dict(zip(model.slots, model.weights)),
    } == pytest.approx(expected, abs=1e-4)


def test_learns_skipgram_word_order_with_sparse_weights(spark):
    templates = ["snarg {} you {}", "you {} snarg {}"]
    docs = create_documents(
        spark,
        [
            (n, templates[n % 2].format(f"w{n}", generate_text(n, 12)))
            for n in range(400)
        ],
    )
    model = fit_toxicity_model(
        docs, create_labels_df(spark, [(n, n % 2) for n in range(300)])
    )
    assert all(
        (score >= 0.5) == n % 2
        for n, score in values(model.score(docs), "doc_id", "score")
        if n >= 300
    )
    assert len(model.slots) < 100


def test_bounded_sample_keeps_minority_class_and_is_independent_of_partitioning(spark):
    rows = [(n, generate_text(n, 10) + " GRÜMPH" * (n < 30)) for n in range(3000)]
    labels = create_labels_df(spark, [(n, int(n < 30)) for n in range(3000)])
    training = TrainingConfig(max_training_bytes=40_000)
    model_a, model_b = (
        fit_toxicity_model(create_documents(spark, rows, n), labels, training=training)
        for n in (2, 5)
    )
    np.testing.assert_array_equal(model_a.weights, model_b.weights)
    (_, toxic_score), (_, benign_score) = values(
        model_a.score(create_documents(spark, [(0, "ta grümph"), (1, "ta ri")])),
        "doc_id",
        "score",
    )
    assert benign_score < 0.5 < toxic_score


def test_benign_padding_does_not_lower_toxicity_score(spark):
    rows = [
        (n, f"{generate_text(n, 8)} {'grumph' if n % 2 else 'kindly thanks'}")
        for n in range(200)
    ]
    model = fit_toxicity_model(
        create_documents(spark, rows),
        create_labels_df(spark, [(n, n % 2) for n in range(200)]),
    )
    texts = ["ta grumph", "ta grumph kindly thanks " + generate_text(1, 5000)]
    (_, unpadded_score), (_, padded_score) = values(
        model.score(create_documents(spark, list(enumerate(texts)))), "doc_id", "score"
    )
    assert 0.5 < unpadded_score <= padded_score and (model.weights > 0).all()


def test_scores_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "a"),
        (99, generate_text(0, 50_000)),
    ]
    docs = create_documents(spark, rows).withColumns(
        {"score": lit("old"), "toxic": lit("own")}
    )
    labels = create_labels_df(
        spark, [(0, 0), (1, None), (4, 1), (4, 0), (7, 1), (None, 1), (500, 0)]
    )
    scored_rows = values(fit_toxicity_model(docs, labels).score(docs), "score", "toxic")
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 and passthrough == "own" for score, passthrough in scored_rows
    )


def test_without_labels_all_scores_are_one_half(spark):
    model = fit_toxicity_model(create_documents(spark, []), create_labels_df(spark, []))
    assert values(
        model.score(create_documents(spark, [(1, "text"), (2, None)])), "score"
    ) == [(0.5,), (0.5,)]
    assert model.score(create_documents(spark, [])).count() == 0


def test_query_is_accurate_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    pairs = values(
        held_out_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert np.mean([predicted for toxic, predicted in pairs if toxic]) >= 0.9
    assert np.mean([predicted for toxic, predicted in pairs if not toxic]) <= 0.02
