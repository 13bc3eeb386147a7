"""Tests that a benchmark continues after a model fails and resumes from its prediction store."""

from dataclasses import dataclass, field, replace

import pandas as pd
import pytest

from cellmill.models import NaiveBayes
from cellmill.plans.benchmark import Benchmark
from cellmill.plans.features import FeatureSet, Run
from cellmill.queries.inputs import REFERENCE_DATASET, Inputs
from cellmill.sources.ledger import PredictionStore


@dataclass(frozen=True)
class SpyClassifier:
    """Naive Bayes wrapper that records each `fit` call and raises `error` if it is set."""

    fits: list = field(default_factory=list, repr=False)
    error: BaseException | None = field(default=None, repr=False)

    def fit(self, training):
        self.fits.append(len(training.problems))
        if self.error:
            raise self.error
        return NaiveBayes().fit(training)


def test_resumed_benchmark_fits_only_unfinished_models(spark, odd_data, tmp_path):
    features = FeatureSet.union(
        Inputs(spark, odd_data).preprocessed(), REFERENCE_DATASET
    )
    runs = features.same_dataset_runs()
    models = {
        "done": SpyClassifier(),
        "stopped": SpyClassifier(error=KeyboardInterrupt()),
    }
    with pytest.raises(KeyboardInterrupt):
        Benchmark(features, str(tmp_path), classifiers=models).run(runs)

    models |= {
        "stopped": SpyClassifier(),
        "broken": SpyClassifier(error=ValueError("no luck")),
    }
    results = (
        Benchmark(features, str(tmp_path), classifiers=models)
        .run(runs)
        .toPandas()
        .set_index("model")
    )
    assert [len(model.fits) for model in models.values()] == [1, 1, 1] and sorted(
        results.index
    ) == ["done", "stopped"]
    pd.testing.assert_series_equal(
        results.loc["done"], results.loc["stopped"], check_names=False
    )
    skipped = pd.read_csv(tmp_path / "skipped.csv").to_numpy().tolist()
    assert skipped == [["same_dataset", "broken", "failed: ValueError: no luck"]]


def test_digest_changes_only_for_runs_with_changed_data(spark, odd_data):
    features = FeatureSet.union(
        Inputs(spark, odd_data).preprocessed(), REFERENCE_DATASET
    )
    runs = [*features.same_dataset_runs(), Run("other", "007", with_transfer=False)]
    benchmark = Benchmark(features, "")
    design = benchmark._design(runs)
    members = benchmark._members(design, len(runs))
    filtered_features = replace(
        features,
        normalized=features.normalized.where("dataset != '007' OR cell_id % 2 = 0"),
    )
    before, after = (
        replace(benchmark, features=feature_set)._digests(design, members)
        for feature_set in (features, filtered_features)
    )
    assert (
        before["same_dataset"] == after["same_dataset"]
        and before["other"] != after["other"]
    )


def test_store_computes_only_missing_or_partially_written_entries(spark, tmp_path):
    store = PredictionStore(spark, str(tmp_path))
    predict_calls = []

    def predict(runs):
        predict_calls.append(runs)
        return spark.createDataFrame(
            [(run, len(predict_calls)) for run in runs],
            "run_name string, cell_id bigint",
        )

    (tmp_path / "model=m/version=1/digest=3").mkdir(parents=True)
    store.predictions("m", {"a": "1", "b": "2"}, predict)
    rows = (
        store.predictions("m", {"a": "1", "b": "3"}, predict)
        .select("run_name", "cell_id")
        .collect()
    )
    assert predict_calls == [("a", "b"), ("b",)] and sorted(rows) == [
        ("a", 1),
        ("b", 2),
    ]
