"""Tests for support vector machine training passes over a single block."""

import numpy as np

from cellmill.models import svm
from cellmill.models.training import Problem
from cellmill.operators.blocks import BlockTransform


def test_kernel_cache_avoids_recomputation_and_gives_same_model(monkeypatch):
    labels = np.arange(300) % 3
    original_kernel = svm._kernel
    row_counts = []
    features = np.random.default_rng(0).normal(size=(300, 5)) + labels[:, None]

    def kernel_spy(gamma, landmarks, rows):
        row_counts.append(len(rows))
        return original_kernel(gamma, landmarks, rows)

    def train_model() -> svm.SvmModel:
        trainer = svm._train(1.0, 1e-3, 200, Problem(5, (100,) * 3), 0.1, features[:30])
        block = (features, labels)
        result = None
        try:
            while True:
                step = trainer.send(result)
                block, result = (
                    (step.of_block(*block), None)
                    if isinstance(step, BlockTransform)
                    else (block, step(*block))
                )
        except StopIteration as stop:
            return stop.value

    monkeypatch.setattr(svm, "_kernel", kernel_spy)
    model_with_cache = train_model()
    assert row_counts.count(300) == 2
    monkeypatch.setattr(svm, "KEPT_KERNEL_VALUES", 0)
    np.testing.assert_array_equal(train_model().weights, model_with_cache.weights)
    assert row_counts.count(300) > 6
    squared_distances = ((features[:, None] - features[:30]) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        original_kernel(0.1, features[:30], features),
        1 + np.exp(-0.1 * squared_distances),
    )
