"""Tests for the numerical behavior of neural network training."""

import numpy as np

from cellmill.models import networks
from cellmill.models.training import Problem


def test_optimizer_moments_of_inactive_weights_never_become_subnormal(monkeypatch):
    states, original_epoch = [], networks._epoch

    def spy_epoch(config, state, *args):
        states.append(state)
        return original_epoch(config, state, *args)

    monkeypatch.setattr(networks, "_epoch", spy_epoch)
    # Each feature is nonzero in only one row, so its weights get zero gradients for the rest of the epoch.
    features = np.eye(1500, 60)
    labels = np.arange(1500) % 2
    networks._train(
        networks.NetworkConfig(hidden=(8,), epochs=1, batch_size=1),
        Problem(60, (750, 750)),
        features,
        labels,
    )
    magnitudes = np.abs(np.concatenate([array.ravel() for array in states[0]]))
    assert magnitudes[magnitudes > 0].min() >= np.finfo(np.float32).tiny
