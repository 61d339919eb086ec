"""Tests for the quality classifier, evaluated on held-out labels."""

import zlib

import numpy as np
from tests.support import rows
from tillsight.llm import queries, tables
from tillsight.llm.additive_model import BoostingSettings, fit_additive_model


def test_learning_xor_requires_a_pairwise_interaction():
    features = np.random.default_rng(0).random((3000, 5))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(float)

    def holdout_accuracy(settings: BoostingSettings) -> float:
        model = fit_additive_model(features[:2000], labels[:2000], settings)
        return np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:])

    assert holdout_accuracy(BoostingSettings(pairs=0)) < 0.6
    assert holdout_accuracy(BoostingSettings(pairs=1)) > 0.95


def test_does_not_overfit_label_noise():
    rng = np.random.default_rng(1)
    features = rng.random((4000, 6))
    labels = ((features[:, 0] > 0.2) != (rng.random(4000) < 0.05)).astype(float)
    probabilities = fit_additive_model(features[:2000], labels[:2000]).probabilities(
        features[2000:]
    )
    assert np.mean((probabilities >= 0.7) == (features[2000:, 0] > 0.2)) > 0.98
