"""Boosted trees on small made-up rows: trees, leaf values, continued training and explanations."""

from __future__ import annotations

import numpy as np
import pytest

from matchlens.jobs import model_jobs


def made_up_rows(spark, n=1500, skewed=False):
    """Labels follow a step in the first feature, which is missing at times, and a slope in the second."""
    rng = np.random.default_rng(7)
    x = rng.integers(0, 40, (n, 3)).astype(float)
    y = (x[:, 0] > 20) * 2.0 + x[:, 1] / 40 + (rng.exponential(3, n) if skewed else rng.normal(0, 0.1, n))
    rows = [(list(map(float, a)), float(b), i % 5 > 0) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "features array<double>, label double, train boolean").repartition(3)


def test_early_stopping_gains_over_many_rounds(spark, small_dir):
    curve = model_jobs.boosted_early_stopping(spark, small_dir).toPandas()
    best = curve["valid_mae"].idxmin() + 1
    assert best > 5 and len(curve) == min(best + 10, 250) and curve["valid_mae"].min() < 0.7 * curve["valid_mae"][0]
    gains = model_jobs.feature_importance(spark, small_dir).toPandas()
    assert len(gains) == len(model_jobs.FEATURES) and gains["gain"].sum() == pytest.approx(1) and ((gains["splits"] > 0) == (gains["gain"] > 0)).all()
