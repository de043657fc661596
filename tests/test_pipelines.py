"""Feature tables: shapes, finiteness and the scoring table keeping every row."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.regression import LinearRegression

from matchlens.jobs import model_jobs as mj
from matchlens.plans import pipelines
from matchlens.plans.features import BEGINNER_CUT, SUPERIOR_CUT
from matchlens.sources.tables import read_table
from tests.conftest import data_dir


def _all_finite(rows, names):
    return all(r[c] is not None and math.isfinite(r[c]) for r in rows for c in names)


def test_training_and_scoring_share_156_features(spark):
    path = data_dir("odd")
    train = mj.training_features(spark, path)
    score = mj.scoring_features(spark, path)
    feats = pipelines.full_feature_names(False)
    assert len(feats) == 156
    assert train.columns == ["Id", "matchId", "groupId", *feats, "winPlacePerc"]
    assert score.columns == ["Id", "matchId", "groupId", *feats]
    rows = score.collect()
    assert len(rows) == read_table(spark, path, "scoring_players").count()
    assert _all_finite(rows, feats)
    assert _all_finite(train.collect(), feats)


def test_compact_and_exploration_shapes(spark):
    path = data_dir("odd")
    compact = mj.compact_features(spark, path)
    assert len(compact.columns) == 3 + 43 + 1
    exploration = mj.exploration_features(spark, path)
    assert len(exploration.columns) == 46
    assert "headshotRate" in exploration.columns and "headshotrate" not in exploration.columns


def test_exploration_rows_by_hand(spark):
    rows = mj.exploration_features(spark, data_dir("sf0.001")).collect()
    assert rows
    for r in rows:
        assert r["totalDistance"] == r["rideDistance"] + r["walkDistance"] + r["swimDistance"]
        assert r["headshotRate"] == (r["headshotKills"] / r["kills"] if r["kills"] else 0)
        assert r["killStreakRate"] == (r["killStreaks"] / r["kills"] if r["kills"] else None)
        assert (r["superior"], r["beginner"]) == (r["winPlacePerc"] > SUPERIOR_CUT, r["winPlacePerc"] < BEGINNER_CUT)
        assert r["maxGrp_kills"] >= r["kills"]


def test_configured_run_predicts_every_template_row(spark):
    path = data_dir("sf0.001")
    got = mj.train_and_submit(spark, path)
    template = read_table(spark, path, "submission_template")
    assert got.count() == template.count() == got.join(template, "Id", "left_semi").where("winPlacePerc IS NOT NULL").count()


def test_coefficients_match_least_squares(spark):
    import numpy as np

    from matchlens.schemas import NUMERIC_COLUMNS

    path = data_dir("sf0.001")
    got = {(r["end"], r["position"]): (r["feature"], r["coefficient"]) for r in mj.top_bottom_coefficients(spark, path).collect()}
    rows = mj.assembled(spark, path).collect()
    x = np.array([r["features"] for r in rows], dtype=float)
    y = np.array([r["label"] for r in rows], dtype=float)
    lo, hi = x.min(axis=0), x.max(axis=0)
    active = hi > lo
    xs = (x[:, active] - lo[active]) / (hi[active] - lo[active])
    beta = np.linalg.lstsq(np.column_stack([xs, np.ones(len(y))]), y, rcond=None)[0][:-1]
    coef = dict.fromkeys(NUMERIC_COLUMNS, 0.0)
    coef.update(dict(zip([c for c, a in zip(NUMERIC_COLUMNS, active) if a], beta)))
    top = sorted(coef.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    for i, (name, value) in enumerate(top, start=1):
        assert got[("top", i)][0] == name and abs(got[("top", i)][1] - value) < 1e-6 * max(1.0, abs(value))


def test_tier_classifier_beats_majority_class(spark):
    path = data_dir("sf0.001")
    rows = mj._split_assembled(spark, path).where("split = 'valid'")
    preds = mj.tier_classifier(spark, path)
    joined = rows.join(preds, "Id").selectExpr("CAST(label > 0.9143 AS INT) AS y", "predicted").collect()
    accuracy = sum(r["y"] == r["predicted"] for r in joined) / len(joined)
    share = sum(r["y"] for r in joined) / len(joined)
    assert accuracy >= max(share, 1 - share)


@pytest.mark.parametrize("is_expm1", [False, True])
def test_any_regressor_can_be_evaluated(spark, is_expm1):
    got = mj.fit_and_evaluate(spark, data_dir("sf0.001"), is_expm1=is_expm1, regressor=LinearRegression(predictionCol="p"))
    assert {r["split"]: 0 < r["mae"] < 0.2 for r in got.collect()} == {"train": True, "valid": True}
