"""Training statistics, folds, metrics and the fitted model against exact answers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform.operators import model, training as tr

LABELS = "H H H A H D A A H D A D".split()
CODE = {"H": 0.0, "D": 1.0, "A": 2.0}


def _labelled(spark, labels, split="train"):
    day = dt.date(2021, 8, 1)
    rows = [(i + 1, "2021-2022", day + dt.timedelta(days=i), split, CODE[x], float(i)) for i, x in enumerate(labels)]
    return spark.createDataFrame(rows, "match_id bigint, Season string, match_date date, split string, label double, x double")


def test_class_shares_and_balanced_weights(spark):
    rows = _labelled(spark, LABELS)
    shares = {r["label"]: r["share"] for r in tr.class_distribution(rows).collect()}
    assert shares == pytest.approx({0.0: 5 / 12, 2.0: 4 / 12, 1.0: 3 / 12})
    weights = {r["label"]: r["weight"] for r in tr.balanced_class_weights(rows).collect()}
    assert weights == pytest.approx({0.0: 0.8, 2.0: 1.0, 1.0: 4 / 3})


def test_stratified_folds_follow_the_quota_rule(spark):
    rows = _labelled(spark, LABELS)
    folds = {r["match_id"]: r["fold"] for r in tr.stratified_folds(rows, k=3).collect()}
    assert [folds[i + 1] for i in range(12)] == [0, 0, 1, 0, 1, 0, 1, 2, 2, 1, 2, 2]


def test_stratified_folds_split_days_correctly(spark):
    # Several matches on one day: order within the day is by match_id.
    day = dt.date(2021, 8, 1)
    rows = [(10 - i, "2021-2022", day, "train", CODE[x], 0.0) for i, x in enumerate(LABELS[:6])]
    df = spark.createDataFrame(rows, "match_id bigint, Season string, match_date date, split string, label double, x double")
    folds = tr.stratified_folds(df, k=2).collect()
    sizes = {}
    for r in folds:
        sizes[r["fold"]] = sizes.get(r["fold"], 0) + 1
    assert sizes == {0: 3, 1: 3}


def test_scaler_uses_population_moments_and_unit_std_for_constants(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double").withColumn(
        "split", F.lit("train")
    )
    moments = tr.collect_moments(tr.feature_moments(train, ["x", "c"]))
    probe = spark.createDataFrame([(3.0, 7.0)], "x double, c double")
    got = tr.standardize(probe, moments).first()
    assert got["x"] == pytest.approx(1.224745, abs=1e-6)
    assert got["c"] == pytest.approx(2.0)


def _numpy_fit(x, y, w, steps=60):
    """Newton's method on sum_i w_i * -log p_{y_i} + 1/2 ||B||^2 with free intercepts."""
    n, d = x.shape
    k = 3
    xa = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros((k, d + 1))
    onehot = np.eye(k)[y]
    penal = np.ones(d + 1)
    penal[-1] = 0.0
    for _ in range(steps):
        s = xa @ theta.T
        s -= s.max(axis=1, keepdims=True)
        p = np.exp(s)
        p /= p.sum(axis=1, keepdims=True)
        grad = ((p - onehot) * w[:, None]).T @ xa + theta * penal
        hess = np.zeros((k * (d + 1), k * (d + 1)))
        for a in range(k):
            for b in range(k):
                coef = w * p[:, a] * ((a == b) - p[:, b])
                block = (xa * coef[:, None]).T @ xa
                if a == b:
                    block += np.diag(penal)
                hess[a * (d + 1):(a + 1) * (d + 1), b * (d + 1):(b + 1) * (d + 1)] = block
        step = np.linalg.lstsq(hess, grad.reshape(-1), rcond=None)[0]
        theta -= step.reshape(k, d + 1)
    theta[:, -1] -= theta[:, -1].mean()
    return theta


@pytest.mark.parametrize("balanced", [True, False])
def test_fit_matches_the_exact_optimum(spark, balanced):
    rng = np.random.default_rng(42)
    n = 300
    x = rng.normal(size=(n, 3)) * np.array([1.0, 2.0, 0.5]) + np.array([0.0, 1.0, -1.0])
    logits = np.column_stack([x[:, 0], 0.3 * x[:, 1], -x[:, 0] + x[:, 2]])
    y = np.array([rng.choice(3, p=np.exp(r) / np.exp(r).sum()) for r in logits])
    rows = [(i, "train", float(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "match_id long, split string, label double, a double, b double, c double")
    fitted = model.fit_outcome_model(df, features=["a", "b", "c"], balanced=balanced)
    got = {(lab, term): coef for lab, term, coef in model.coefficient_rows(fitted)}
    xs = (x - x.mean(axis=0)) / x.std(axis=0)
    counts = np.bincount(y, minlength=3)
    w = n / (3 * counts[y]) if balanced else np.ones(n)
    theta = _numpy_fit(xs, y, w)
    for k in range(3):
        for j, term in enumerate(["a", "b", "c", "intercept"]):
            assert got[(float(k), term)] == pytest.approx(theta[k, j], abs=2e-5)


def test_fit_requires_all_three_results(spark):
    rows = [(i, "train", float(i % 2), float(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "match_id long, split string, label double, a double")
    with pytest.raises(ValueError, match="all three"):
        model.fit_outcome_model(df, features=["a"])


def test_saved_model_scores_exactly_as_before(spark):
    rng = np.random.default_rng(7)
    rows = [(i, "train", float(i % 3), float(rng.normal()), float(rng.normal())) for i in range(90)]
    df = spark.createDataFrame(rows, "match_id long, split string, label double, a double, b double")
    fitted = model.fit_outcome_model(df, features=["a", "b"], frame_mode=model.FRAME_MODE_PREMATCH)
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    model.save_model(fitted, path)
    loaded = model.load_model(path)
    assert model.scaler_of(loaded).getOrDefault("frameMode") == model.FRAME_MODE_PREMATCH
    assert model.scaler_of(loaded).getOrDefault("featureCols") == ["a", "b"]
    a = {r["match_id"]: tuple(r)[3:6] for r in model.score(fitted, df).collect()}
    b = {r["match_id"]: tuple(r)[3:6] for r in model.score(loaded, df).collect()}
    assert a == b
    for probs in a.values():
        assert sum(probs) == pytest.approx(1.0)


def test_prediction_ties_go_to_the_lower_label(spark):
    df = spark.createDataFrame([(1, 0.4, 0.4, 0.2), (2, 0.2, 0.4, 0.4), (3, 0.3, 0.3, 0.4)], "id int, h double, d double, a double")
    assert [r[0] for r in df.select(model.predicted_label("h", "d", "a")).collect()] == [0.0, 1.0, 2.0]
