import numpy as np
import pytest

from velocast.operators import preparation
from velocast.operators.training import fit_least_squares, fit_logistic_gd, fit_logistic_l2, rank_coefficients


def newton_weighted_l2(x, y, c_weights, c):
    """Minimize sum_i c_i * logloss_i + |w|^2 / (2C), intercept unpenalized, by Newton steps."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xb.shape[1])
    pen = np.ones(xb.shape[1]) / c
    pen[-1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (c_weights * (p - y)) + pen * beta
        hess = (xb * (c_weights * p * (1 - p))[:, None]).T @ xb + np.diag(pen)
        beta -= np.linalg.solve(hess, grad)
    return beta


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    x = rng.normal(size=(300, 3))
    logits = 0.8 * x[:, 0] - 1.2 * x[:, 1] + 0.3 * x[:, 2] - 0.7
    y = (rng.random(300) < 1 / (1 + np.exp(-logits))).astype(float)
    return x, y


def test_balanced_l2_matches_newton(spark, rows):
    x, y = rows
    # column order differs from the fit order on purpose: names must follow their values
    df = spark.createDataFrame([(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)], "b double, a double, c double, y long")
    weighted, weights = preparation.with_class_weights(df, "y", "w")
    model = fit_logistic_l2(weighted, ["a", "b", "c"], "y", c=1.0, weight_col="w")
    cw = np.array([weights[int(t)] for t in y])
    xs = np.column_stack([x[:, 1], x[:, 0], x[:, 2]])
    want = newton_weighted_l2(xs, y, cw, 1.0)
    got = np.array([model.weights["a"], model.weights["b"], model.weights["c"], model.intercept])
    assert np.allclose(got, want, atol=1e-6)


def test_descent_approaches_unweighted_optimum(spark, rows):
    x, y = rows
    df = spark.createDataFrame([(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)], "a double, b double, c double, y long").coalesce(1)
    gd = fit_logistic_gd(df, ["a", "b", "c"], "y", learning_rate=0.5, epochs=400, c=10.0, log_every=50)
    # the descent objective is the mean loss plus |w|^2 / (2 C n): Newton with unit weights and C
    want = newton_weighted_l2(x, y, np.ones(len(y)), 10.0)
    got = np.array([gd.weights["a"], gd.weights["b"], gd.weights["c"], gd.intercept])
    assert np.allclose(got, want, atol=1e-3)
    losses = [loss for _, loss in gd.loss_history]
    assert all(b <= a + 1e-12 for a, b in zip(losses, losses[1:]))


def test_ranking_by_signed_coefficient(spark):
    coef = spark.createDataFrame([("a", -3.0), ("b", 1.0), ("c", 1.0), ("intercept", 9.0)], "feature string, coefficient double")
    assert [(r.feature, r["rank"]) for r in rank_coefficients(coef).orderBy("rank").collect()] == [("b", 1), ("c", 2), ("a", 3)]


def test_least_squares(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 2))
    y = 3 + 2 * x[:, 0] - x[:, 1] + rng.normal(scale=0.01, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)], "a double, b double, y double")
    m = fit_least_squares(df, ["a", "b"], "y")
    want = np.linalg.lstsq(np.column_stack([x, np.ones(200)]), y, rcond=None)[0]
    assert np.allclose([m.weights["a"], m.weights["b"], m.intercept], want, atol=1e-8)


def test_descent_stops_early_with_a_tolerance(spark, rows):
    x, y = rows
    df = spark.createDataFrame([(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)], "a double, b double, c double, y long").coalesce(1)
    full = fit_logistic_gd(df, ["a"], "y", learning_rate=0.5, epochs=300, c=10.0, log_every=1)
    early = fit_logistic_gd(df, ["a"], "y", learning_rate=0.5, epochs=300, c=10.0, log_every=1, tol=1e-4)
    assert len(early.loss_history) < len(full.loss_history)
    assert early.loss_history == full.loss_history[: len(early.loss_history)]
