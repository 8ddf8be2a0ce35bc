"""Whitening against numpy on the same vectors."""

import numpy as np
import pytest

from velocast.llm.whitening import fit_whitening, whiten


def vectors(spark, rows, kind="long"):
    """Vectors with columns whose names the operator also uses inside."""
    rows = [(i, v, [i], "x") for i, v in rows]
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, ids array<long>, whitened string")


@pytest.mark.parametrize("kind", ["long", "float"])
def test_components_match_numpy(spark, kind):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 6)) * 20
    base = np.floor(base) + 1_000_000 if kind == "long" else base.astype(np.float32).astype(float)
    cast = int if kind == "long" else float
    rows = [(i, [cast(c) for c in v]) for i, v in enumerate(base)]
    rows += [(5000 + i, rows[0][1]) for i in range(700)]
    bad = [(9000, None), (9001, []), (9002, [None] * 6), (9003, rows[1][1][:5]), (9004, [*rows[1][1][:5], None])]
    if kind == "float":
        bad += [(9005, [float("nan")] * 6), (9006, [*rows[1][1][:5], float("inf")])]
    table = vectors(spark, rows + bad, kind).repartition(5)
    model = fit_whitening(table, components=4)

    distinct = np.unique(base, axis=0)
    assert model.n == len(distinct) and model.identity_error < 1e-9
    assert np.allclose(model.sums, distinct.sum(axis=0), rtol=0 if kind == "long" else 1e-9)
    centred = distinct - distinct.mean(axis=0)
    variance, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    variance, axes = variance[::-1][:4], axes[:, ::-1][:, :4]
    assert np.allclose(model.explained, variance / np.trace(centred.T @ centred / len(distinct)))

    found = {r.vec_id: r.whitened for r in whiten(table, model).collect()}
    assert sorted(found) == [i for i, _ in rows]
    want = (np.array([v for _, v in rows]) - distinct.mean(axis=0)) @ axes / np.sqrt(variance)
    got = np.array([found[i] for i, _ in rows])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-6)


def test_vectors_without_variance(spark):
    """A dimension that never changes gives no component, and equal vectors give none at all."""
    flat = vectors(spark, [(i, [i, 2 * i, 7]) for i in range(10)])
    model = fit_whitening(flat)
    assert model.matrix.shape == (3, 1) and np.allclose(model.explained, 1)
    assert sorted(r.vec_id for r in whiten(flat, model).collect()) == list(range(10))
    for rows in ([(1, [4, 4]), (2, [4, 4])], [(1, None)], []):
        table = vectors(spark, rows)
        assert whiten(table, fit_whitening(table)).collect() == []
