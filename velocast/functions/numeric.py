"""Numeric expressions for scoring and losses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [EPSILON, 1 - EPSILON] before taking logs.
EPSILON = 1e-15


def nan_to_null(c: Column | str) -> Column:
    """Treat a floating NaN as a missing value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def is_missing(c: Column | str, floating: bool) -> Column:
    """Null, or NaN for a floating column."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.isNull() | F.isnan(col)) if floating else col.isNull()


def stable_sigmoid(z: Column) -> Column:
    """``1 / (1 + exp(-z))`` without overflow: the exponent is never positive."""
    e = F.exp(-F.abs(z))
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + e)).otherwise(e / (F.lit(1.0) + e))


def clipped(p: Column, eps: float = EPSILON) -> Column:
    """Probability clipped to ``[eps, 1 - eps]``; a null stays null (never hidden)."""
    return F.when(p.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    )


def cross_entropy(label: Column, p: Column, eps: float = EPSILON) -> Column:
    """Per-row cross-entropy of a 0/1 label against a clipped probability."""
    q = clipped(p, eps)
    return -(label * F.log(q) + (F.lit(1.0) - label) * F.log(F.lit(1.0) - q))


def linear_score(weights: dict[str, float], intercept: float = 0.0) -> Column:
    """``intercept + sum(w * x)`` over named feature columns (never matched by position)."""
    z = F.lit(float(intercept))
    for name, w in weights.items():
        z = z + F.lit(float(w)) * F.col(name).cast("double")
    return z
