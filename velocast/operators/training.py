"""Logistic regression training: MLlib's L-BFGS solver and full-batch gradient descent."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.numeric import EPSILON, linear_score

INTERCEPT = "intercept"


@dataclass
class LinearModel:
    """Named coefficients of a linear model; names are kept with their values."""

    weights: dict[str, float]
    intercept: float
    loss_history: list[tuple[int, float]] = field(default_factory=list)

    def coefficients(self, spark, include_intercept: bool = True) -> DataFrame:
        rows = list(self.weights.items())
        if include_intercept:
            rows.append((INTERCEPT, self.intercept))
        return spark.createDataFrame(rows, "feature string, coefficient double")

    def score(self) -> F.Column:
        return linear_score(self.weights, self.intercept)


def fit_logistic_l2(
    train: DataFrame,
    features: list[str],
    label: str,
    c: float = 1.0,
    weight_col: str | None = None,
    max_iter: int = 1000,
    tol: float = 1e-12,
) -> LinearModel:
    """Minimize ``sum_i c_i * logloss_i + |w|^2 / (2C)`` (intercept unpenalized) with MLlib.

    MLlib minimizes the weighted *mean* loss plus ``regParam / 2 * |w|^2``, so
    ``regParam = 1 / (C * sum of weights)`` gives the same optimum.  Standardization is off
    so the penalty applies to the features as given.  Names come from the assembler's own
    input list, so each coefficient keeps its feature's name.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="error")
    weight = [F.col(weight_col).cast("double").alias("_w")] if weight_col else []
    data = assembler.transform(train.select(*features, F.col(label).cast("double").alias("_label"), *weight))
    total_weight = data.agg(F.sum("_w") if weight_col else F.count(F.lit(1))).first()[0]
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        regParam=1.0 / (c * float(total_weight)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    if weight_col:
        lr.setWeightCol("_w")
    model = lr.fit(data)
    names = assembler.getInputCols()
    return LinearModel(dict(zip(names, model.coefficients.toArray().tolist())), float(model.intercept))


def fit_logistic_gd(
    train: DataFrame,
    features: list[str],
    label: str,
    learning_rate: float = 0.01,
    epochs: int = 5000,
    c: float = 1.0,
    fit_intercept: bool = True,
    log_every: int = 50,
    initial_weights: dict[str, float] | None = None,
    tol: float | None = None,
) -> LinearModel:
    """Full-batch gradient descent on the L2-penalized mean log loss, for a fixed budget.

    Each epoch: ``p = sigmoid(Xw + b)``, ``err = p - y``,
    ``w -= lr * (X'err / n + w / (C n))`` and ``b -= lr * mean(err)`` (bias unpenalized,
    no early stop).  Every ``log_every`` epochs the penalized loss is recorded from that
    epoch's pre-update probabilities and post-update weights.  With ``tol`` the descent
    stops early once the penalized loss changes by less than ``tol`` between epochs; by
    default it runs the whole budget.

    The training rows are cached once as float matrices, one per Arrow batch; an epoch is one
    tree-reduce of gradient sums (the pattern MLlib's own solvers use), so
    only a vector of ``len(features) + 3`` numbers reaches the driver, and a fresh
    plan is not compiled for every epoch.  Lost cached blocks are rebuilt from lineage.
    """
    eps = EPSILON

    # Closures, not module functions, so executors receive them by value and need no
    # access to this package.
    def to_blocks(batches):
        for batch in batches:
            if batch.num_rows:
                matrix = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                yield pa.RecordBatch.from_arrays([pa.array([matrix.tobytes()], pa.binary())], names=["block"])

    width = len(features) + 1

    def to_matrix(row):
        return np.frombuffer(row["block"]).reshape(-1, width)

    def epoch_terms(block, w, b):
        x, y = block[:, :-1], block[:, -1]
        z = x @ w + b
        e = np.exp(-np.abs(z))
        p = np.where(z >= 0, 1.0 / (1.0 + e), e / (1.0 + e))
        err = p - y
        q = np.clip(p, eps, 1.0 - eps)
        ll = float(np.sum(y * np.log(q) + (1.0 - y) * np.log(1.0 - q)))
        return np.concatenate([x.T @ err, [err.sum(), ll, float(len(y))]])

    cols = [F.col(f).cast("double") for f in features]
    rows = train.select(*cols, F.col(label).cast("double"))
    blocks = rows.mapInArrow(to_blocks, "block binary").rdd.map(to_matrix).persist(StorageLevel.MEMORY_AND_DISK)
    depth = 2 if blocks.getNumPartitions() > 16 else 1
    try:
        w = np.array([float((initial_weights or {}).get(f, 0.0)) for f in features])
        b = 0.0
        k = len(features)
        history: list[tuple[int, float]] = []
        previous = None
        for epoch in range(epochs):
            terms = blocks.map(lambda m, w=w, b=b: epoch_terms(m, w, b))
            g = terms.treeReduce(np.add, depth=2) if depth == 2 else terms.reduce(np.add)
            n = g[k + 2]
            w = w - learning_rate * (g[:k] / n + w / (c * n))
            if fit_intercept:
                b = b - learning_rate * (g[k] / n)
            loss = float(-g[k + 1] / n + np.dot(w, w) / (2.0 * c * n))
            if log_every and epoch % log_every == 0:
                history.append((epoch, loss))
            if tol is not None and previous is not None and abs(previous - loss) < tol:
                break
            previous = loss
        return LinearModel(dict(zip(features, w.tolist())), float(b), history)
    finally:
        blocks.unpersist()


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows, rmse, mae and r2 = 1 - SSE / SST (SST around the scored mean)."""
    err = F.col(prediction) - F.col(label)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.count(F.lit(1)) * F.var_pop(F.col(label)))).alias("r2"),
    )


def fit_least_squares(train: DataFrame, features: list[str], label: str) -> LinearModel:
    """Ordinary least squares with an intercept (MLlib's normal-equation solver)."""
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="error")
    data = assembler.transform(train.select(*features, F.col(label).cast("double").alias("_label")))
    model = LinearRegression(
        featuresCol="_features", labelCol="_label", solver="normal", regParam=0.0, fitIntercept=True,
        standardization=False,
    ).fit(data)
    return LinearModel(dict(zip(assembler.getInputCols(), model.coefficients.toArray().tolist())), float(model.intercept))



def rank_coefficients(coefficients: DataFrame) -> DataFrame:
    """Features by signed coefficient, largest first (ties by name); intercept excluded.

    The coefficient table has one row per feature, so the ranking window is tiny.
    """
    from pyspark.sql import Window

    ranked = coefficients.where(F.col("feature") != INTERCEPT)
    order = Window.orderBy(F.desc("coefficient"), F.asc("feature"))
    return ranked.select("feature", "coefficient", F.row_number().over(order).cast("int").alias("rank"))
