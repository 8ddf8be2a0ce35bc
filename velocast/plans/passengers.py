"""Passenger jobs: profiling, model preparation, training and evaluation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.numeric import nan_to_null, stable_sigmoid
from velocast.operators import evaluation, preparation, profiling
from velocast.operators.training import LinearModel, fit_logistic_gd, fit_logistic_l2
from velocast.session import tables_root
from velocast.sources.readers import read_input
from velocast.sources.tables import write_and_reload

log = logging.getLogger("velocast")

KEY = "passenger_id"
LABEL = "survived"
MEASURES = ["sex", "age", "family_size", "fare", "first_class", "second_class", "third_class", "survived"]
BINARY_FEATURES = ["sex", "first_class", "second_class", "third_class"]
ALL_FEATURES = ["sex", "age", "family_size", "fare", "first_class", "second_class", "third_class"]
MODEL_INPUTS = ["sex", "age", "fare", "first_class", "third_class"]
SCALED = ["age", "fare"]
MODEL_FEATURES = ["sex", "age_scaled", "fare_scaled", "first_class", "third_class"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passenger table with its declared schema."""
    return read_input(spark, data_dir, "passengers")


# --- profiling -------------------------------------------------------------------------


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column."""
    return profiling.describe_numeric(passengers(spark, data_dir), MEASURES)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``describe_numeric`` with sketch quartiles, for very large inputs."""
    return profiling.describe_numeric(passengers(spark, data_dir), MEASURES, approx=True)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of passenger measures."""
    return profiling.correlation_matrix(passengers(spark, data_dir), MEASURES)


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age histogram in 30 equal-width bins from the minimum to the maximum age."""
    return profiling.histogram(passengers(spark, data_dir), "age", bins=30)


def age_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of age at 200 points, also scaled to histogram counts."""
    return profiling.kernel_density(passengers(spark, data_dir), "age", points=200, bins=30)


def age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's right-closed five-year age group."""
    p = passengers(spark, data_dir)
    lo, hi = profiling.fixed_width_bins(F.col("age"), 5.0)
    return p.select(KEY, nan_to_null("age").alias("age"), lo.alias("bin_lo"), hi.alias("bin_hi"))


def survival_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per five-year age group and survival label, empty groups included."""
    return profiling.binned_label_counts(passengers(spark, data_dir), "age", LABEL, width=5.0)


def target_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per level of each binary feature, with a Wilson 95% interval."""
    return profiling.rate_by_level(passengers(spark, data_dir), BINARY_FEATURES, LABEL, rate_name="survival_rate")


def passenger_eda_report(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The whole passenger exploration; writes each result and returns their inventory."""
    root = f"{output_root or tables_root(spark)}/passenger_eda"
    p = passengers(spark, data_dir)
    parts = {
        "describe_numeric": profiling.describe_numeric(p, MEASURES),
        "null_counts": profiling.null_counts(p, "passengers"),
        "target_rate_by_feature": profiling.rate_by_level(p, BINARY_FEATURES, LABEL, rate_name="survival_rate"),
        "age_histogram": profiling.histogram(p, "age"),
        "age_kernel_density": profiling.kernel_density(p, "age"),
        "survival_by_age_group": profiling.binned_label_counts(p, "age", LABEL),
        "correlation_matrix": profiling.correlation_matrix(p, MEASURES),
    }
    rows = []
    for name, df in parts.items():
        path = f"{root}/{name}"
        rows.append((name, write_and_reload(df, path).count(), path))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, path string")


# --- preparation -----------------------------------------------------------------------


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of exact sizes, independent of row order and partitioning."""
    return preparation.exact_split(passengers(spark, data_dir), KEY, 0.2, 42).select(KEY, "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split keeping the survival class proportions, exact per-class sizes."""
    out = preparation.exact_split(passengers(spark, data_dir), KEY, 0.2, 42, strata=LABEL)
    return out.select(KEY, LABEL, "split")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survival class: its count and the balancing weight n / (k * count)."""
    return preparation.balanced_class_weights(passengers(spark, data_dir), LABEL)


def complete(df: DataFrame) -> DataFrame:
    """Passengers with age and fare present (not null, not NaN)."""
    return preparation.complete_cases(df, SCALED)


def scale_by_training(split_df: DataFrame, columns: list[str], ddof: int = 0, suffix: str = "_scaled"):
    """Fit the scaler on rows with split 'train' and apply it to every row.

    Returns the scaled table and the fitted statistics table.  Test rows never reach
    the statistics.
    """
    stats = preparation.fit_scaler(split_df.where(F.col("split") == "train"), columns, ddof)
    return preparation.apply_scaler(split_df, preparation.scaler_params(stats), suffix), stats


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete cases without second_class and family_size, stratified split, age/fare scaled."""
    cases = complete(passengers(spark, data_dir)).drop("second_class", "family_size")
    split = preparation.exact_split(cases, KEY, 0.2, 42, strata=LABEL)
    scaled, _ = scale_by_training(split, SCALED)
    return scaled.select(
        KEY, "split", "sex", "age", "fare", "first_class", "third_class", "age_scaled", "fare_scaled", LABEL
    )


# --- training and evaluation -----------------------------------------------------------


def fit_balanced_l2(train: DataFrame, features=MODEL_FEATURES, c: float = 1.0) -> LinearModel:
    """Class-balanced L2 logistic regression (C = 1 by default) on the training rows."""
    weighted, _ = preparation.with_class_weights(train, LABEL, "class_weight")
    return fit_logistic_l2(weighted, features, LABEL, c=c, weight_col="class_weight")


def fit_descent(train: DataFrame, features=MODEL_FEATURES, epochs: int = 500) -> LinearModel:
    """Unweighted gradient descent: zero start, C = 10, rate 0.5, loss every 50 epochs."""
    return fit_logistic_gd(train, features, LABEL, learning_rate=0.5, epochs=epochs, c=10.0, log_every=50)


def score(df: DataFrame, model: LinearModel, threshold: float = 0.5) -> DataFrame:
    """Add z, probability and prediction (probability >= threshold) from a linear model."""
    z = model.score()
    return df.withColumn("z", z).withColumn("probability", stable_sigmoid(F.col("z"))).withColumn(
        "prediction", evaluation.predict_label(F.col("probability"), threshold)
    )


def evaluate_test_part(scored_test: DataFrame) -> tuple:
    """(metrics row, exact AUC) of the scored test rows: counts, accuracy, precision,
    recall and f1 in one aggregation, the AUC from the ordered per-score counts."""
    labelled = scored_test.withColumn("label", F.col(LABEL))
    m = evaluation.classification_metrics(labelled).first()
    auc = evaluation.roc_auc(labelled).first()["roc_auc"]
    return m, auc


def _train_eval(spark: SparkSession, data_dir: str, trainer) -> tuple[dict, LinearModel]:
    cases = complete(passengers(spark, data_dir)).select(KEY, *MODEL_INPUTS, LABEL)
    split = preparation.exact_split(cases, KEY, 0.2, 42)
    scaled, _ = scale_by_training(split, SCALED)
    scaled = scaled.persist()
    try:
        train = scaled.where(F.col("split") == "train")
        test = scaled.where(F.col("split") == "test")
        model = trainer(train)
        m, auc = evaluate_test_part(score(test, model))
        counts = scaled.groupBy("split").count().collect()
        sizes = {r["split"]: r["count"] for r in counts}
    finally:
        scaled.unpersist()
    row = {
        "train_rows": sizes.get("train", 0),
        "test_rows": sizes.get("test", 0),
        "tp": m.tp, "fp": m.fp, "tn": m.tn, "fn": m.fn,
        "accuracy": m.accuracy, "precision": m.precision, "recall": m.recall, "f1": m.f1,
        "roc_auc": auc,
    }
    return row, model


METRIC_SCHEMA = (
    "train_rows bigint, test_rows bigint, tp bigint, fp bigint, tn bigint, fn bigint, "
    "accuracy double, precision double, recall double, f1 double, roc_auc double"
)


def survival_model_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, split (seed 42), scale, fit balanced L2, score the test part, evaluate."""
    row, model = _train_eval(spark, data_dir, fit_balanced_l2)
    log.info("balanced L2 model: %s", model)
    return spark.createDataFrame([tuple(row.values())], METRIC_SCHEMA)


def survival_gd_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``survival_model_train_eval`` with 500 epochs of gradient descent; adds final_loss."""
    row, model = _train_eval(spark, data_dir, fit_descent)
    final = [loss for epoch, loss in model.loss_history if epoch == 450]
    row["final_loss"] = final[0] if final else None
    return spark.createDataFrame([tuple(row.values())], METRIC_SCHEMA + ", final_loss double")
