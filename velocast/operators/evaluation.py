"""Binary classification metrics over a scored table (label, probability, prediction).

The positive class is 1.  Counts come from one aggregation; curve points and the exact
AUC group rows by distinct score and use bucketed running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.numeric import cross_entropy
from velocast.operators.ordered import running_totals
from velocast.session import shared_dir


def predict_label(probability: F.Column, threshold: float = 0.5, inclusive: bool = True) -> F.Column:
    """1 when the probability reaches the threshold (``>=`` by default), else 0."""
    hit = probability >= F.lit(threshold) if inclusive else probability > F.lit(threshold)
    return hit.cast("int")


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp (an empty cell is 0)."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    """num / den, and 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def accuracy() -> F.Column:
    """(tp + tn) / rows over a confusion-count row; null when there are no rows."""
    total = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return F.try_divide((F.col("tp") + F.col("tn")).cast("double"), total.cast("double"))


def precision() -> F.Column:
    """tp / (tp + fp) over a confusion-count row; 0 without predicted positives."""
    return _ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def recall() -> F.Column:
    """tp / (tp + fn) over a confusion-count row; 0 without actual positives."""
    return _ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def f1() -> F.Column:
    """2tp / (2tp + fp + fn) over a confusion-count row; 0 when undefined."""
    return _ratio(F.lit(2) * F.col("tp"), F.lit(2) * F.col("tp") + F.col("fp") + F.col("fn"))


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp, accuracy, precision, recall, f1."""
    counts = confusion_counts(scored, label, prediction)
    return counts.select("*", accuracy().alias("accuracy"), precision().alias("precision"),
                         recall().alias("recall"), f1().alias("f1"))


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' with precision, recall, f1, support."""
    c = confusion_counts(scored, label, prediction)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p1, r1, f1_1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f1_0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp), _ratio(2 * tn, 2 * tn + fp + fn)
    s0, s1 = (tn + fp), (tp + fn)
    acc = F.try_divide((tp + tn).cast("double"), total.cast("double"))

    def weighted(a, b):
        return F.try_divide(a * s0.cast("double") + b * s1.cast("double"), total.cast("double"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total),
    )
    return c.select(F.explode(rows).alias("r")).select("r.*")


def score_counts(scored: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """Positives and negatives per distinct score (null scores are an error upstream)."""
    return scored.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_points(scored: DataFrame, label: str = "label", score: str = "probability", next_counts: bool = False) -> DataFrame:
    """Per distinct score, highest first: cumulative tp and fp at ``score >= threshold``.

    Columns: threshold, pos, neg, cum_pos, cum_neg, rank, (next_pos, next_neg), P, N.
    """
    # The per-score table is read by every pass of the running totals; write it once to
    # the shared checkpoint folder instead of re-aggregating the scored rows each time.
    shared_dir(scored.sparkSession)
    counts = score_counts(scored, label, score).withColumn("one", F.lit(1)).checkpoint(eager=True)
    nexts = ["pos", "neg"] if next_counts else []
    ranked = running_totals(counts, "threshold", ["pos", "neg", "one"], descending=True, next_cols=nexts)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    return ranked.withColumns(
        {"P": F.lit(totals["P"] or 0).cast("bigint"), "N": F.lit(totals["N"] or 0).cast("bigint")}
    ).withColumnRenamed("cum_one", "rank").drop("one")


def roc_curve(scored: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """rank, threshold, fpr, tpr at every distinct score; no origin point."""
    pts = roc_points(scored, label, score)
    return pts.select(
        F.col("rank").cast("int"),
        "threshold",
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )


def roc_curve_compact(scored: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """Origin at +inf plus the points where the curve bends (first and last always kept).

    A point is dropped when the next lower score has the same positive and negative
    counts as it: then both second differences of the cumulative counts are zero.
    """
    pts = roc_points(scored, label, score, next_counts=True)
    first = F.col("rank") == 1
    last = F.col("next_pos").isNull()
    bends = (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg"))
    kept = pts.where(first | last | bends)
    fpr = F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double"))
    tpr = F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double"))
    spark = scored.sparkSession
    body = kept.select(F.col("rank").cast("long").alias("_r"), "threshold", fpr.alias("fpr"), tpr.alias("tpr"))
    origin = spark.createDataFrame([(0, float("inf"), 0.0, 0.0)], "_r long, threshold double, fpr double, tpr double")
    return _renumber(origin.unionByName(body))


def _renumber(points: DataFrame) -> DataFrame:
    """Replace the sparse ``_r`` order by consecutive ranks from 1 (bucketed, exact)."""
    ranked = running_totals(points.withColumn("_one", F.lit(1)), "_r", ["_one"])
    return ranked.select(F.col("cum__one").cast("int").alias("rank"), "threshold", "fpr", "tpr")


def roc_auc(scored: DataFrame, label: str = "label", score: str = "probability", anchored: bool = True) -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ordered correctly, ties half.

    Equals the trapezoid area from the origin.  ``anchored=False`` drops the first
    segment (origin to the top score's point), as a curve without the origin gives.
    Null when either class is absent.
    """
    pts = roc_points(scored, label, score)
    above = F.col("cum_pos") - F.col("pos")
    area = F.sum(F.col("neg").cast("double") * (above.cast("double") + F.col("pos").cast("double") / 2.0))
    first_seg = F.sum(F.when(F.col("rank") == 1, F.col("neg").cast("double") * F.col("pos").cast("double") / 2.0))
    # P and N hold the class totals on every row.
    pn = F.first("P").cast("double") * F.first("N").cast("double")
    auc = area if anchored else area - F.coalesce(first_seg, F.lit(0.0))
    name = "roc_auc" if anchored else "roc_auc_unanchored"
    return pts.agg(F.when(pn > 0, auc / pn).alias(name))


def roc_auc_binned(scored: DataFrame, label: str = "label", score: str = "probability", bins: int = 100_000) -> DataFrame:
    """AUC from scores rounded into ``bins`` equal bins on [0, 1] (ties half within a bin).

    One aggregation per bin and a prefix sum over at most ``bins`` rows; the error is at
    most the share of pairs that share a bin.
    """
    b = F.least(F.floor(F.col(score) * F.lit(bins)), F.lit(bins - 1)).cast("double")
    binned = scored.select(F.col(label), b.alias("_bin"))
    return roc_auc(binned, label, "_bin").withColumnRenamed("roc_auc", "roc_auc_approx")


def log_loss(scored: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """Mean clipped cross-entropy; fails on a null probability rather than skipping it."""
    y = F.col(label).cast("double")
    p = F.col(score)
    checked = F.when(p.isNull(), F.raise_error(F.lit("log_loss: null probability"))).otherwise(p).cast("double")
    return scored.agg(F.avg(cross_entropy(y, checked)).alias("log_loss"))
