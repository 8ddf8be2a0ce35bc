import math

import pytest

from velocast.operators import evaluation as ev

# Six scored rows with a tie at the top score.
TIED = [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.5), (1, 0.3), (0, 0.1)]


@pytest.fixture(scope="module")
def tied(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(TIED, "label long, probability double")
    return df.withColumn("prediction", ev.predict_label(F.col("probability")))


def test_confusion_and_ratios(tied):
    row = ev.classification_metrics(tied).first()
    assert (row.tp, row.fp, row.fn, row.tn) == (2, 2, 1, 1)
    assert row.f1 == pytest.approx(4 / 7)
    assert row.precision == pytest.approx(0.5)
    assert row.recall == pytest.approx(2 / 3)
    assert row.accuracy == pytest.approx(0.5)


def test_auc_tied(tied):
    assert ev.roc_auc(tied).first()[0] == pytest.approx(11 / 18)
    assert ev.roc_auc(tied, anchored=False).first()[0] == pytest.approx(5 / 9)


def test_auc_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(400)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "label long, probability double")
    assert ev.roc_auc(df).first()[0] == pytest.approx(want, abs=1e-12)
    assert ev.roc_auc_binned(df).first()[0] == pytest.approx(want, abs=0.005)


def test_roc_curve_and_compact(tied):
    pts = sorted(ev.roc_curve(tied).collect(), key=lambda r: r["rank"])
    assert [r["threshold"] for r in pts] == [0.9, 0.7, 0.5, 0.3, 0.1]
    assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)
    assert [round(r["fpr"], 6) for r in pts] == [round(x, 6) for x in [1 / 3, 1 / 3, 2 / 3, 2 / 3, 1.0]]
    compact = sorted(ev.roc_curve_compact(tied).collect(), key=lambda r: r["rank"])
    assert compact[0]["threshold"] == math.inf and compact[0]["rank"] == 1
    assert [r["rank"] for r in compact] == list(range(1, len(compact) + 1))
    # the counts alternate (1,0), (0,1) below the top, so every interior point bends
    assert [r["threshold"] for r in compact][1:] == [0.9, 0.7, 0.5, 0.3, 0.1]


def test_compact_drops_straight_runs(spark):
    rows = [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.2)]
    compact = sorted(ev.roc_curve_compact(spark.createDataFrame(rows, "label long, probability double")).collect(),
                     key=lambda r: r["rank"])
    assert [r["threshold"] for r in compact] == [math.inf, 0.9, 0.7, 0.2]


def test_degenerate_and_report(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(0, 0.1), (1, 0.2)], "label long, probability double")
    df = df.withColumn("prediction", ev.predict_label(F.col("probability")))
    row = ev.classification_metrics(df).first()
    assert row.precision == 0.0 and row.f1 == 0.0
    one_class = spark.createDataFrame([(1, 0.3)], "label long, probability double")
    assert ev.roc_auc(one_class).first()[0] is None
    rep = {r.row_name: r for r in ev.classification_report(df).collect()}
    assert rep["0"].support == 1 and rep["accuracy"].precision is None and rep["accuracy"].f1 == 0.5


def test_log_loss_extremes(spark):
    df = spark.createDataFrame([(1, 0.0)], "label long, probability double")
    assert ev.log_loss(df).first()[0] == pytest.approx(34.538776, abs=1e-6)
    bad = spark.createDataFrame([(1, None)], "label long, probability double")
    with pytest.raises(Exception):
        ev.log_loss(bad).first()


def test_empty_inputs_have_defined_results(tied):
    from velocast.operators.profiling import describe_numeric

    none = tied.limit(0)
    for auc in (ev.roc_auc(none), ev.roc_auc(none, anchored=False), ev.roc_auc_binned(none)):
        assert [r[0] for r in auc.collect()] == [None]
    assert ev.roc_curve(none).count() == 0
    assert ev.roc_curve_compact(none).count() <= 1
    row = describe_numeric(none, ["probability"]).first().asDict()
    assert row.pop("count") == 0 and {v for v in row.values() if v != "probability"} == {None}
