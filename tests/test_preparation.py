import pytest
from pyspark.sql import functions as F

from velocast.functions.numeric import stable_sigmoid
from velocast.operators import preparation as prep
from velocast.operators.training import fit_logistic_gd


def test_class_quotas():
    assert prep.class_quotas({0: 545, 1: 342}, 0.2) == {0: 109, 1: 69}


def test_exact_split_sizes_and_partitioning(spark):
    df = spark.range(887).withColumnRenamed("id", "pid")
    a = prep.exact_split(df, "pid", 0.2, 42)
    b = prep.exact_split(df.repartition(7), "pid", 0.2, 42)
    ra = {r.pid: r.split for r in a.collect()}
    rb = {r.pid: r.split for r in b.collect()}
    assert ra == rb
    assert sum(1 for v in ra.values() if v == "train") == 709


def test_stratified_split(spark):
    rows = [(i, 1 if i < 342 else 0) for i in range(887)]
    df = spark.createDataFrame(rows, "pid long, y long")
    out = prep.exact_split(df, "pid", 0.2, 42, strata="y")
    counts = {(r.y, r.split): r["count"] for r in out.groupBy("y", "split").count().collect()}
    assert counts[(0, "test")] == 109 and counts[(1, "test")] == 69


def test_split_parts_rows_of_one_key_exactly(spark):
    df = spark.createDataFrame([(7, i % 2) for i in range(10)], "pid long, y long")
    out = prep.exact_split(df, "pid", 0.2, 42)
    assert out.columns == ["pid", "y", "split"] and out.where("split = 'train'").count() == 8
    by_class = prep.exact_split(df, "pid", 0.2, 42, strata="y").groupBy("y", "split").count().collect()
    assert {(r.y, r.split): r["count"] for r in by_class} == {(c, s): n for c in (0, 1) for s, n in (("train", 4), ("test", 1))}


def test_split_divides_large_ranges_and_moves_no_rows(spark, monkeypatch):
    df = spark.range(5000).withColumnRenamed("id", "pid")
    whole = prep.exact_split(df, "pid")
    monkeypatch.setattr(prep, "_SMALL_RANGE", 1)
    divided = prep.exact_split(df, "pid")
    assert divided.where("split = 'train'").count() == 4000
    assert divided.exceptAll(whole).count() == 0
    assert "Exchange" not in divided._jdf.queryExecution().executedPlan().toString()


def test_class_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "y long")
    w = {r.y: r.weight for r in prep.balanced_class_weights(df, "y").collect()}
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)


def test_scaler_population_and_sample(spark):
    train = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    test = spark.createDataFrame([(5.0,)], "x double")
    pop = prep.scaler_params(prep.fit_scaler(train, ["x"], ddof=0))
    samp = prep.scaler_params(prep.fit_scaler(train, ["x"], ddof=1))
    assert [r.x for r in prep.apply_scaler(train, pop).collect()] == [-1.0, 1.0]
    assert prep.apply_scaler(test, pop).first().x == 3.0
    assert prep.apply_scaler(test, samp).first().x == pytest.approx(2.121320, abs=1e-6)
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert prep.scaler_params(prep.fit_scaler(const, ["x"]))["x"][1] == 1.0


def test_one_descent_step(spark):
    df = spark.createDataFrame([(-1.0, 0), (1.0, 1)], "x double, y long")
    model = fit_logistic_gd(df, ["x"], "y", learning_rate=0.5, epochs=1, c=10.0)
    assert model.weights["x"] == pytest.approx(0.25)
    assert model.intercept == pytest.approx(0.0)
    assert model.loss_history[0][1] == pytest.approx(0.694710, abs=1e-6)


def test_stable_sigmoid(spark):
    df = spark.createDataFrame([(-1000.0,), (0.0,), (1000.0,)], "z double")
    assert [r.p for r in df.select(stable_sigmoid(F.col("z")).alias("p")).collect()] == [0.0, 0.5, 1.0]
