"""Laws of the passenger jobs whose exact rows are left open (seeded splits, intervals)."""

import math

import duckdb
import pytest

from velocast.plans import passengers


@pytest.fixture(scope="module")
def pdir(data_root):
    return f"{data_root}/sf0.01"


def _ref(pdir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW passengers AS SELECT * FROM read_parquet('{pdir}/passengers.parquet')")
    return con.execute(sql).fetchall()


def test_plain_split_sizes(spark, pdir):
    out = passengers.train_test_split(spark, pdir)
    n = out.count()
    assert out.where("split = 'train'").count() == math.floor(0.8 * n)
    assert out.select("passenger_id").distinct().count() == n


def test_stratified_split_sizes(spark, pdir):
    out = passengers.stratified_split(spark, pdir)
    counts = {(r.survived, r.split): r["count"] for r in out.groupBy("survived", "split").count().collect()}
    n_c = {c: counts.get((c, "train"), 0) + counts.get((c, "test"), 0) for c in (0, 1)}
    n = sum(n_c.values())
    assert counts[(0, "test")] + counts[(1, "test")] == math.ceil(0.2 * n)
    for c in (0, 1):
        assert counts[(c, "test")] in (math.floor(0.2 * n_c[c]), math.floor(0.2 * n_c[c]) + 1)


def test_prepared_training_set(spark, pdir):
    out = passengers.prepare_training_set(spark, pdir)
    assert "second_class" not in out.columns and "family_size" not in out.columns
    row = out.where("split = 'train'").agg({"age_scaled": "avg", "fare_scaled": "avg"}).first()
    assert abs(row[0]) < 1e-9 and abs(row[1]) < 1e-9


def test_rate_intervals(spark, pdir):
    for r in passengers.target_rate_by_feature(spark, pdir).collect():
        assert 0 <= r.ci_low <= r.survival_rate <= r.ci_high <= 1


def test_approx_quartiles_within_one_percent(spark, pdir):
    exact = {r.column_name: r for r in passengers.describe_numeric(spark, pdir).collect()}
    for r in passengers.describe_numeric_approx(spark, pdir).collect():
        col = r.column_name
        values = {v[0] for v in _ref(pdir, f"SELECT DISTINCT {col}::DOUBLE FROM passengers WHERE {col} IS NOT NULL AND NOT isnan({col}::DOUBLE)")}
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo, hi = _ref(pdir, f"""SELECT quantile_cont(v, {max(q - 0.01, 0)}), quantile_cont(v, {min(q + 0.01, 1)})
                                   FROM (SELECT {col}::DOUBLE AS v FROM passengers WHERE {col} IS NOT NULL AND NOT isnan({col}::DOUBLE))""")[0]
            assert got in values and lo <= got <= hi
        assert r["count"] == exact[col]["count"] and r.mean == pytest.approx(exact[col].mean)


def test_kernel_density_shape(spark, pdir):
    rows = sorted(passengers.age_kernel_density(spark, pdir).collect(), key=lambda r: r.point)
    assert len(rows) == 200 and all(r.density > 0 for r in rows)
    lo = _ref(pdir, "SELECT min(age) FROM passengers WHERE NOT isnan(age)")[0][0]
    assert rows[0].x == pytest.approx(lo)


def test_train_eval_laws(spark, pdir):
    r = passengers.survival_model_train_eval(spark, pdir).first()
    m = _ref(pdir, "SELECT count(*) FROM passengers WHERE age IS NOT NULL AND NOT isnan(age) AND fare IS NOT NULL AND NOT isnan(fare)")[0][0]
    assert r.train_rows == math.floor(0.8 * m) and r.test_rows == m - r.train_rows
    assert r.tp + r.fp + r.tn + r.fn == r.test_rows
    assert r.accuracy == pytest.approx((r.tp + r.tn) / r.test_rows)
    assert 0.5 < r.roc_auc <= 1
