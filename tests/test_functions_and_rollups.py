import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from velocast.functions import time as T
from velocast.operators import demand, enrich, profiling, weather


def test_clock_change_hour_is_not_shifted(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2011, 3, 13, 2, 30, 17, 123456),)], "t timestamp_ntz")
        assert df.select(T.floor_hour("t").alias("h")).first().h == dt.datetime(2011, 3, 13, 2, 0)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.datetime(2011, 1, 1, 10), ), (dt.datetime(2011, 1, 7, 9),)], "t timestamp_ntz")
    rows = df.select(*[v.alias(k) for k, v in T.calendar_columns("t").items()],
                     T.weekend_flag("t", T.FRIDAY_TO_SUNDAY).alias("fri")).collect()
    assert (rows[0].year, rows[0].week, rows[0].weekday, rows[0].is_weekend) == (2011, 52, "Saturday", True)
    assert (rows[1].weekday, rows[1].is_weekend, rows[1].fri) == ("Friday", False, True)


def test_season_and_parse(spark):
    months = spark.createDataFrame([(12,), (3,), (6,), (9,), (None,)], "m int")
    assert [r.s for r in months.select(T.season_of_month("m").alias("s")).collect()] == [
        "Winter", "Spring", "Summer", "Fall", "Fall"]
    texts = [" 2011-02-03T01:00:00 ", "2011-02-30 01:00:00", "NA", "", None, "2011-02-03 1:00:00"]
    parsed = spark.createDataFrame([(t,) for t in texts], "s string").select(T.parse_timestamp("s").alias("p")).collect()
    assert parsed[0].p == dt.datetime(2011, 2, 3, 1) and all(r.p is None for r in parsed[1:])


def test_weather_quarantine_and_first_conditions(spark):
    rows = [(2, "2011-01-01 00:10:00", None, 10.0, 1.0, 1.0, float("nan")),
            (3, "2011-01-01 00:50:00", "rain", 20.0, 1.0, 1.0, 2.0),
            (4, "--", "clear", 1.0, 1.0, 1.0, 1.0)]
    raw = spark.createDataFrame(rows, "id long, datetime string, conditions string, temperature_c double, "
                                      "perceived_temperature_c double, humidity double, windspeed_kmh double")
    kept = weather.parse_weather(raw)
    assert kept.count() + weather.quarantined_weather(raw).count() == 3
    hour = weather.hourly_weather(kept).first()
    assert hour.conditions is None and hour.temperature_c == 15.0 and hour.windspeed_kmh == 2.0


def test_null_user_counts_once_and_gaps(spark):
    events = spark.createDataFrame(
        [(1, dt.datetime(2011, 1, 1, 0, 10), None, 7, 1), (2, dt.datetime(2011, 1, 1, 0, 20), 5, 7, 0),
         (3, dt.datetime(2011, 1, 1, 0, 30), 5, 7, 0), (4, dt.datetime(2011, 1, 1, 2, 10), 5, None, 0)],
        "id long, datetime timestamp_ntz, user_id long, location_id long, rental_type_direct int")
    rows = {(r.datetime_hour.hour, r.location_id): r for r in demand.hourly_by_location(events).collect()}
    assert rows[(0, 7)].unique_users == 2 and rows[(0, 7)].direct_rentals == 1 and rows[(2, None)].rental_count == 1
    from velocast.operators.patterns import dense_hourly_series

    dense = dense_hourly_series(events).where(F.col("series") == "Combined").orderBy("datetime").collect()
    assert [r.rental_count for r in dense] == [3, 0, 1]


def test_fan_out_and_missed_joins(spark):
    hourly = spark.createDataFrame([(dt.datetime(2011, 1, 3, 5), 1, 1, 0, 1, 1), (dt.datetime(2011, 1, 4, 5), 1, 1, 0, 1, 1)],
                                   "datetime_hour timestamp_ntz, location_id long, rental_count long, "
                                   "direct_rentals long, registered_rentals long, unique_users long")
    readings = spark.createDataFrame(
        [(1, dt.datetime(2011, 1, 3, 5), 10.0, None, None, None, "a"), (2, dt.datetime(2011, 1, 3, 5), 20.0, None, None, None, "b")],
        "id long, datetime_hour timestamp_ntz, temperature_c double, perceived_temperature_c double, "
        "humidity double, windspeed_kmh double, conditions string")
    calendar = spark.createDataFrame([(1, dt.date(2011, 1, 3), "Day, observed")], "id long, date date, holiday string")
    joined = {r.datetime_hour.day: r for r in enrich.joined_feature_table(hourly, weather.hourly_weather(readings), calendar).collect()}
    assert joined[3].temperature_c == 15.0 and joined[3].is_holiday == 1 and joined[3].holiday == "Day, observed"
    assert joined[4].temperature_c is None and joined[4].is_holiday == 0 and joined[4].holiday is None
    assert enrich.join_unaggregated(hourly, readings, calendar).count() == 3


def test_duplicates_and_nan(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 1.0), ("b", float("nan"))], "k string, x double")
    row = profiling.quality_summary(df, "t").first()
    assert (row.duplicate_members, row.duplicate_extras, row.missing_cells) == (3, 2, 1)
    q = profiling.describe_numeric(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double"), ["x"]).first()
    assert (q.p25, q.p50, q.p75) == (1.75, 2.5, 3.25)


def test_bins_and_histogram(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (5.1,), (80.0,)], "age double")
    lo, hi = profiling.fixed_width_bins(F.col("age"))
    assert [r.hi for r in df.select(hi.alias("hi")).collect()] == [None, 5.0, 10.0, 80.0]
    hist = {r.bin: r["count"] for r in profiling.histogram(df, "age").collect()}
    assert hist[30] == 1 and sum(hist.values()) == 4


def test_kernel_density_brute_force(spark):
    rng = np.random.default_rng(3)
    ages = np.round(rng.uniform(1, 80, 300), 1)
    df = spark.createDataFrame([(float(a),) for a in ages], "age double")
    got = sorted(profiling.kernel_density(df, "age").collect(), key=lambda r: r.point)
    n, s = len(ages), ages.std(ddof=1)
    h = s * n ** (-0.2)
    xs = np.linspace(ages.min(), ages.max(), 200)
    want = np.exp(-(((xs[:, None] - ages[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert np.allclose([r.density for r in got], want, rtol=1e-9)
    assert got[0].x == pytest.approx(ages.min()) and got[-1].x == pytest.approx(ages.max())


def test_factored_rollup_equals_fan_out(spark):
    ev = spark.createDataFrame(
        [(5, 0, dt.datetime(2012, 7, 4, 8, 5)), (3, 1, dt.datetime(2012, 7, 4, 8, 50)), (9, 0, dt.datetime(2012, 7, 4, 9, 1)),
         (1, 1, dt.datetime(2012, 7, 5, 10, 0))],
        "id long, rental_type_direct int, datetime timestamp_ntz",
    ).withColumn("datetime_hour", T.floor_hour("datetime")).withColumn("location_id", F.lit(1)).withColumn("user_id", F.lit(2))
    rd = spark.createDataFrame(
        [(20, dt.datetime(2012, 7, 4, 8), None, 10.0), (11, dt.datetime(2012, 7, 4, 8), "rain", None),
         (12, dt.datetime(2012, 7, 4, 8), "clear", 30.0), (13, dt.datetime(2012, 7, 5, 10), None, None)],
        "id long, datetime_hour timestamp_ntz, conditions string, temperature_c double",
    ).withColumns({"perceived_temperature_c": F.lit(None).cast("double"), "humidity": F.lit(1.0), "windspeed_kmh": F.lit(None).cast("double")})
    hol = spark.createDataFrame([(2, dt.date(2012, 7, 4), "River Day"), (1, dt.date(2012, 7, 4), "Fête, régionale")],
                                "id long, date date, holiday string")
    enriched = enrich.enrich_events(ev, rd, hol)
    fan = enrich.hourly_forecast_table(enriched)
    fact = enrich.hourly_forecast_from_sides(ev, rd, hol)
    assert sorted(fan.collect()) == sorted(fact.select(*fan.columns).collect())
    assert enrich.join_coverage(enriched).first() == enrich.join_coverage_from_sides(ev, rd, hol).first()
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[datetime_hour" in plan


def test_sketch_rollup_on_a_large_group(spark):
    t = dt.datetime(2012, 5, 1, 7, 10)
    users = spark.range(20000).select(
        F.col("id").alias("id"), F.lit(t).cast("timestamp_ntz").alias("datetime"),
        (F.col("id") % 5000).alias("user_id"), F.lit(7).cast("long").alias("location_id"),
        F.lit(0).alias("rental_type_direct"),
    )
    nulls = spark.createDataFrame([(99999, t, None, 7, 1)], users.schema)
    row = demand.hourly_by_location_approx(users.unionByName(nulls)).first()
    assert row.rental_count == 20001
    assert abs(row.approx_unique_users - 5001) <= 0.05 * 5001
