"""Calendar and weather profiles of small logs, worked out by hand."""

import datetime as dt

from velocast.operators import patterns


def _events(spark):
    day = dt.datetime(2011, 5, 2)
    rows = [(day.replace(hour=8, minute=5), 1), (day.replace(hour=8, minute=50), 0), (day.replace(hour=10), 1)]
    rows.append((dt.datetime(2011, 5, 3, 8), 1))
    return spark.createDataFrame(rows, "datetime timestamp_ntz, rental_type_direct int")


def _rows(df, *keys):
    return {tuple(r[k] for k in keys): (r.observed_hours, r.mean_rental_count) for r in df.collect()}


def test_holiday_hours(spark):
    calendar = spark.createDataFrame([(dt.date(2011, 5, 2), "a"), (dt.date(2011, 5, 2), "b")], "date date, holiday string")
    found = _rows(patterns.holiday_hour_profile(patterns.dense_hourly_series(_events(spark)), calendar), "series", "is_holiday", "hour")
    assert found["Combined", 1, 8] == (1, 2.0) and found["Combined", 1, 9] == (1, 0.0)
    assert found["Combined", 0, 8] == (1, 1.0)
    assert found["Registered", 1, 8] == (1, 1.0) and ("Registered", 1, 9) not in found


def test_conditions_ignore_case_and_space(spark):
    hours = [(8, "Clear"), (9, " clear "), (10, "  ")]
    weather = spark.createDataFrame([(dt.datetime(2011, 5, 2, h), c) for h, c in hours], "datetime_hour timestamp_ntz, conditions string")
    found = _rows(patterns.demand_by_conditions(patterns.dense_hourly_series(_events(spark)), weather), "series", "conditions")
    assert found["Combined", "clear"] == (2, 1.0)
    assert found["Combined", None] == (23, 2 / 23)


def test_each_log_is_read_once(spark, sf0001):
    """The result's plan starts from the kept counts and reads no log again."""
    from velocast.plans import exploration

    plan = exploration.weekday_hour_pivot(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "registered_rentals" not in plan and "FileScan" not in plan
