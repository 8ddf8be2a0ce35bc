"""Rows dealt by key: the partitions follow the number of rows, not only the session's setting."""

import datetime as dt

from pyspark.sql import functions as F

from velocast.operators import dealing, demand, profiling
from velocast.plans import forecast

EVENTS = "datetime timestamp_ntz, location_id long, user_id long, rental_type_direct int"


def _dealt(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]


def test_partitions_grow_with_the_rows(spark):
    rows = spark.range(1000).withColumn("key", F.col("id") % 100)
    dealt = dealing.deal_by_keys(rows, 1000, "key", rows_per_task=40).withColumn("part", F.spark_partition_id())
    assert dealt.rdd.getNumPartitions() == 25
    assert dealt.count() == 1000
    assert dealt.groupBy("key").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0
    assert dealing.deal_by_keys(rows, 0, "key").rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rollup_bounds_the_events_of_a_task(spark, monkeypatch):
    monkeypatch.setattr(dealing.deal_by_keys, "__kwdefaults__", {"rows_per_task": 20})
    at = dt.datetime(2012, 1, 1, 8, 30)
    events = spark.createDataFrame([(at, i % 3 or None, i % 50 or None, i % 2) for i in range(600)], EVENTS)
    hourly = demand.hourly_by_location(events)
    shuffles = _dealt(hourly)
    assert len(shuffles) == 2 and all(", 30)" in shuffle for shuffle in shuffles)
    got = {r.location_id: (r.rental_count, r.direct_rentals, r.unique_users) for r in hourly.collect()}
    assert got == {None: (200, 100, 50), 1: (200, 100, 50), 2: (200, 100, 50)}


def test_station_hours_bound_the_hours_of_a_task(spark, monkeypatch):
    monkeypatch.setattr(dealing.deal_by_keys, "__kwdefaults__", {"rows_per_task": 100})
    counts = spark.createDataFrame(
        [(s, dt.datetime(2012, 1, 1, 8), 2) for s in range(4)], "location_id long, datetime_hour timestamp_ntz, rentals long"
    )
    hours = forecast.station_hours(counts, dt.date(2012, 1, 1), dt.date(2012, 1, 3))
    (shuffle,) = _dealt(hours)
    # 4 stations, 30 days of 24 hours
    assert ", 29)" in shuffle
    assert hours.count() == 4 * 48 and hours.agg(F.sum("rentals")).first()[0] == 8


def test_quality_summary_bounds_the_rows_of_a_task(spark, monkeypatch):
    monkeypatch.setattr(dealing.deal_by_keys, "__kwdefaults__", {"rows_per_task": 20})
    rows = [(i, i / 7, None) for i in range(300)] + [(-1, 0.0, "a"), (-1, -0.0, "a")] * 100 + [(-2, float("nan"), None)] * 100
    summary = profiling.quality_summary(spark.createDataFrame(rows, "id long, measure double, note string"), "t")
    (shuffle,) = _dealt(summary)
    assert ", 30)" in shuffle
    # no further shuffle into a fixed number of partitions
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert summary.first()[1:] == (600, 3, 500, 300, 298)
