"""Dense hourly demand series and the calendar profiles built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.time import (
    SATURDAY_SUNDAY,
    WEEKDAY_NAMES,
    calendar_columns,
    floor_day,
    floor_hour,
    season_of_month,
    weekday_order,
)
from velocast.operators.broadcast import bounded_broadcast
from velocast.session import shared_dir

SERIES_NAMES = {"combined": "Combined", 1: "Direct", 0: "Registered"}


def series_hour_counts(events: DataFrame, flag: str = "rental_type_direct") -> DataFrame:
    """Events per (series, hour) for the combined series and each source, in one pass.

    A grouping-sets aggregation: partial counts combine map-side, so only
    (series, hour) rows are shuffled however many events there are.
    """
    hourly = events.select(floor_hour("datetime").alias("datetime"), F.col(flag).alias("_src"))
    counts = hourly.groupingSets([["datetime", "_src"], ["datetime"]], "datetime", "_src").agg(
        F.count(F.lit(1)).alias("rental_count"), F.grouping("_src").alias("_all")
    )
    name = (
        F.when(F.col("_all") == 1, F.lit(SERIES_NAMES["combined"]))
        .when(F.col("_src") == 1, F.lit(SERIES_NAMES[1]))
        .otherwise(F.lit(SERIES_NAMES[0]))
    )
    return counts.select(name.alias("series"), "datetime", "rental_count")


def hour_spine(counts: DataFrame) -> DataFrame:
    """Every hour from each series' first to last hour, inclusive.

    Days are generated first and hours exploded from them, so a stray far-off timestamp
    only makes a longer (still small) list of days rather than one giant array.
    """
    bounds = counts.groupBy("series").agg(F.min("datetime").alias("lo"), F.max("datetime").alias("hi"))
    days = bounds.select(
        "series", "lo", "hi",
        F.explode(F.sequence(floor_day("lo"), floor_day("hi"))).alias("day"),
    )
    hours = days.select(
        "series", "lo", "hi", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")
    ).withColumn("datetime", F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("h")))
    return hours.where((F.col("datetime") >= F.col("lo")) & (F.col("datetime") <= F.col("hi"))).select("series", "datetime")


def dense_hourly_series(events: DataFrame, weekend_days=SATURDAY_SUNDAY) -> DataFrame:
    """Hourly event counts with zero-filled empty hours, per series, plus calendar columns.

    Output: series, datetime, rental_count, year, month, day, hour, weekday, week,
    is_weekend.  Both join sides are bounded by the time span, not by the event count.
    The events are counted once, at the call; the small table of counts is kept in the
    shared folder and feeds both the list of hours and the join.
    """
    shared_dir(events.sparkSession)
    counts = series_hour_counts(events).checkpoint()
    spine = hour_spine(counts)
    dense = spine.join(counts, ["series", "datetime"], "left").select(
        "series", "datetime", F.coalesce(F.col("rental_count"), F.lit(0)).cast("bigint").alias("rental_count")
    )
    cal = calendar_columns("datetime", weekend_days)
    return dense.select("series", "datetime", "rental_count", *[v.alias(k) for k, v in cal.items()])


def mean_by(dense: DataFrame, *keys: str) -> DataFrame:
    """Mean hourly count per series and calendar key(s), empty hours included."""
    return dense.groupBy("series", *keys).agg(F.avg("rental_count").alias("mean_rental_count"))


def demand_by_weekday(dense: DataFrame) -> DataFrame:
    """Mean hourly count per series and weekday, with ``weekday_order`` Monday = 1."""
    return mean_by(dense, "weekday").select(
        "series", "weekday", weekday_order("weekday").alias("weekday_order"), "mean_rental_count"
    )


def demand_by_season(dense: DataFrame) -> DataFrame:
    """Mean hourly count per series and season."""
    return mean_by(dense.withColumn("season", season_of_month("month")), "season")


def daily_totals(dense: DataFrame) -> DataFrame:
    """Total count per series and calendar date; dates with no events give 0."""
    return dense.groupBy("series", floor_day("datetime").alias("date")).agg(
        F.sum("rental_count").cast("bigint").alias("daily_total")
    )


def weekday_hour_pivot(dense: DataFrame) -> DataFrame:
    """Seven rows per series (Monday first) with columns hour_0 ... hour_23 of mean counts."""
    # One grouped aggregation with a conditional mean per hour (a pivot with known values).
    pivot = dense.groupBy("series", "weekday").agg(
        *[F.avg(F.when(F.col("hour") == h, F.col("rental_count"))).alias(str(h)) for h in range(24)]
    )
    grid = dense.select("series").distinct().select(
        "series", F.explode(F.array(*[F.lit(n) for n in WEEKDAY_NAMES])).alias("weekday")
    )
    return grid.join(bounded_broadcast(pivot), ["series", "weekday"], "left").select(
        "series",
        "weekday",
        weekday_order("weekday").alias("weekday_order"),
        *[F.col(str(h)).cast("double").alias(f"hour_{h}") for h in range(24)],
    )


def source_share(events: DataFrame, flag: str = "rental_type_direct") -> DataFrame:
    """Events per source, the overall total and each source's percentage of it."""
    counts = events.groupBy(F.col(flag).alias("_src")).agg(F.count(F.lit(1)).alias("rental_count"))
    wide = counts.agg(
        F.sum(F.when(F.col("_src") == 1, F.col("rental_count"))).alias("d"),
        F.sum(F.when(F.col("_src") == 0, F.col("rental_count"))).alias("r"),
    )
    total = F.coalesce(F.col("d"), F.lit(0)) + F.coalesce(F.col("r"), F.lit(0))
    rows = F.array(
        F.struct(F.lit(SERIES_NAMES[1]).alias("source"), F.coalesce(F.col("d"), F.lit(0)).alias("rental_count")),
        F.struct(F.lit(SERIES_NAMES[0]).alias("source"), F.coalesce(F.col("r"), F.lit(0)).alias("rental_count")),
    )
    return wide.select(F.explode(rows).alias("s"), total.alias("total_count")).select(
        "s.source",
        F.col("s.rental_count").cast("bigint").alias("rental_count"),
        F.col("total_count").cast("bigint").alias("total_count"),
        F.try_divide(F.lit(100.0) * F.col("s.rental_count"), F.col("total_count")).alias("share_pct"),
    )


def with_calendar(events: DataFrame, weekend_days=SATURDAY_SUNDAY) -> DataFrame:
    """Events with year, month, day, hour, weekday, ISO week and a weekend flag."""
    cal = calendar_columns("datetime", weekend_days)
    return events.withColumns(cal)


def holiday_hour_profile(dense: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean hourly count per series and hour of day, on holidays and on all other days.

    ``calendar`` has a ``date`` column; a date with several entries counts once.
    """
    days = calendar.select(F.col("date").alias("_holiday")).distinct()
    joined = dense.join(bounded_broadcast(days), F.col("datetime").cast("date") == F.col("_holiday"), "left")
    return joined.groupBy("series", F.col("_holiday").isNotNull().cast("int").alias("is_holiday"), "hour").agg(
        F.count("*").alias("observed_hours"), F.avg("rental_count").alias("mean_rental_count")
    )


def demand_by_conditions(dense: DataFrame, hourly: DataFrame) -> DataFrame:
    """Mean hourly count per series and sky conditions, ignoring case and surrounding space.

    ``hourly`` has one row per ``datetime_hour``.  Hours without a reading, or with null or
    blank conditions, form the null group.
    """
    text = F.lower(F.regexp_replace("conditions", r"^\s+|\s+$", ""))
    sky = hourly.select(F.col("datetime_hour").alias("_hour"), F.nullif(text, F.lit("")).alias("conditions"))
    joined = dense.join(bounded_broadcast(sky), F.col("datetime") == F.col("_hour"), "left")
    return joined.groupBy("series", "conditions").agg(
        F.count("*").alias("observed_hours"), F.avg("rental_count").alias("mean_rental_count")
    )
