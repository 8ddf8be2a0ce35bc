"""Joins of hourly demand and raw events to weather and the holiday calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.time import FRIDAY_TO_SUNDAY, cyclical, floor_day, iso_weekday, season_of_month
from velocast.operators.broadcast import bounded_broadcast
from velocast.sources.schemas import WEATHER_MEASURES

WEATHER_COLUMNS = [*WEATHER_MEASURES, "conditions"]

DEMAND_COLUMNS = [
    "datetime_hour",
    "location_id",
    "rental_count",
    "direct_rentals",
    "registered_rentals",
    "unique_users",
]

FEATURE_COLUMNS = [
    *DEMAND_COLUMNS,
    *WEATHER_COLUMNS,
    "holiday",
    "is_holiday",
    "hour_sin",
    "hour_cos",
    "weekday_sin",
    "weekday_cos",
    "month_sin",
    "month_cos",
    "is_weekend",
    "season",
]


def holiday_features(holidays: DataFrame) -> DataFrame:
    """Calendar entries as join input: date, holiday name as stored, is_holiday = 1.

    Entries are not de-duplicated; a date with two names gives two rows.
    """
    return holidays.select("date", "holiday", F.lit(1).cast("int").alias("is_holiday"))


def join_weather(
    facts: DataFrame, weather: DataFrame, on: str = "datetime_hour", most: int | None = None
) -> DataFrame:
    """Left join on the hour bucket; an hour without weather gets nulls.

    The weather side is bounded by the number of hours in the time span, so it is
    broadcast after a size check and the fact side is never shuffled for this join.  If it is
    known how many rows it has at ``most``, they are not counted.
    """
    return facts.join(bounded_broadcast(weather, rows=most), on=on, how="left")


def join_holidays(facts: DataFrame, holidays: DataFrame, ts: str = "datetime_hour") -> DataFrame:
    """Left join on the calendar date of ``ts``; keeps the fan-out of repeated dates.

    ``holidays`` is ``holiday_features`` output.  Ordinary days get a null name and
    ``is_holiday`` 0.
    """
    return (
        facts.withColumn("date", floor_day(ts))
        .join(bounded_broadcast(holidays), on="date", how="left")
        .withColumn("is_holiday", F.coalesce(F.col("is_holiday"), F.lit(0)).cast("int"))
        .drop("date")
    )


def joined_feature_table(
    hourly: DataFrame, weather_hourly: DataFrame, holidays: DataFrame, readings: int | None = None
) -> DataFrame:
    """Hourly station demand with its hour's weather and its date's holiday entries.

    Weather is aggregated per hour before joining, so readings never multiply demand rows; the
    number of ``readings``, if known, bounds its hours.
    """
    joined = join_holidays(join_weather(hourly, weather_hourly, most=readings), holiday_features(holidays))
    return joined.select(*DEMAND_COLUMNS, *WEATHER_COLUMNS, "holiday", "is_holiday")


def add_time_features(df: DataFrame, ts: str = "datetime_hour", weekend_days=FRIDAY_TO_SUNDAY) -> DataFrame:
    """Cyclical hour/weekday/month encodings, a weekend flag and the season of ``ts``.

    Hour 0-23 has period 24, ISO weekday 1-7 period 7 and month 1-12 period 12.  The
    weekend is ``weekend_days`` in ISO numbering (default Friday to Sunday).
    """
    hour_sin, hour_cos = cyclical(F.hour(ts), 24)
    wd_sin, wd_cos = cyclical(iso_weekday(ts), 7)
    month_sin, month_cos = cyclical(F.month(ts), 12)
    return df.withColumns(
        {
            "hour_sin": hour_sin,
            "hour_cos": hour_cos,
            "weekday_sin": wd_sin,
            "weekday_cos": wd_cos,
            "month_sin": month_sin,
            "month_cos": month_cos,
            "is_weekend": iso_weekday(ts).isin(*weekend_days).cast("int"),
            "season": season_of_month(F.month(ts)),
        }
    )


def ml_ready(joined: DataFrame) -> DataFrame:
    """The 21-column model table: ``joined_feature_table`` plus time features."""
    return add_time_features(joined).select(*FEATURE_COLUMNS)


def join_unaggregated(hourly: DataFrame, readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Hourly demand joined to every individual reading of its hour (no weather rollup).

    Two readings in an hour give two rows.  ``is_holiday`` is 1 when a name matched.
    """
    per_reading = readings.select("datetime_hour", *WEATHER_COLUMNS)
    joined = join_holidays(join_weather(hourly, per_reading), holiday_features(holidays))
    return joined.select(
        *DEMAND_COLUMNS,
        *WEATHER_COLUMNS,
        "holiday",
        F.col("holiday").isNotNull().cast("int").alias("is_holiday"),
    )


ENRICHED_COLUMNS = [
    "id",
    "rental_type_direct",
    "datetime",
    "datetime_hour",
    "location_id",
    "user_id",
    "weather_id",
    *WEATHER_MEASURES,
    "conditions",
    "holiday",
    "is_holiday",
]


def enrich_events(events: DataFrame, readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every tagged event with each reading of its hour and each holiday of its date.

    ``events`` carry ``datetime_hour``; a side with no match contributes one row of nulls.
    Both sides are small dimensions, so events stay where they are (two broadcast joins).
    """
    per_reading = readings.select(
        "datetime_hour", F.col("id").alias("weather_id"), *WEATHER_COLUMNS
    )
    holiday_side = holidays.select("date", "holiday", F.col("id").alias("holiday_id"))
    joined = (
        events.join(bounded_broadcast(per_reading), on="datetime_hour", how="left")
        .withColumn("date", floor_day("datetime_hour"))
        .join(bounded_broadcast(holiday_side), on="date", how="left")
    )
    return joined.select(
        *ENRICHED_COLUMNS[:-1],
        F.col("holiday").isNotNull().cast("int").alias("is_holiday"),
        "holiday_id",
    )


def hourly_forecast_table(enriched: DataFrame) -> DataFrame:
    """Roll enriched events (fan-out included) up to one row per hour.

    Counts are of enriched rows.  ``conditions`` is the first non-null value in
    (event id, source, reading id) order and ``holiday`` the name of the smallest
    calendar id, both via ``min_by`` over non-null rows only.
    """
    order_key = F.struct("id", "rental_type_direct", "weather_id")
    return enriched.groupBy("datetime_hour").agg(
        F.count(F.lit(1)).alias("rental_count"),
        F.count_if(F.col("rental_type_direct") == 1).alias("direct_rentals"),
        F.count_if(F.col("rental_type_direct") == 0).alias("registered_rentals"),
        *[F.avg(m).alias(m) for m in WEATHER_MEASURES],
        F.min_by(F.col("conditions"), F.when(F.col("conditions").isNotNull(), order_key)).alias("conditions"),
        F.min_by(F.col("holiday"), F.when(F.col("holiday").isNotNull(), F.col("holiday_id"))).alias("holiday"),
        F.max("is_holiday").cast("int").alias("is_holiday"),
    )


def join_coverage(enriched: DataFrame) -> DataFrame:
    """One row: enriched rows, rows missing conditions or temperature, holiday and ordinary rows."""
    return enriched.agg(
        F.count(F.lit(1)).alias("enriched_rows"),
        F.count_if(F.col("conditions").isNull()).alias("missing_conditions"),
        F.count_if(F.col("temperature_c").isNull()).alias("missing_temperature"),
        F.count_if(F.col("is_holiday") == 1).alias("holiday_rows"),
        F.count_if(F.col("is_holiday") == 0).alias("ordinary_rows"),
    )


def _fan_out_sides(events: DataFrame, readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per event hour: event counts joined to that hour's reading stats and date's entries.

    The event side is one hash aggregation per hour (numeric buffers only); readings and
    calendar entries are aggregated on their own (small) sides and broadcast.
    """
    ev = events.groupBy("datetime_hour").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("rental_type_direct") == 1).alias("_n_direct")
    )
    rd = readings.groupBy("datetime_hour").agg(
        F.count(F.lit(1)).alias("_r"),
        F.count_if(F.col("conditions").isNull()).alias("_r_null_conditions"),
        F.count_if(F.col("temperature_c").isNull()).alias("_r_null_temperature"),
        *[F.avg(m).alias(m) for m in WEATHER_MEASURES],
        F.min_by(F.col("conditions"), F.when(F.col("conditions").isNotNull(), F.col("id"))).alias("conditions"),
    )
    hol = holidays.groupBy("date").agg(
        F.count(F.lit(1)).alias("_k"),
        F.count("holiday").alias("_k_named"),
        F.min_by(F.col("holiday"), F.when(F.col("holiday").isNotNull(), F.col("id"))).alias("holiday"),
    )
    return (
        ev.join(bounded_broadcast(rd), "datetime_hour", "left")
        .withColumn("date", floor_day("datetime_hour"))
        .join(bounded_broadcast(hol), "date", "left")
        .withColumns(
            {
                "_rows_per_event": F.greatest(F.coalesce(F.col("_r"), F.lit(0)), F.lit(1))
                * F.greatest(F.coalesce(F.col("_k"), F.lit(0)), F.lit(1)),
                "_entries": F.greatest(F.coalesce(F.col("_k"), F.lit(0)), F.lit(1)),
            }
        )
    )


def hourly_forecast_from_sides(events: DataFrame, readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """``hourly_forecast_table(enrich_events(...))`` without materializing the fan-out.

    Every event of an hour meets the same readings and every event of a date the same
    calendar entries, so the enriched rows of an hour are its events times its readings
    (at least one) times its date's entries (at least one).  Counts scale by that factor;
    means over the fan-out equal the means over the hour's readings; the first non-null
    conditions in (event id, source, reading id) order is that of the smallest-id reading
    with conditions; the holiday is the name of the smallest-id entry.  The fact side
    needs only a hash aggregation per hour.
    """
    s = _fan_out_sides(events, readings, holidays)
    factor = F.col("_rows_per_event")
    return s.select(
        "datetime_hour",
        (F.col("_n") * factor).cast("bigint").alias("rental_count"),
        (F.col("_n_direct") * factor).cast("bigint").alias("direct_rentals"),
        ((F.col("_n") - F.col("_n_direct")) * factor).cast("bigint").alias("registered_rentals"),
        *WEATHER_MEASURES,
        "conditions",
        "holiday",
        (F.coalesce(F.col("_k_named"), F.lit(0)) > 0).cast("int").alias("is_holiday"),
    )


def join_coverage_from_sides(events: DataFrame, readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """``join_coverage(enrich_events(...))`` computed per hour, without the fan-out."""
    s = _fan_out_sides(events, readings, holidays)
    has_reading = F.coalesce(F.col("_r"), F.lit(0)) > 0
    null_conditions = F.when(has_reading, F.col("_r_null_conditions")).otherwise(F.lit(1))
    null_temperature = F.when(has_reading, F.col("_r_null_temperature")).otherwise(F.lit(1))
    readings_per_event = F.greatest(F.coalesce(F.col("_r"), F.lit(0)), F.lit(1))
    total = F.sum(F.col("_n") * F.col("_rows_per_event"))
    holiday_rows = F.sum(F.col("_n") * readings_per_event * F.coalesce(F.col("_k_named"), F.lit(0)))
    return s.agg(
        F.coalesce(total, F.lit(0)).cast("bigint").alias("enriched_rows"),
        F.coalesce(F.sum(F.col("_n") * null_conditions * F.col("_entries")), F.lit(0)).cast("bigint").alias("missing_conditions"),
        F.coalesce(F.sum(F.col("_n") * null_temperature * F.col("_entries")), F.lit(0)).cast("bigint").alias("missing_temperature"),
        F.coalesce(holiday_rows, F.lit(0)).cast("bigint").alias("holiday_rows"),
        F.coalesce(total - holiday_rows, F.lit(0)).cast("bigint").alias("ordinary_rows"),
    )
