"""The demand exploration jobs: dense hourly series, calendar profiles and enrichment."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators import demand, enrich, patterns, profiling, weather
from velocast.plans import ingest
from velocast.session import tables_root
from velocast.sources.readers import read_input
from velocast.sources.tables import write_and_reload

log = logging.getLogger("velocast")

FORECAST_CORRELATION_COLUMNS = [
    "rental_count",
    "direct_rentals",
    "registered_rentals",
    "temperature_c",
    "perceived_temperature_c",
    "humidity",
    "windspeed_kmh",
    "is_holiday",
]


def dense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined, Direct and Registered hourly counts with zero hours and calendar columns."""
    return patterns.dense_hourly_series(ingest.tagged_rentals(spark, data_dir))


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hourly counts per series (Combined, Direct, Registered) with zero hours and calendar columns."""
    return dense_series(spark, data_dir)


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and percentage share per source, with the overall total."""
    return patterns.source_share(ingest.tagged_rentals(spark, data_dir))


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly rentals per series and hour of day, empty hours included."""
    return patterns.mean_by(dense_series(spark, data_dir), "hour")


def holiday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly rentals per series and hour of day, on holidays against ordinary days."""
    return patterns.holiday_hour_profile(dense_series(spark, data_dir), ingest.holidays(spark, data_dir))


def demand_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly rentals per series under each reported sky condition."""
    hourly = weather.hourly_weather(ingest.weather_readings(spark, data_dir))
    return patterns.demand_by_conditions(dense_series(spark, data_dir), hourly)


def demand_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly rentals per series and weekday, Monday first."""
    return patterns.demand_by_weekday(dense_series(spark, data_dir))


def demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly rentals per series and calendar month, years pooled."""
    return patterns.mean_by(dense_series(spark, data_dir), "month")


def demand_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly rentals per series and season."""
    return patterns.demand_by_season(dense_series(spark, data_dir))


def demand_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly rentals per series, year and month, to compare years."""
    return patterns.mean_by(dense_series(spark, data_dir), "year", "month")


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per series and calendar date; days without rentals give 0."""
    return patterns.daily_totals(dense_series(spark, data_dir))


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday x hour-of-day matrix of mean hourly rentals, seven rows per series."""
    return patterns.weekday_hour_pivot(dense_series(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rental event with its calendar columns (weekend = Saturday and Sunday)."""
    events = patterns.with_calendar(ingest.tagged_rentals(spark, data_dir))
    return events.select(
        "id", "rental_type_direct", "datetime", "year", "month", "day", "hour", "weekday", "week", "is_weekend"
    )


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with every reading of their hour and every holiday of their date (+holiday_id)."""
    events = demand.with_hour(ingest.tagged_rentals(spark, data_dir))
    return enrich.enrich_events(events, ingest.weather_readings(spark, data_dir), ingest.holidays(spark, data_dir))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rental with each weather reading of its hour and each holiday of its date."""
    return enriched_events(spark, data_dir).select(*enrich.ENRICHED_COLUMNS)


def _sides(spark: SparkSession, data_dir: str):
    events = demand.with_hour(ingest.tagged_rentals(spark, data_dir))
    return events, ingest.weather_readings(spark, data_dir), ingest.holidays(spark, data_dir)


def hourly_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched events rolled up per hour, computed per hour without the event fan-out."""
    return enrich.hourly_forecast_from_sides(*_sides(spark, data_dir))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage counts of the enriched events, computed per hour without the fan-out."""
    return enrich.join_coverage_from_sides(*_sides(spark, data_dir))


def join_unaggregated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly station demand joined to every individual reading of its hour, then to holidays."""
    hourly = demand.hourly_by_location(ingest.tagged_rentals(spark, data_dir))
    return enrich.join_unaggregated(hourly, ingest.weather_readings(spark, data_dir), ingest.holidays(spark, data_dir))


def conditions_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and rank of every reported weather conditions value, compared exactly."""
    return weather.conditions_value_counts(read_input(spark, data_dir, "weather"))


def hourly_forecast_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between the demand, weather and holiday columns of the hourly roll-up."""
    return profiling.correlation_matrix(hourly_forecast_table(spark, data_dir), FORECAST_CORRELATION_COLUMNS)


def holiday_demand(forecast: DataFrame) -> DataFrame:
    """Demand per named holiday, year and hour of day, from the hourly forecast table."""
    return (
        forecast.where(F.col("holiday").isNotNull())
        .groupBy("holiday", F.year("datetime_hour").alias("year"), F.hour("datetime_hour").alias("hour"))
        .agg(F.sum("rental_count").cast("bigint").alias("rental_count"), F.count(F.lit(1)).alias("observed_hours"))
    )


def holiday_demand_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand on each named holiday per year and hour of day."""
    return holiday_demand(hourly_forecast_table(spark, data_dir))


def demand_exploration_report(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The whole exploration job; writes every result table and returns their inventory.

    Profiles both logs, builds the dense series once (written, so every profile reads the
    small table instead of re-aggregating events), derives all demand profiles, enriches
    events with weather and holidays and rolls them up hourly.  Returns one row per table
    written: its name, row count and location.
    """
    root = f"{output_root or tables_root(spark)}/demand_exploration"
    events = ingest.tagged_rentals(spark, data_dir)
    results: list[tuple[str, int, str]] = []

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{root}/{name}"
        written = write_and_reload(df, path)
        results.append((name, written.count(), path))
        return written

    save("quality", profiling.quality_summary(read_input(spark, data_dir, "direct_rentals"), "direct_rentals")
         .unionByName(profiling.quality_summary(read_input(spark, data_dir, "registered_rentals"), "registered_rentals")))
    save("source_share", patterns.source_share(events))
    dense = save("hourly_resample", patterns.dense_hourly_series(events))
    save("demand_by_hour", patterns.mean_by(dense, "hour"))
    save("demand_by_weekday", patterns.demand_by_weekday(dense))
    save("demand_by_month", patterns.mean_by(dense, "month"))
    save("demand_by_season", patterns.demand_by_season(dense))
    save("demand_by_year_month", patterns.mean_by(dense, "year", "month"))
    save("daily_totals", patterns.daily_totals(dense))
    save("weekday_hour_pivot", patterns.weekday_hour_pivot(dense))
    sides = (demand.with_hour(events), ingest.weather_readings(spark, data_dir), ingest.holidays(spark, data_dir))
    save("join_coverage", enrich.join_coverage_from_sides(*sides))
    forecast = save("hourly_forecast_table", enrich.hourly_forecast_from_sides(*sides))
    save("conditions_value_counts", weather.conditions_value_counts(read_input(spark, data_dir, "weather")))
    save("hourly_forecast_correlations", profiling.correlation_matrix(forecast, FORECAST_CORRELATION_COLUMNS))
    save("holiday_demand_by_year", holiday_demand(forecast))
    for name, rows, path in results:
        log.info("exploration table %s: %d rows at %s", name, rows, path)
    return spark.createDataFrame(results, "table_name string, row_count bigint, path string")
