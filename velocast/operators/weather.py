"""Weather readings: parsing with quarantine, and the hourly rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions.numeric import nan_to_null
from velocast.functions.time import floor_hour, parse_timestamp
from velocast.sources.schemas import WEATHER_MEASURES

_PARSED = "_parsed_datetime"


def _with_parsed(raw: DataFrame) -> DataFrame:
    return raw.withColumn(_PARSED, parse_timestamp("datetime"))


def parse_weather(raw: DataFrame) -> DataFrame:
    """Typed readings whose time text parses; NaN measures become null; copies are kept.

    Columns: id, datetime, datetime_hour, the four measures and conditions as stored.
    """
    return _with_parsed(raw).where(F.col(_PARSED).isNotNull()).select(
        "id",
        F.col(_PARSED).alias("datetime"),
        floor_hour(_PARSED).alias("datetime_hour"),
        *[nan_to_null(m).alias(m) for m in WEATHER_MEASURES],
        "conditions",
    )


def quarantined_weather(raw: DataFrame) -> DataFrame:
    """Readings whose time text does not parse: their id and the raw text."""
    return (
        _with_parsed(raw)
        .where(F.col(_PARSED).isNull())
        .select("id", F.col("datetime").alias("raw_datetime"))
    )


def parse_counts(raw: DataFrame) -> DataFrame:
    """One row: readings kept and quarantined (their sum is the input row count)."""
    ok = parse_timestamp("datetime").isNotNull()
    return raw.agg(
        F.count_if(ok).alias("kept_readings"), F.count_if(~ok).alias("quarantined_readings")
    )


def hourly_weather(readings: DataFrame) -> DataFrame:
    """One row per hour with a reading: mean of each measure, conditions of the first reading.

    ``readings`` are parsed readings.  Means skip nulls (and NaN, already null).  "First" is
    the reading with the smallest id, and its conditions are kept as stored - even null.
    """
    return readings.groupBy("datetime_hour").agg(
        *[F.avg(m).alias(m) for m in WEATHER_MEASURES],
        F.min_by("conditions", "id").alias("conditions"),
    )


def conditions_value_counts(raw: DataFrame) -> DataFrame:
    """Frequency of each non-null conditions value, compared exactly, most frequent first.

    ``rank`` breaks ties by the value in code-point order (Spark compares strings by their
    UTF-8 bytes, which orders them by code point).  The grouped counts are tiny (one
    row per distinct value), so the global ranking window runs on a handful of rows.
    """
    counts = raw.where(F.col("conditions").isNotNull()).groupBy("conditions").agg(
        F.count(F.lit(1)).alias("count")
    )
    order = Window.orderBy(F.desc("count"), F.col("conditions"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))
