"""Declared schemas of the raw inputs.

Reading with a declared schema costs no inference scan and turns a silent type drift in an
upstream export into a clear failure that names the table.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One row per rental event; both rental logs share it.
RENTALS = StructType(
    [
        StructField("id", LongType()),
        StructField("datetime", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("location_id", LongType()),
    ]
)

# Raw weather readings; the time is logged text and is parsed by the weather ingest.
WEATHER_RAW = StructType(
    [
        StructField("id", LongType()),
        StructField("datetime", StringType()),
        StructField("conditions", StringType()),
        StructField("temperature_c", DoubleType()),
        StructField("perceived_temperature_c", DoubleType()),
        StructField("humidity", DoubleType()),
        StructField("windspeed_kmh", DoubleType()),
    ]
)

HOLIDAYS = StructType(
    [
        StructField("id", LongType()),
        StructField("date", DateType()),
        StructField("holiday", StringType()),
    ]
)

PASSENGERS = StructType(
    [
        StructField("passenger_id", LongType()),
        StructField("sex", LongType()),
        StructField("age", DoubleType()),
        StructField("family_size", LongType()),
        StructField("fare", DoubleType()),
        StructField("first_class", LongType()),
        StructField("second_class", LongType()),
        StructField("third_class", LongType()),
        StructField("survived", LongType()),
    ]
)

WEATHER_MEASURES = ["temperature_c", "perceived_temperature_c", "humidity", "windspeed_kmh"]

# Input tables of the jobs, by the name of their file in a data folder.
INPUTS = {
    "registered_rentals": RENTALS,
    "direct_rentals": RENTALS,
    "weather": WEATHER_RAW,
    "holidays": HOLIDAYS,
    "passengers": PASSENGERS,
}
