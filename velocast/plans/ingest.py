"""Validated ingestion of the raw input tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from velocast.operators import demand, weather
from velocast.operators.enrich import holiday_features as project_holidays
from velocast.session import tables_root
from velocast.sources.readers import InvalidRows, read_csv, read_input
from velocast.sources.schemas import INPUTS
from velocast.sources.tables import write_table

log = logging.getLogger("velocast")

RENTAL_LOGS = {"direct_rentals": True, "registered_rentals": False}


def tagged_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rental logs read with their declared schema and tagged by source (lazy)."""
    return demand.union_sources(
        read_input(spark, data_dir, "direct_rentals"), read_input(spark, data_dir, "registered_rentals")
    )


def rentals_report(events: DataFrame) -> DataFrame:
    """Per source: rows, nulls per column and repeated rows (beyond the first copy).

    One pass: rows are grouped by source and full contents (map-side combined), then the
    groups are summed per source.
    """
    cols = ["id", "datetime", "user_id", "location_id"]
    groups = events.groupBy("rental_type_direct", *cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy("rental_type_direct").agg(
        F.sum("_n").alias("row_count"),
        *[F.sum(F.when(F.col(c).isNull(), F.col("_n")).otherwise(0)).alias(f"null_{c}") for c in cols],
        F.sum(F.col("_n") - 1).alias("repeated_rows"),
    )


def rentals_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rental logs as one validated event table with hour buckets.

    Fails naming the table when a schema differs from the declared one (checked from the
    file footers) or when an id or datetime is null; logs row, null and repeated-row
    counts per source.  Columns: id, datetime, datetime_hour, user_id, location_id,
    rental_type_direct.
    """
    events = tagged_rentals(spark, data_dir)
    report = rentals_report(events).collect()
    for row in report:
        name = "direct_rentals" if row["rental_type_direct"] == 1 else "registered_rentals"
        log.info("ingest %s: %s", name, row.asDict())
        if row["null_id"] or row["null_datetime"]:
            raise InvalidRows(
                f"table {name!r}: {row['null_id']} null id and {row['null_datetime']} null datetime values"
            )
    return demand.with_hour(events).select(
        "id", "datetime", "datetime_hour", "user_id", "location_id", "rental_type_direct"
    )


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed weather readings (unparseable time text left out), lazy."""
    return weather.parse_weather(read_input(spark, data_dir, "weather"))


def weather_ingest(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed weather readings; unparseable ones are written to ``quarantine_path``."""
    readings, _ = quarantine_weather(read_input(spark, data_dir, "weather"), quarantine_path)
    return readings


def quarantine_weather(raw: DataFrame, quarantine_path: str | None = None) -> tuple[DataFrame, int]:
    """Parse raw readings and set aside those without a valid time; return the others and their number.

    Logs kept and quarantined counts.  The quarantine table holds id and the raw text.
    """
    counts = weather.parse_counts(raw).first()
    log.info("weather ingest: %s", counts.asDict())
    path = quarantine_path or f"{tables_root(raw.sparkSession)}/weather_quarantine"
    write_table(weather.quarantined_weather(raw), path)
    return weather.parse_weather(raw), counts["kept_readings"]


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holiday calendar with its declared schema."""
    return read_input(spark, data_dir, "holidays")


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar entries projected to date, holiday and is_holiday = 1."""
    return project_holidays(holidays(spark, data_dir))


def read_input_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input table from a headed CSV file or folder with its declared schema.

    Rental times (``yyyy-MM-dd HH:mm:ss`` plus any fraction) and calendar dates
    (``yyyy-MM-dd``) are read as text and parsed strictly: an invalid one fails the job
    rather than becoming null.  Weather keeps its raw time text so the weather ingest can
    quarantine unparseable readings.  Rental logs hold no free text, so their files are split.
    """
    declared = INPUTS[name]
    text_fields = {"datetime", "date"}
    as_text = StructType(
        [StructField(f.name, StringType()) if f.name in text_fields else f for f in declared.fields]
    )
    raw = read_csv(spark, path, schema=as_text, line_breaks=name not in RENTAL_LOGS)
    if name in RENTAL_LOGS:
        layout = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
        raw = raw.withColumn("datetime", _strict("datetime", layout, "timestamp_ntz", name))
    elif name == "holidays":
        raw = raw.withColumn("date", _strict("date", r"^\d{4}-\d{2}-\d{2}$", "date", name))
    return raw.select(*[f.name for f in declared.fields])


# A rental's line has a time of 19 characters, three commas, an id and a line end at least.
_RENTAL_LINE_BYTES = 24


def most_csv_rentals(spark: SparkSession, paths: list[str]) -> int | None:
    """The most rentals that CSV files of their size can hold; None if any may be compressed.

    Only the sizes of the files are looked up: counting their lines would read them once more.
    """
    files = spark.read.format("binaryFile").load(paths)
    found = files.agg(F.sum("length").alias("bytes"), F.bool_and(F.col("path").endswith(".csv")).alias("plain")).first()
    return found["bytes"] // _RENTAL_LINE_BYTES if found["plain"] else None


def _strict(column: str, layout: str, kind: str, table: str) -> Column:
    """Text as ``kind``; fails the job on text of another layout or an impossible date."""
    text = F.col(column)
    parsed = F.when(text.rlike(layout), text.try_cast(kind))
    message = F.concat(F.lit(f"table '{table}': invalid {column} "), text)
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message).cast(kind)).otherwise(parsed)
