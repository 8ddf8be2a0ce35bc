"""CSV export of the model table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from velocast.operators.enrich import FEATURE_COLUMNS
from velocast.plans import features
from velocast.session import scratch_path

_TYPES = {
    "datetime_hour": TimestampNTZType(),
    "location_id": LongType(),
    "rental_count": LongType(),
    "direct_rentals": LongType(),
    "registered_rentals": LongType(),
    "unique_users": LongType(),
    "conditions": StringType(),
    "holiday": StringType(),
    "is_holiday": IntegerType(),
    "is_weekend": IntegerType(),
    "season": StringType(),
}

# The 21-column model table schema, in column order.
ML_READY_SCHEMA = StructType([StructField(c, _TYPES.get(c, DoubleType())) for c in FEATURE_COLUMNS])

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder: quoted text round-trips commas, quotes, line breaks and
    non-ASCII; null is written as the marker ``\\N``, a text that begins with a backslash gets
    a second one in front, and the empty string is a quoted empty field, so all stay distinct."""
    marked = {c: F.regexp_replace(c, r"^\\", r"\\\\") for c in _text_columns(df.schema)}
    df.withColumns(marked).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with its declared schema."""
    rows = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return rows.withColumns({c: F.regexp_replace(c, r"^\\\\", r"\\") for c in _text_columns(schema)})


def _text_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, StringType)]


def feature_csv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the model table as a headed CSV folder and return the rows read back."""
    table = features.ml_ready_dataset(spark, data_dir, report=False)
    target = path or scratch_path(spark, "feature_csv_export")
    write_csv(table, target)
    return read_csv_back(spark, target, ML_READY_SCHEMA)
