"""Validated readers for the input tables (Parquet and headed CSV)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velocast.sources.schemas import INPUTS


class SchemaMismatch(ValueError):
    """A table's columns or types differ from its declared schema."""


class InvalidRows(ValueError):
    """A table holds rows that break a rule the job cannot work around (e.g. a null id)."""


def table_path(data_dir: str, name: str) -> str:
    """Location of the input table ``name`` in a data folder: one Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: StructType, name: str) -> DataFrame:
    """Fail naming ``name`` unless ``df`` has exactly the declared column names and types.

    Nullability is not compared: files rarely record it faithfully.  The result keeps the
    declared column order.
    """
    found = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    wanted = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if sorted(found) != sorted(wanted):
        raise SchemaMismatch(f"table {name!r}: expected columns {wanted}, found {found}")
    return df.select(*[f.name for f in declared.fields])


def read_parquet(spark: SparkSession, path: str, declared: StructType, name: str) -> DataFrame:
    """Read a Parquet table and check it against its declared schema (footer only, no scan)."""
    return check_schema(spark.read.parquet(path), declared, name)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables from a data folder, validated against its schema."""
    return read_parquet(spark, table_path(data_dir, name), INPUTS[name], name)


# Two code points that never occur in text: tells an empty field (null) from a quoted one ("").
_NO_VALUE = "\ufffe\uffff"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer: bool = False,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a headed CSV file or folder.

    An empty field is null and a quoted empty one is empty text.  Quoted fields may hold
    separators and quotes, and also line breaks unless ``line_breaks`` is False, which lets
    many tasks share one large file.  With a ``schema`` no inference pass is made and a field
    that doesn't fit its type fails the job.  ``infer=True`` asks Spark to guess types, which
    costs an extra scan.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", line_breaks)
        .option("lineSep", "\n")
        .option("nullValue", _NO_VALUE)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False).option("mode", "FAILFAST")
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def require_present(df: DataFrame, columns: list[str], name: str) -> None:
    """Fail naming the table when any of ``columns`` holds a null (one aggregation pass)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = {c: counts[c] for c in columns if counts[c]}
    if bad:
        raise InvalidRows(f"table {name!r}: null values in required columns {bad}")
