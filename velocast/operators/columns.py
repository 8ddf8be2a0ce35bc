"""Column selection, presence flags and row ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def select_features(df: DataFrame, key: str, features: Sequence[str], label: str) -> DataFrame:
    """Keep the key, the listed features and the label, in that order."""
    return df.select(key, *features, label)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, failing on an unknown name (Spark's ``drop`` ignores it silently)."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise KeyError(f"unknown columns {unknown}; available {df.columns}")
    return df.drop(*columns)


def select_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Keep the numeric columns (integral and floating), in schema order."""
    return df.select(
        *[f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
    )


def presence_flag(c: str) -> F.Column:
    """1 where the value is present (not null, not NaN for floating values), else 0."""
    col = F.col(c)
    nan = F.typeof(col).isin("float", "double") & (col.cast("string") == "NaN")
    return F.when(col.isNull() | nan, 0).otherwise(1)


def fill_missing(df: DataFrame, columns: Sequence[str], value) -> DataFrame:
    """Replace null in ``columns`` with a constant (``coalesce``, type kept)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)) for c in columns})


def sort_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending sort by the keys (a range-partitioned global sort; only on request)."""
    return df.orderBy(*keys)


def category_position(c: str, order: Sequence[str]) -> F.Column:
    """1-based position of the value in a given category order; null when not listed."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(c))
    return F.when(pos > 0, pos.cast("int"))


def order_by_category(df: DataFrame, c: str, order: Sequence[str]) -> DataFrame:
    """Rows ordered by a category list (unlisted values last)."""
    return df.orderBy(F.coalesce(category_position(c, order), F.lit(len(order) + 1)), c)


def reindex_categories(df: DataFrame, c: str, order: Sequence[str]) -> DataFrame:
    """One row per listed category, in order, with nulls for categories absent in ``df``.

    ``df`` holds at most one row per category (e.g. a grouped profile).
    """
    spark = df.sparkSession
    cats = spark.createDataFrame([(v, i + 1) for i, v in enumerate(order)], f"{c} string, _pos int")
    return cats.join(F.broadcast(df), c, "left").orderBy("_pos").drop("_pos")


def preview_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key`` (a top-k: each task keeps only n rows)."""
    return df.orderBy(key).limit(n)
