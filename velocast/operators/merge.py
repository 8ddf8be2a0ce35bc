"""Replacing groups of rows in a written table (incremental maintenance)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.time import month_key
from velocast.sources.tables import is_sharded, read_table, write_and_reload, write_shards


def touched_groups(rows: DataFrame, hour: str = "datetime_hour", location: str = "location_id") -> DataFrame:
    """Distinct (hour, station) keys of ``rows`` as ``_k_hour`` and ``_k_loc``."""
    return rows.select(F.col(hour).alias("_k_hour"), F.col(location).alias("_k_loc")).distinct()


def matches(left: DataFrame, keys: DataFrame, hour: str = "datetime_hour", location: str = "location_id") -> F.Column:
    """Null-safe (hour, station) equality, so a null station matches its own group."""
    return (left[hour] == keys["_k_hour"]) & left[location].eqNullSafe(keys["_k_loc"])


def touched_months(touched: DataFrame) -> dict[str, int]:
    """The ``yyyy-MM`` months of the touched hours, each with its number of touched groups."""
    months = touched.groupBy(month_key("_k_hour").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    return {r["d"]: r["n"] for r in months.collect()}


def replace_groups(
    spark: SparkSession, path: str, current: DataFrame, touched: DataFrame, recomputed: DataFrame, months: list[str]
) -> DataFrame:
    """Commit the table with the ``touched`` (hour, station) groups replaced by ``recomputed``.

    ``current`` is the table's newest version, ``touched`` a small (broadcast) key table and
    ``months`` are the months of its hours.
    For a table sharded by month only the touched months are read (a partition filter) and get
    new shard versions, so the cost follows the change; an unsharded table gets a whole new
    version.  Returns the newest rows of the table.
    """
    if is_sharded(spark, path):
        in_months = read_table(spark, path, shards=months)
        kept = in_months.join(touched, matches(in_months, touched), "left_anti")
        write_shards(kept.unionByName(recomputed), path, month_key("datetime_hour"))
        return read_table(spark, path)
    kept = current.join(touched, matches(current, touched), "left_anti")
    return write_and_reload(kept.unionByName(recomputed), path)
