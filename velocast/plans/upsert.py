"""Incremental update of the written model table with newly arrived rentals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from velocast.functions.time import floor_hour
from velocast.operators.broadcast import bounded_broadcast
from velocast.operators.merge import matches, replace_groups, touched_groups, touched_months
from velocast.plans.features import build_ml_ready
from velocast.session import scratch_path
from velocast.sources.tables import read_table


def upsert_feature_table(
    spark: SparkSession,
    table_path: str,
    history: DataFrame,
    arrived: DataFrame,
    readings: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Replace every (hour, station) that ``arrived`` touches; keep all other rows as written.

    ``history`` is every tagged event so far (the arrived ones included); touched groups are
    recomputed from it in full, so late rentals for old hours are merged correctly.  Only the
    time range of the touched hours is read from history (a pushed-down filter).  The result
    is committed as a new version: a stop part-way leaves the previous version in force and
    a re-run produces the same table.  A table sharded by month (``write_table(...,
    shard=month_key("datetime_hour"))``) gets new versions only for the months touched, so a
    merge rewrites those months and nothing else; an unsharded table is rewritten whole.
    """
    # Several steps need the touched groups: written once, they are not found anew from all arrivals.
    arrivals = Observation()
    counted = arrived.observe(arrivals, F.count(F.lit(1)).alias("rows"))
    touched = touched_groups(counted.withColumn("datetime_hour", floor_hour("datetime")))
    touched_path = scratch_path(spark, "touched_groups")
    touched.write.parquet(touched_path)
    touched = spark.read.schema(touched.schema).parquet(touched_path)
    groups = touched_months(touched)
    months = sorted(groups)
    current = read_table(spark, table_path)
    if not months:
        return current
    touched = bounded_broadcast(touched, rows=sum(groups.values()))
    affected = affected_history(history, touched, months)
    # The table knows how many rentals its groups had before, so the history is not read to count them.
    rentals = arrivals.get["rows"] + rentals_of(current.where(in_months("datetime_hour", months)), touched)
    recomputed = build_ml_ready(affected, readings, calendar, rentals)
    return replace_groups(spark, table_path, current, touched, recomputed, months)


def rentals_of(table: DataFrame, touched: DataFrame) -> int:
    """Rentals that ``table`` has counted in the ``touched`` (hour, station) groups."""
    return table.join(touched, matches(table, touched), "left_semi").agg(F.sum("rental_count")).first()[0] or 0


def month_ranges(months: list[str]) -> list[tuple[dt.datetime, dt.datetime]]:
    """``yyyy-MM`` months as half-open time ranges, consecutive months merged."""
    ranges: list[tuple[dt.datetime, dt.datetime]] = []
    for m in sorted(set(months)):
        year, month = int(m[:4]), int(m[5:7])
        start = dt.datetime(year, month, 1)
        end = dt.datetime(year + month // 12, month % 12 + 1, 1)
        if ranges and ranges[-1][1] == start:
            ranges[-1] = (ranges[-1][0], end)
        else:
            ranges.append((start, end))
    return ranges


def in_months(time: str, months: list[str]) -> Column:
    """Whether ``time`` is in one of the ``yyyy-MM`` months, as range comparisons that scans can use."""
    window = F.lit(False)
    for start, end in month_ranges(months):
        # Rental times have no zone, so neither may the limits: a Python datetime would be
        # shifted by the session's time zone.
        low, high = (F.lit(str(t)).cast("timestamp_ntz") for t in (start, end))
        window = window | ((F.col(time) >= low) & (F.col(time) < high))
    return window


def affected_history(history: DataFrame, touched: DataFrame, months: list[str]) -> DataFrame:
    """Events of the touched (hour, station) groups.

    The touched months become plain range comparisons on ``datetime`` (ORed, contiguous
    months merged), which are pushed into the scan of the history, so row groups outside
    those months are skipped before the semi-join - even when late rentals touch an old
    month alongside a recent one.
    """
    recent = history.where(in_months("datetime", months)).withColumn("_hour", floor_hour("datetime"))
    return recent.join(
        touched, (recent["_hour"] == touched["_k_hour"]) & recent["location_id"].eqNullSafe(touched["_k_loc"]), "left_semi"
    ).drop("_hour")
