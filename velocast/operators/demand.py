"""Rental events: tagging, union and the hourly per-station rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.time import floor_hour
from velocast.operators.dealing import deal_by_keys

SOURCE_FLAG = "rental_type_direct"


def tag_source(events: DataFrame, direct: bool) -> DataFrame:
    """Stamp every event with its source: ``rental_type_direct`` 1 (direct) or 0 (registered)."""
    return events.withColumn(SOURCE_FLAG, F.lit(1 if direct else 0).cast("int"))


def union_sources(direct: DataFrame, registered: DataFrame) -> DataFrame:
    """Both rental logs as one event table, tagged by source; repeated rows are kept."""
    return tag_source(direct, True).unionByName(tag_source(registered, False))


def with_hour(events: DataFrame, ts: str = "datetime", out: str = "datetime_hour") -> DataFrame:
    """Add the hour bucket of ``ts`` (clock time cut to the hour, no zone shift)."""
    return events.withColumn(out, floor_hour(ts))


def prepare_events(events: DataFrame) -> DataFrame:
    """Narrow tagged events to what the hourly rollup needs: hour, station, user, source."""
    return events.select(
        floor_hour("datetime").alias("datetime_hour"), "location_id", "user_id", SOURCE_FLAG
    )


def hourly_by_location(events: DataFrame, rows: int | None = None) -> DataFrame:
    """Per (hour, station): rental_count, direct_rentals, registered_rentals, unique_users.

    ``events`` are tagged events (``union_sources``).  A null station forms its own group and
    a null user counts as one distinct user.  The distinct count is done as two grouped
    aggregations - first by (hour, station, user), then by (hour, station) - so a hot station
    or hour is spread over users before the final merge.  Few rows share their keys, so they
    are dealt out before each grouping: combining them earlier would save little and hold a
    whole file split in memory.  The events are counted first, to bound the rows of each task,
    unless the caller knows how many ``rows`` there are at most.
    """
    rows, group = events.count() if rows is None else rows, ["datetime_hour", "location_id"]
    per_user = (
        deal_by_keys(prepare_events(events), rows, *group, "user_id")
        .groupBy(*group, "user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(SOURCE_FLAG) == 1).alias("n_direct"),
        )
    )
    return deal_by_keys(per_user, rows, *group).groupBy(*group).agg(
        F.sum("n").alias("rental_count"),
        F.sum("n_direct").alias("direct_rentals"),
        (F.sum("n") - F.sum("n_direct")).alias("registered_rentals"),
        F.count(F.lit(1)).alias("unique_users"),
    )


def hourly_by_location_approx(events: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Per (hour, station): rental_count and a HyperLogLog++ estimate of distinct users.

    One map-side-combined aggregation with no second shuffle.  The sketch sees the non-null
    users; a null user adds exactly one (an ``any null`` flag).  The default relative
    deviation 0.02 (4096 registers per group) keeps large groups within 5% at about three
    standard errors; small groups are counted almost exactly by the sketch's linear-counting
    range.  Each group carries a fixed-size sketch, so this pays off for few, large groups
    (many users per hour and station), not for many tiny ones.
    """
    any_null = F.max(F.col("user_id").isNull().cast("int"))
    return (
        prepare_events(events)
        .groupBy("datetime_hour", "location_id")
        .agg(
            F.count(F.lit(1)).alias("rental_count"),
            (F.approx_count_distinct("user_id", relative_sd) + any_null).cast("bigint").alias("approx_unique_users"),
        )
    )
