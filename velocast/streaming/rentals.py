"""Streaming jobs over the rental logs, read as append-only file streams.

Both jobs keep their progress in a checkpoint folder, so a stopped job restarts where it
left off; neither drops late rows (there is no watermark: hours stay open forever).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.time import floor_hour, month_key
from velocast.operators import demand, enrich, weather
from velocast.operators.broadcast import bounded_broadcast
from velocast.sources.schemas import RENTALS
from velocast.sources.tables import SHARD_COLUMN, UNASSIGNED, VERSION_COLUMN, commits, read_table, write_table

# Files of each log that one micro-batch takes at most.
FILES_PER_BATCH = 256
PARTIALS_KEYS = ["datetime_hour", "location_id", "user_id"]


def rental_stream(spark: SparkSession, direct_path: str, registered_path: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Both logs as one tagged event stream, read with the declared schema."""

    def read(path: str) -> DataFrame:
        return spark.readStream.schema(RENTALS).option("maxFilesPerTrigger", files_per_trigger).parquet(path)

    return demand.union_sources(read(direct_path), read(registered_path))


def _attempts(spark: SparkSession, partials_path: str, batch_id: int) -> DataFrame:
    """Commit records of a batch: one per month that it touched."""
    return commits(spark, partials_path).where(F.col(VERSION_COLUMN).startswith(f"{batch_id:020d}-"))


def append_partials(spark: SparkSession, partials_path: str, batch: DataFrame, batch_id: int) -> None:
    """Add one micro-batch to the partial counts per (hour, station, user).

    The months that the batch touches get a new version in which every user of an hour and
    station has one row again, so the counts don't grow with the number of batches.  Every
    attempt writes a version of its own, which counts once it is complete.
    """
    added = (
        batch.select(floor_hour("datetime").alias("datetime_hour"), "location_id", "user_id", "rental_type_direct")
        .groupBy(*PARTIALS_KEYS)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("rental_type_direct") == 1).alias("n_direct"))
        .persist()
    )
    try:
        month = F.coalesce(month_key("datetime_hour"), F.lit(UNASSIGNED))
        months = [r["m"] for r in added.select(month.alias("m")).distinct().collect()]
        counts = added
        try:
            counts = read_table(spark, partials_path, shards=months).unionByName(added)
        except FileNotFoundError:  # the first batch
            pass
        merged = counts.groupBy(*PARTIALS_KEYS).agg(F.sum("n").alias("n"), F.sum("n_direct").alias("n_direct"))
        if months:
            write_table(merged, partials_path, f"{batch_id:020d}-{uuid.uuid4().hex}", shard=month_key("datetime_hour"))
    finally:
        added.unpersist()


def merge_batch(spark: SparkSession, partials_path: str, result_path: str, batch_id: int) -> None:
    """Write the hourly table anew for the months that batch ``batch_id`` touched."""
    months = [r[SHARD_COLUMN] for r in _attempts(spark, partials_path, batch_id).collect()]
    if not months:
        return
    hourly = (
        read_table(spark, partials_path, shards=months)
        .groupBy("datetime_hour", "location_id")
        .agg(
            F.sum("n").alias("rental_count"),
            F.sum("n_direct").alias("direct_rentals"),
            (F.sum("n") - F.sum("n_direct")).alias("registered_rentals"),
            F.count(F.lit(1)).alias("unique_users"),
        )
    )
    write_table(hourly, result_path, shard=month_key("datetime_hour"))


def hourly_demand_batch(spark: SparkSession, partials_path: str, result_path: str):
    """The ``foreachBatch`` function that folds one micro-batch into the hourly table.

    1. The batch is added to the partial counts per (hour, station, user), which are kept by
       month.  A batch that was added before a restart is not added again.
    2. The months that the batch touched are written anew from the partial counts.  This
       step runs on every replay too, so a stop between the two steps loses nothing.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        if not _attempts(spark, partials_path, batch_id).head(1):
            append_partials(spark, partials_path, batch, batch_id)
        merge_batch(spark, partials_path, result_path, batch_id)

    return fold


def run_hourly_demand_stream(
    spark: SparkSession,
    direct_path: str,
    registered_path: str,
    checkpoint: str,
    partials_path: str,
    result_path: str,
    files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process every available rental (trigger ``availableNow``) and return the result table."""
    stream = rental_stream(spark, direct_path, registered_path, files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(hourly_demand_batch(spark, partials_path, result_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return read_table(spark, result_path)
    except FileNotFoundError:  # no rental has arrived yet
        return spark.createDataFrame(
            [],
            "datetime_hour timestamp_ntz, location_id bigint, rental_count bigint, direct_rentals bigint, "
            "registered_rentals bigint, unique_users bigint",
        )


def run_enriched_rentals_stream(
    spark: SparkSession,
    direct_path: str,
    registered_path: str,
    raw_weather: DataFrame,
    holidays: DataFrame,
    checkpoint: str,
    output_path: str,
    files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append every streamed rental, enriched with its hour's weather and date's holidays.

    Stream-static joins against the (small, broadcast) hourly weather and calendar; the
    Parquet file sink with a checkpoint gives exactly-once output across restarts.
    """
    hourly = bounded_broadcast(weather.hourly_weather(weather.parse_weather(raw_weather)))
    calendar = bounded_broadcast(enrich.holiday_features(holidays))
    events = demand.with_hour(rental_stream(spark, direct_path, registered_path, files_per_trigger))
    enriched = (
        events.join(hourly, "datetime_hour", "left")
        .withColumn("date", F.col("datetime_hour").cast("date"))
        .join(calendar, "date", "left")
        .withColumn("is_holiday", F.coalesce(F.col("is_holiday"), F.lit(0)).cast("int"))
        .select(
            "id", "rental_type_direct", "datetime", "datetime_hour", "location_id", "user_id",
            *enrich.WEATHER_COLUMNS, "holiday", "is_holiday",
        )
    )
    query = (
        enriched.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output_path)


