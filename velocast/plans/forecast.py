"""Station forecasts: hourly demand from past weeks, weather and the calendar.

The model is linear least squares over every station and hour, hours without rentals
included.  Least squares needs only sums of products, and most features are the same for
all stations of an hour, so the sums are pooled per hour first and completed on the small
hourly table.  Sums of separate months add up, so one pass trains a model for every month.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.functions.numeric import nan_to_null
from velocast.operators import demand, enrich, weather
from velocast.operators.broadcast import bounded_broadcast
from velocast.operators.dealing import deal_by_keys
from velocast.operators.training import INTERCEPT, LinearModel
from velocast.plans import ingest
from velocast.plans.regression import REGRESSION_FEATURES
from velocast.session import scratch_path, tables_root
from velocast.sources.tables import read_table, write_and_reload, write_table

HISTORY_DAYS = 28
PAST_FEATURES = ["last_week", "usual"]
FORECAST_FEATURES = [*REGRESSION_FEATURES, *PAST_FEATURES]


def _clock(time: dt.date | dt.datetime) -> Column:
    """A clock time without a zone; a Python datetime would be shifted by the session's zone."""
    return F.lit(str(time)).cast("timestamp_ntz")


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(location_id, datetime_hour, rentals)`` of all events with a station, written once."""
    events = demand.with_hour(ingest.tagged_rentals(spark, data_dir).where("location_id is not null"))
    keys = ["location_id", "datetime_hour"]
    counts = deal_by_keys(events.select(keys), events.count(), *keys).groupBy(keys).agg(F.count("*").alias("rentals"))
    return write_and_reload(counts.where("datetime_hour is not null"), scratch_path(spark, "hourly_counts"))


def station_hours(counts: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Every station at every hour from ``first`` until ``end`` (excluded), with its past demand.

    Columns: location_id, since (date of the station's first event), datetime_hour, rentals,
    last_week (rentals 168 hours earlier) and usual (mean rentals at this hour of the day
    over the 28 days before).  Hours before the first event count as hours without rentals.
    """
    begin = _clock(first - dt.timedelta(days=HISTORY_DAYS))
    hours = F.sequence(begin, _clock(end) - F.expr("interval 1 hour"), F.expr("interval 1 hour"))
    stations = counts.groupBy("location_id").agg(F.min("datetime_hour").cast("date").alias("since"))
    empty = stations.select(
        "location_id", "since", F.explode(hours).alias("datetime_hour"), F.lit(0).cast("long").alias("rentals")
    )
    seen = counts.where(F.col("datetime_hour") < _clock(end)).withColumn("since", F.lit(None).cast("date"))
    both = empty.unionByName(seen).withColumn("hour", F.hour("datetime_hour"))
    n_hours = ((end - first).days + HISTORY_DAYS) * 24
    # One shuffle serves both the sum and the window: a station's same hour of all days.
    series = (
        deal_by_keys(both, stations.count() * n_hours, "location_id", "hour")
        .groupBy("location_id", "hour", "datetime_hour")
        .agg(F.max("since").alias("since"), F.sum("rentals").alias("rentals"))
    )
    days = Window.partitionBy("location_id", "hour").orderBy("datetime_hour")
    return (
        series.withColumn("last_week", F.lag("rentals", 7).over(days))
        .withColumn("usual", F.avg("rentals").over(days.rowsBetween(-HISTORY_DAYS, -1)))
        .where(F.col("datetime_hour") >= _clock(first))
        .drop("hour")
    )


def hour_features(spark: SparkSession, data_dir: str, first: dt.date, end: dt.date) -> DataFrame:
    """Weather, holiday and calendar features of every hour; null where weather is missing."""
    hours = spark.range(1).select(
        F.explode(F.sequence(_clock(first), _clock(end) - F.expr("interval 1 hour"), F.expr("interval 1 hour"))).alias(
            "datetime_hour"
        )
    )
    holidays = ingest.holidays(spark, data_dir).select("date").distinct()
    joined = enrich.join_weather(hours, weather.hourly_weather(ingest.weather_readings(spark, data_dir)))
    joined = enrich.join_holidays(joined, enrich.holiday_features(holidays.withColumn("holiday", F.lit(""))))
    features = enrich.add_time_features(joined)
    return features.select("datetime_hour", *[nan_to_null(F.col(c).cast("double")).alias(c) for c in REGRESSION_FEATURES])


def product_sums(rows: DataFrame, hours: DataFrame, *groups: str) -> DataFrame:
    """Per month and ``groups``: sums of products of all pairs of 1, the features and rentals.

    ``rows`` are ``station_hours`` and ``hours`` their ``hour_features``; hours with a missing
    feature are left out.  ``sums`` lists the pairs in the order of ``_matrix``.
    """
    of_station = [*PAST_FEATURES, "rentals"]
    pooled = rows.groupBy("datetime_hour", *groups).agg(
        F.count("*").alias("n"),
        *[F.sum(c).alias(f"sum_{c}") for c in of_station],
        *[F.sum(F.col(a) * F.col(b)).alias(f"sum_{a}_{b}") for a, b in combinations_with_replacement(of_station, 2)],
    )
    complete = hours.dropna().withColumn("one", F.lit(1.0))
    joined = pooled.join(bounded_broadcast(complete), "datetime_hour")

    def product(a: str, b: str) -> Column:
        if a in of_station:
            return F.col(f"sum_{a}_{b}")
        return F.col(a) * (F.col(f"sum_{b}") if b in of_station else F.col(b) * F.col("n"))

    pairs = combinations_with_replacement(["one", *FORECAST_FEATURES, "rentals"], 2)
    products = F.array(*[product(a, b).cast("double") for a, b in pairs])
    month = F.trunc(F.col("datetime_hour").cast("date"), "month")
    # One row per product: summing them as separate columns would take longer to compile than to run.
    added = (
        joined.select(month.alias("month"), *groups, F.posexplode(products).alias("pair", "product"))
        .groupBy("month", *groups, "pair")
        .agg(F.sum("product").alias("total"))
    )
    in_order = F.sort_array(F.collect_list(F.struct("pair", "total")))
    return added.groupBy("month", *groups).agg(in_order["total"].alias("sums"))


def _matrix(sums: list[list[float]]) -> np.ndarray:
    size = len(FORECAST_FEATURES) + 2
    out = np.zeros((size, size))
    out[np.triu_indices(size)] = np.sum(sums, axis=0) if sums else 0.0
    return np.triu(out) + np.triu(out, 1).T


def solve_least_squares(sums: list[list[float]]) -> LinearModel | None:
    """The linear model with intercept that the summed products determine; None without rows.

    A feature that never varies gets the coefficient 0.
    """
    products = _matrix(sums)
    n = products[0, 0]
    if not n:
        return None
    mean = products[0] / n
    covariance = products / n - np.outer(mean, mean)
    variance = np.diag(covariance)[1:-1]
    varies = variance > 1e-12 * (1 + mean[1:-1] ** 2)
    scale = np.sqrt(variance[varies])
    inside, target = covariance[1:-1, 1:-1][np.ix_(varies, varies)], covariance[1:-1, -1][varies]
    weights = np.zeros(len(varies))
    weights[varies] = np.linalg.lstsq(inside / np.outer(scale, scale), target / scale, rcond=1e-12)[0] / scale
    return LinearModel(
        dict(zip(FORECAST_FEATURES, weights.tolist())), float(mean[-1] - weights @ mean[1:-1])
    )


def train_station_model(spark: SparkSession, data_dir: str, counts: DataFrame, day: dt.date, path: str) -> None:
    """Fit the station model on all hours before ``day`` and save its coefficients at ``path``."""
    start = counts.agg(F.min("datetime_hour").alias("t")).first()["t"]
    rows = station_hours(counts, start.date(), day).where(F.col("since") < F.lit(day))
    rows = rows.where(F.col("datetime_hour") >= _clock(start + dt.timedelta(days=HISTORY_DAYS)))
    hours = write_and_reload(hour_features(spark, data_dir, start.date(), day), scratch_path(spark, "hour_features"))
    sums = product_sums(rows, hours).collect()
    model = solve_least_squares([r["sums"] for r in sums])
    # Without rows to learn from, the saved model is empty.
    write_table((model or LinearModel({}, float("nan"))).coefficients(spark), path)


def predict_day(spark: SparkSession, data_dir: str, counts: DataFrame, day: dt.date, path: str) -> DataFrame:
    """Load the model saved at ``path`` and predict every known station's hours of ``day``.

    A prediction is null if a feature is missing or the model was saved without training rows.
    """
    saved = {r["feature"]: r["coefficient"] for r in read_table(spark, path).collect()}
    intercept = saved.pop(INTERCEPT)
    known = counts.where(F.col("datetime_hour") < _clock(day))
    end = day + dt.timedelta(days=1)
    rows = station_hours(known, day, end).join(bounded_broadcast(hour_features(spark, data_dir, day, end)), "datetime_hour")
    predicted = LinearModel(saved, intercept).score() if saved else F.lit(None)
    return rows.select("datetime_hour", "location_id", predicted.cast("double").alias("predicted_rentals"))


def next_day_station_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predict each station's rentals for every hour of the last day from the days before it.

    The model is trained and saved first; scoring loads the saved one.
    """
    path = model_path or f"{tables_root(spark)}/station_forecast_model"
    counts = hourly_counts(spark, data_dir)
    last = counts.agg(F.max("datetime_hour").alias("t")).first()["t"]
    if last is None:
        return spark.createDataFrame([], "datetime_hour timestamp_ntz, location_id bigint, predicted_rentals double")
    train_station_model(spark, data_dir, counts, last.date(), path)
    return predict_day(spark, data_dir, counts, last.date(), path)


def demand_forecast_backtest(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    """Errors of the station forecast for each month of ``year``, trained on earlier hours only.

    Two rows per month over the same test rows: ``linear`` is the model trained up to the
    month's start and ``last_week`` repeats the rentals of a week before.  Errors are null
    for a month without test rows, and for ``linear`` without earlier rows to learn from.
    """
    months = [dt.date(year, m, 1) for m in range(1, 13)]
    end = dt.date(year + 1, 1, 1)
    counts = hourly_counts(spark, data_dir).where(F.col("datetime_hour") < _clock(end))
    start = counts.agg(F.min("datetime_hour").alias("t")).first()["t"] or dt.datetime(year, 1, 1)
    rows = write_and_reload(
        station_hours(counts, start.date(), end).withColumn("since_month", F.trunc("since", "month")),
        scratch_path(spark, "station_hours"),
    )
    hours = write_and_reload(hour_features(spark, data_dir, start.date(), end), scratch_path(spark, "hour_features"))

    trained_on = rows.where(F.col("datetime_hour") >= _clock(start + dt.timedelta(days=HISTORY_DAYS)))
    sums = product_sums(trained_on, hours, "since_month").collect()
    models = []
    for m in months:
        model = solve_least_squares([r["sums"] for r in sums if r["month"] < m and r["since_month"] < m])
        weights = [model.intercept, *model.weights.values()] if model else [None] * (len(FORECAST_FEATURES) + 1)
        models.append((m, *weights))
    weight = {c: f"w_{c}" for c in [INTERCEPT, *FORECAST_FEATURES]}
    models = spark.createDataFrame(models, ", ".join(["month date", *[f"{w} double" for w in weight.values()]]))

    # All that an hour's stations have in common is added up before the join.
    same = F.col(weight[INTERCEPT])
    for c in REGRESSION_FEATURES:
        same = same + F.col(weight[c]) * F.col(c)
    month = F.trunc(F.col("datetime_hour").cast("date"), "month")
    by_hour = hours.dropna().withColumn("month", month).join(F.broadcast(models), "month")
    by_hour = by_hour.select("datetime_hour", "month", same.alias("same"), *[weight[c] for c in PAST_FEATURES])
    tested = rows.join(bounded_broadcast(by_hour), "datetime_hour").where(F.col("since") < F.col("month"))
    predicted = F.col("same")
    for c in PAST_FEATURES:
        predicted = predicted + F.col(weight[c]) * F.col(c)

    errors = {"linear": predicted - F.col("rentals"), "last_week": F.col("last_week") - F.col("rentals")}
    found = tested.groupBy("month").agg(
        F.count("*").alias("test_rows"),
        *[F.sqrt(F.avg(e * e)).alias(f"rmse_{name}") for name, e in errors.items()],
        *[F.avg(F.abs(e)).alias(f"mae_{name}") for name, e in errors.items()],
    )
    long = ", ".join(f"'{name}', rmse_{name}, mae_{name}" for name in errors)
    return (
        models.select("month")
        .join(found, "month", "left")
        .select(
            "month",
            F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
            F.expr(f"stack({len(errors)}, {long}) as (model, rmse, mae)"),
        )
        .select("month", "model", "test_rows", "rmse", "mae")
    )
