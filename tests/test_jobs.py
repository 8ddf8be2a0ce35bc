"""Whole jobs that have no reference SQL, and how they treat bad or repeated input."""

import datetime as dt

import pytest
from velocast.plans import exploration, ingest, passengers
from velocast.session import scratch_path
from velocast.sources.readers import InvalidRows
from velocast.sources.tables import write_table


def test_report_jobs_return_rows(spark, sf0001):
    assert exploration.demand_exploration_report(spark, sf0001).count() > 0
    assert passengers.passenger_eda_report(spark, sf0001).count() > 0


def test_descent_job_counts_every_complete_passenger(spark, sf0001, monkeypatch):
    fit = passengers.fit_logistic_gd
    monkeypatch.setattr(passengers, "fit_logistic_gd", lambda *a, **k: fit(*a, **{**k, "epochs": 20}))
    row = passengers.survival_gd_train_eval(spark, sf0001).first()
    assert row.train_rows + row.test_rows == passengers.complete(passengers.passengers(spark, sf0001)).count()
    assert row.tp + row.fp + row.tn + row.fn == row.test_rows


@pytest.mark.parametrize("missing", ["id", "datetime"])
def test_rental_without_id_or_time_fails(spark, missing):
    folder = scratch_path(spark, "invalid")
    row = {"id": 1, "datetime": dt.datetime(2011, 1, 1, 8), "user_id": 1, "location_id": 1}
    schema = "id long, datetime timestamp_ntz, user_id long, location_id long"
    spark.createDataFrame([row], schema).write.parquet(f"{folder}/registered_rentals.parquet")
    spark.createDataFrame([{**row, missing: None}], schema).write.parquet(f"{folder}/direct_rentals.parquet")
    with pytest.raises(InvalidRows, match="direct_rentals"):
        ingest.rentals_ingest(spark, folder)
