"""Run one job from the command line.

    python -m velocast <job> <data_dir> [--out PATH] [--show N]

``data_dir`` holds one ``<table>.parquet`` per input table.  With ``--out`` the job's
result is written as Parquet to a new folder ``PATH`` (never over existing output);
otherwise the first ``--show`` rows are printed.  The session comes from the environment
(``spark-submit`` settings and ``spark-defaults.conf``; plain ``python`` runs locally).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from velocast.plans import exploration, export, features, forecast, ingest, passengers, quality, regression, streams

JOBS = {
    "rentals_ingest": ingest.rentals_ingest,
    "weather_ingest": ingest.weather_ingest,
    "holiday_features": ingest.holiday_features,
    "hourly_by_location": features.hourly_by_location,
    "approx_unique_users_hourly": features.approx_unique_users_hourly,
    "hourly_weather": features.hourly_weather,
    "joined_feature_table": features.joined_feature_table,
    "ml_ready_dataset": features.ml_ready_dataset,
    "ml_ready_from_csv": features.ml_ready_from_csv,
    "next_day_station_forecast": forecast.next_day_station_forecast,
    "demand_forecast_backtest": forecast.demand_forecast_backtest,
    "feature_csv_export": export.feature_csv_export,
    "demand_regression_train_eval": regression.demand_regression_train_eval,
    "demand_model_comparison": regression.demand_model_comparison,
    "hourly_demand_stream": streams.hourly_demand_stream,
    "enriched_rentals_stream": streams.enriched_rentals_stream,
    "hourly_resample": exploration.hourly_resample,
    "source_share": exploration.source_share,
    "demand_by_hour": exploration.demand_by_hour,
    "demand_by_weekday": exploration.demand_by_weekday,
    "demand_by_conditions": exploration.demand_by_conditions,
    "holiday_hour_profile": exploration.holiday_hour_profile,
    "demand_by_month": exploration.demand_by_month,
    "demand_by_season": exploration.demand_by_season,
    "demand_by_year_month": exploration.demand_by_year_month,
    "daily_totals": exploration.daily_totals,
    "weekday_hour_pivot": exploration.weekday_hour_pivot,
    "calendar_features": exploration.calendar_features,
    "join_unaggregated": exploration.join_unaggregated,
    "enrich_events": exploration.enrich_events,
    "hourly_forecast_table": exploration.hourly_forecast_table,
    "join_coverage": exploration.join_coverage,
    "conditions_value_counts": exploration.conditions_value_counts,
    "hourly_forecast_correlations": exploration.hourly_forecast_correlations,
    "holiday_demand_by_year": exploration.holiday_demand_by_year,
    "demand_exploration_report": exploration.demand_exploration_report,
    "dataset_quality_report": quality.dataset_quality_report,
    "null_counts": quality.null_counts,
    "duplicate_members": quality.duplicate_members,
    "duplicate_extras": quality.duplicate_extras,
    "schema_profile": quality.schema_profile,
    "describe_numeric": passengers.describe_numeric,
    "describe_numeric_approx": passengers.describe_numeric_approx,
    "correlation_matrix": passengers.correlation_matrix,
    "age_histogram": passengers.age_histogram,
    "age_kernel_density": passengers.age_kernel_density,
    "age_bins": passengers.age_bins,
    "survival_by_age_group": passengers.survival_by_age_group,
    "target_rate_by_feature": passengers.target_rate_by_feature,
    "passenger_eda_report": passengers.passenger_eda_report,
    "train_test_split": passengers.train_test_split,
    "stratified_split": passengers.stratified_split,
    "balanced_class_weights": passengers.balanced_class_weights,
    "prepare_training_set": passengers.prepare_training_set,
    "survival_model_train_eval": passengers.survival_model_train_eval,
    "survival_gd_train_eval": passengers.survival_gd_train_eval,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="python -m velocast", description="Run one velocast job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet for every input table")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"velocast-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
