"""Streaming jobs over a data folder: fresh checkpoint and output folders per call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocast.session import scratch_path
from velocast.sources.readers import read_input, table_path
from velocast.streaming import rentals


def _as_stream_source(path: str) -> str:
    """A file stream source reads a folder or glob; wrap a single-file table as a glob."""
    head, _, name = path.rpartition("/")
    return f"{head}/{{{name}}}"


def hourly_demand_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hourly per-station counts maintained from both rental logs read as streams."""
    run = run_dir or scratch_path(spark, "hourly_demand_stream")
    return rentals.run_hourly_demand_stream(
        spark,
        _as_stream_source(table_path(data_dir, "direct_rentals")),
        _as_stream_source(table_path(data_dir, "registered_rentals")),
        checkpoint=f"{run}/checkpoint",
        partials_path=f"{run}/partials",
        result_path=f"{run}/result",
    )


def enriched_rentals_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every streamed rental with its hour's weather and its date's holidays."""
    run = run_dir or scratch_path(spark, "enriched_rentals_stream")
    return rentals.run_enriched_rentals_stream(
        spark,
        _as_stream_source(table_path(data_dir, "direct_rentals")),
        _as_stream_source(table_path(data_dir, "registered_rentals")),
        read_input(spark, data_dir, "weather"),
        read_input(spark, data_dir, "holidays"),
        checkpoint=f"{run}/checkpoint",
        output_path=f"{run}/output",
    )
