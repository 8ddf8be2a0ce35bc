"""The validation job: shape, missing cells and duplicates of every input table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from velocast.operators import profiling
from velocast.sources.readers import read_input
from velocast.sources.schemas import INPUTS


def _each(spark: SparkSession, data_dir: str, build) -> DataFrame:
    parts = [build(read_input(spark, data_dir, name), name) for name in INPUTS]
    return reduce(DataFrame.unionByName, parts)


def dataset_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality line per input table; rows are reported on, never rejected."""
    return _each(spark, data_dir, profiling.quality_summary)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per input table and column."""
    return _each(spark, data_dir, profiling.null_counts)


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table: rows that have at least one identical twin."""
    return dataset_quality_report(spark, data_dir).select("dataset", "duplicate_members")


def duplicate_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table: identical rows beyond the first of each group."""
    return dataset_quality_report(spark, data_dir).select("dataset", "duplicate_extras")


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table and column: position, name, Spark type and the table's shape."""
    return _each(spark, data_dir, profiling.schema_profile)
