"""Named Parquet tables that are replaced by writing a new version, never by deleting.

A table lives in one folder.  Every write appends a complete new version as the partition
``table_version=<id>``; readers see only the newest committed version.  Replacing output
therefore never removes files, a job stopped part-way leaves the previous version in
force, and re-running a write simply commits another identical version.

A *sharded* table (``write_table(..., shard=...)``) is laid out as
``table_shard=<s>/table_version=<id>``: every shard carries its own versions and readers
take the newest version of each shard.  A merge then writes new versions only for the
shards it touches (``write_shards``), so its cost follows the change, not the table.

A version counts once its *commit record* is written: one small file in the sibling folder
``<path>.commits``, added after all data files are in place.  Readers trust recorded
versions only, so files of a write that stopped half-way are never seen, and finding the
newest version reads the records and none of the data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION_COLUMN = "table_version"
SHARD_COLUMN = "table_shard"
UNASSIGNED = "unassigned"  # shard of the rows whose shard value is null
COMMIT_SCHEMA = f"{VERSION_COLUMN} string, {SHARD_COLUMN} string"


def new_version_id() -> str:
    """Sortable version id: nanosecond clock, then a random suffix against collisions."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, version: str | None = None, shard: Column | None = None) -> str:
    """Commit ``df`` as the newest version of the table at ``path``; return the version id.

    Executors write their own files (nothing passes through the driver).  The version becomes
    visible with its commit record, after every file is in place.  With ``shard``
    (a string expression of the rows, e.g. their date) the table is sharded and every
    shard present in ``df`` gets this version; rows are dealt to tasks by shard, so a task writes
    few shard folders, and adaptive execution splits a large shard among many tasks.
    """
    version = version or new_version_id()
    out = df.withColumn(VERSION_COLUMN, F.lit(version))
    parts = [VERSION_COLUMN]
    if shard is not None:
        value = F.coalesce(shard.cast("string"), F.lit(UNASSIGNED))
        out = out.withColumn(SHARD_COLUMN, value)
        # Ranges would be balanced too, but finding their limits computes the rows twice.
        out = out.hint("rebalance", SHARD_COLUMN)
        parts = [SHARD_COLUMN, VERSION_COLUMN]
    out.write.mode("append").partitionBy(*parts).parquet(path)
    record_commit(df.sparkSession, path, version, sharded=shard is not None)
    return version


def record_commit(spark: SparkSession, path: str, version: str, sharded: bool) -> None:
    """Make a fully written version count, all of its shards at once."""
    shards = [None]
    if sharded:
        # Folder names only, no file is opened; a version without rows has no shards.
        written = spark.read.format("binaryFile").load(path).where(F.col(VERSION_COLUMN) == version)
        shards = [r["s"] for r in written.select(F.col(SHARD_COLUMN).cast("string").alias("s")).distinct().collect()]
    rows = spark.createDataFrame([(version, s) for s in shards], COMMIT_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{path}.commits")


def commits(spark: SparkSession, path: str) -> DataFrame:
    """Recorded ``(table_version, table_shard)`` pairs; the shard is null in unsharded tables."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}.commits")
    except AnalysisException as exc:  # nothing has been committed yet
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def write_shards(df: DataFrame, path: str, shard: Column, version: str | None = None) -> str:
    """Replace exactly the shards present in ``df`` by a new version (other shards stay)."""
    return write_table(df, path, version, shard)


def is_sharded(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` has committed shards."""
    return bool(commits(spark, path).where(F.col(SHARD_COLUMN).isNotNull()).head(1))


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Newest committed version id of the table at ``path``."""
    return commits(spark, path).agg(F.max(VERSION_COLUMN).alias("v")).first()["v"]


def current_shards(spark: SparkSession, path: str, as_of: str | None = None) -> DataFrame:
    """(shard, version) of the newest version of every shard, optionally as of a version."""
    pairs = commits(spark, path)
    if as_of is not None:
        pairs = pairs.where(F.col(VERSION_COLUMN) <= F.lit(as_of))
    return pairs.groupBy(SHARD_COLUMN).agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))


def read_table(
    spark: SparkSession, path: str, version: str | None = None, shards: list[str] | None = None
) -> DataFrame:
    """Rows of one version (default: the newest) of the table at ``path``.

    The version filter is a partition filter, so only that version's files are scanned.
    For a sharded table each shard contributes its newest version (as of ``version``); the
    chosen (shard, version) pairs become a partition filter as well, and ``shards`` limits
    the read to those shards.
    """
    if is_sharded(spark, path):
        newest = current_shards(spark, path, version)
        if shards is not None:
            newest = newest.where(F.col(SHARD_COLUMN).cast("string").isin(list(shards)))
        chosen = [f"{r[SHARD_COLUMN]}/{r[VERSION_COLUMN]}" for r in newest.collect()]
        if not chosen and shards is not None:
            return spark.read.parquet(path).where(F.lit(False)).drop(SHARD_COLUMN, VERSION_COLUMN)
        if not chosen:
            raise FileNotFoundError(f"no committed version of the table at {path}")
        key = F.concat_ws("/", F.col(SHARD_COLUMN).cast("string"), F.col(VERSION_COLUMN))
        return spark.read.parquet(path).where(key.isin(chosen)).drop(SHARD_COLUMN, VERSION_COLUMN)
    version = version or latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version of the table at {path}")
    return (
        spark.read.parquet(path)
        .where(F.col(VERSION_COLUMN) == F.lit(version))
        .drop(VERSION_COLUMN)
    )


def outdated_files(spark: SparkSession, path: str, keep: int = 1) -> DataFrame:
    """Files that no reader of the newest ``keep`` versions needs: ``(table_version, file)``.

    A sharded table keeps the newest ``keep`` versions of every shard.  Nothing is deleted here:
    the table's owner removes the files once no reader of an older version is left.  Files of
    writes that are not committed are never listed, as these may still be running.
    """
    if keep < 1:
        raise ValueError("keep at least one version")
    age = F.row_number().over(Window.partitionBy(SHARD_COLUMN).orderBy(F.desc(VERSION_COLUMN)))
    old = commits(spark, path).distinct().withColumn("age", age).where(F.col("age") > keep)
    if not old.head(1):
        return spark.createDataFrame([], f"{VERSION_COLUMN} string, file string")
    keys = [VERSION_COLUMN] + [SHARD_COLUMN] * is_sharded(spark, path)
    files = spark.read.parquet(path).select(
        *(F.col(k).cast("string").alias(k) for k in keys), F.col("_metadata.file_path").alias("file")
    )
    return files.join(old.select(keys), keys, "left_semi").select(VERSION_COLUMN, "file").distinct()


def write_and_reload(df: DataFrame, path: str, shard: Column | None = None) -> DataFrame:
    """Write ``df`` as a new version and return the table's rows as of that version."""
    version = write_table(df, path, shard=shard)
    return read_table(df.sparkSession, path, version)
