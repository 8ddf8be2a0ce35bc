"""Dealing rows to tasks by key, with a bounded number of rows for each task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Grouping so many narrow rows takes some 250 MB of a task's memory.
ROWS_PER_TASK = 500_000


def deal_by_keys(df: DataFrame, rows: int, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with equal ``keys`` in one partition and about ``rows_per_task`` rows in each.

    ``rows`` is the number of rows of ``df``.  A fixed number of partitions would let each
    task's memory grow with the input, so ``spark.sql.shuffle.partitions`` is only the least
    number.  Later groupings and windows by these keys need no further shuffle.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, math.ceil(rows / rows_per_task)), *keys)
