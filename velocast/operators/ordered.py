"""Running totals and next-row values over a global order, without a single-task window.

``Window.orderBy`` with no partition sends every row to one task.  Here the order key is
first cut into contiguous ranges at approximate quantiles (one sketch pass), each range is
totalled, the small table of range totals gives every range its starting offset, and the
window runs inside each range only.  The result is exact; only the balance of the ranges
depends on the sketch.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.operators.broadcast import bounded_broadcast

DEFAULT_RANGES = 256
_RANGE = "_order_range"


def _cut_points(df: DataFrame, key: str, ranges: int) -> list[float]:
    """Strictly increasing cut points of ``key`` at approximate quantiles (groups pooled)."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    row = df.agg(F.percentile_approx(F.col(key).cast("double"), probs, 10 * ranges).alias("q")).first()
    cuts = sorted({float(v) for v in (row["q"] or []) if v is not None})
    return cuts


def uniform_cuts(lo: float, hi: float, ranges: int) -> list[float]:
    """Evenly spaced cut points over [lo, hi]: balanced ranges for a uniform key (e.g. a hash)."""
    return [lo + (hi - lo) * i / ranges for i in range(1, ranges)]


def with_order_range(
    df: DataFrame, key: str, ranges: int = DEFAULT_RANGES, cuts: list[float] | None = None
) -> DataFrame:
    """Add ``_order_range``: a range number that grows with ``key`` (null keys are rejected).

    Without ``cuts`` the cut points come from an approximate-quantile pass over ``key``.
    """
    cuts = sorted(set(cuts)) if cuts is not None else _cut_points(df, key, ranges)
    if not cuts:
        return df.withColumn(_RANGE, F.lit(0))
    splits = [float("-inf"), *cuts, float("inf")]
    tmp = "_order_key_double"
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=_RANGE, handleInvalid="error").transform(
        df.withColumn(tmp, F.col(key).cast("double"))
    )
    return bucketed.drop(tmp).withColumn(_RANGE, F.col(_RANGE).cast("int"))


def _directed(c: str, descending: bool) -> Column:
    return F.col(c).desc() if descending else F.col(c).asc()


def running_totals(
    df: DataFrame,
    key: str,
    sum_cols: list[str],
    descending: bool = False,
    group_cols: list[str] | None = None,
    tie_cols: list[str] | None = None,
    ranges: int = DEFAULT_RANGES,
    next_cols: list[str] | None = None,
    cuts: list[float] | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum in ``key`` order, per group) for each ``c``.

    ``tie_cols`` break ties in ``key`` so the order is total.  For each ``c`` in
    ``next_cols``, ``next_<c>`` holds the value of the following row in order (null at
    the end of its group).  ``cuts`` (known range cut points) skips the sketch pass.
    """
    group_cols = group_cols or []
    tie_cols = tie_cols or []
    next_cols = next_cols or []
    ranged = with_order_range(df, key, ranges, cuts)
    order = [_directed(key, descending), *[_directed(t, descending) for t in tie_cols]]
    range_order = _directed(_RANGE, descending)

    # Totals and first-row values per range (one aggregation): at most groups x ranges rows.
    position = F.struct(F.col(key), *[F.col(t) for t in tie_cols])
    first_of = F.max_by if descending else F.min_by
    totals = ranged.groupBy(*group_cols, _RANGE).agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols],
        *[first_of(F.col(c), position).alias(f"_first_{c}") for c in next_cols],
    )
    across = Window.partitionBy(*group_cols).orderBy(range_order)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        _RANGE,
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.lead(f"_first_{c}").over(across).alias(f"_nextrange_{c}") for c in next_cols],
    )

    within = Window.partitionBy(*group_cols, _RANGE).orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Without groups there is one offset a range: no need to total the ranges once more to count them.
    most = None if group_cols else ranges if cuts is None else len(cuts) + 1
    out = ranged.join(bounded_broadcast(offsets, rows=most), on=[*group_cols, _RANGE], how="inner")
    out = out.withColumns(
        {f"cum_{c}": F.col(f"_off_{c}") + F.sum(c).over(running) for c in sum_cols}
    )
    if next_cols:
        range_rows = Window.partitionBy(*group_cols, _RANGE)
        is_last = F.row_number().over(within) == F.count(F.lit(1)).over(range_rows)
        out = out.withColumns(
            {
                f"next_{c}": F.when(is_last, F.col(f"_nextrange_{c}")).otherwise(F.lead(c).over(within))
                for c in next_cols
            }
        )
    drop = [_RANGE, *[f"_off_{c}" for c in sum_cols], *[f"_nextrange_{c}" for c in next_cols]]
    return out.drop(*drop)
