"""Model preparation: exact seeded splits, class weights and standardization."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions.numeric import nan_to_null
from velocast.operators.ordered import running_totals, uniform_cuts

SPLIT = "split"
_HASH = "_split_hash"
# The first ranges share the top 12 bits of the hash; each division takes 12 more.
_FIRST_SHIFT = 52
_SMALL_RANGE = 10_000


def seeded_hash(key: str, seed: int) -> F.Column:
    """A 64-bit hash of (seed, key): a row's place in the shuffled order.

    It depends only on the seed and the key value, never on row order or partitioning.
    """
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def class_quotas(counts: dict, test_size: float) -> dict:
    """Test rows per class: floor(test_size * n_c) each, then the remaining seats of
    ceil(test_size * n) one by one to the largest fractional parts (ties: smaller label)."""
    n = sum(counts.values())
    target = math.ceil(test_size * n - 1e-9)
    base = {c: math.floor(test_size * k + 1e-9) for c, k in counts.items()}
    left = target - sum(base.values())
    order = sorted(counts, key=lambda c: (-(test_size * counts[c] - base[c]), c))
    for c in order[: max(left, 0)]:
        base[c] += 1
    return base


def exact_split(
    df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42, strata: str | None = None
) -> DataFrame:
    """Add ``split`` ('train'/'test') with exact sizes, reproducible from seed and key.

    Rows are ordered by ``seeded_hash`` (ties by key).  Without ``strata`` the first
    floor((1 - test_size) * n) rows train.  With ``strata`` each class gets its quota of
    test rows (``class_quotas``), so class proportions are kept.  Rows are counted per range
    of the hash and only the range that holds the cut is looked into; then every row is
    labelled by comparison, without a shuffle.
    """
    hashed = df.withColumn(_HASH, seeded_hash(key, seed))
    group = F.lit(0) if strata is None else F.col(strata)
    counts: dict = {}
    for r in hashed.groupBy(group.alias("c"), F.shiftright(_HASH, _FIRST_SHIFT).alias("r")).count().collect():
        counts.setdefault(r["c"], {})[r["r"]] = r["count"]
    sizes = {c: sum(ranges.values()) for c, ranges in counts.items()}
    if strata is None:
        n_train = {c: math.floor((1 - test_size) * n + 1e-9) for c, n in sizes.items()}
    else:
        quotas = class_quotas(sizes, test_size)
        n_train = {c: sizes[c] - quotas[c] for c in sizes}
    trains = F.lit(False)
    for c, n in n_train.items():
        if n == 0:
            continue
        last = _nth_place(hashed.where(group == F.lit(c)), key, n, counts[c])
        if last is None:
            return _ranked_split(hashed, key, group, n_train)
        before = (F.col(_HASH) < last[0]) | ((F.col(_HASH) == last[0]) & (F.col(key) <= F.lit(last[1])))
        trains = trains | ((group == F.lit(c)) & before)
    return hashed.withColumn(SPLIT, F.when(trains, "train").otherwise("test")).drop(_HASH)


def _nth_place(rows: DataFrame, key: str, n: int, counts: dict[int, int]) -> tuple | None:
    """Hash and key of the ``n``-th row; None if the row after it repeats them.

    ``counts`` are the rows per range of the hash.  Ranges are divided until one is small.
    """
    shift = _FIRST_SHIFT
    while True:
        for chosen in sorted(counts):
            if n <= counts[chosen]:
                break
            n -= counts[chosen]
        rows = rows.where(F.shiftright(_HASH, shift) == chosen)
        if counts[chosen] <= _SMALL_RANGE:
            places = sorted(tuple(r) for r in rows.select(_HASH, F.col(key)).collect())
            return None if places[n - 1 : n] == places[n : n + 1] else places[n - 1]
        if shift < 12:  # many rows repeat one key
            return None
        shift -= 12
        counts = {r["r"]: r["count"] for r in rows.groupBy(F.shiftright(_HASH, shift).alias("r")).count().collect()}


def _ranked_split(hashed: DataFrame, key: str, group: Column, n_train: dict) -> DataFrame:
    """Split by running counts: needed only where the cut parts rows that repeat one key."""
    cuts = uniform_cuts(-(2.0**63), 2.0**63, 256)
    rows = hashed.withColumns({"_one": F.lit(1), "_class": group})
    ranked = running_totals(rows, _HASH, ["_one"], group_cols=["_class"], tie_cols=[key], cuts=cuts)
    wanted = F.create_map(*[F.lit(x) for pair in n_train.items() for x in pair])
    split = F.when(F.col("cum__one") <= wanted[F.col("_class")], "train").otherwise("test")
    return ranked.withColumn(SPLIT, split).select(*[c for c in hashed.columns if c != _HASH], SPLIT)


def complete_cases(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose ``columns`` are all present (not null, not NaN)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & nan_to_null(F.col(c).cast("double")).isNotNull()
    return df.where(cond)


def balanced_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: class_count and weight = n / (k * class_count)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("class_count"))
    every_class = Window.partitionBy()  # one row per class: a handful of rows
    n = F.sum("class_count").over(every_class)
    k = F.count(F.lit(1)).over(every_class)
    return counts.select(
        label,
        F.col("class_count").cast("bigint"),
        (n / (k * F.col("class_count"))).cast("double").alias("weight"),
    )


def with_class_weights(df: DataFrame, label: str, out: str = "weight") -> tuple[DataFrame, dict]:
    """Attach the balanced class weight of each row; returns the weights by class too."""
    weights = {r[label]: r["weight"] for r in balanced_class_weights(df, label).collect()}
    mapping = F.create_map(*[x for c, w in weights.items() for x in (F.lit(c), F.lit(float(w)))])
    return df.withColumn(out, mapping[F.col(label)]), weights


def fit_scaler(train: DataFrame, columns: list[str], ddof: int = 0) -> DataFrame:
    """Per column: n, mean, std (population for ddof=0, sample for ddof=1) and scale.

    ``scale`` is the deviation, or 1 when it is 0 (or undefined), so scaling never divides
    by zero.
    """
    dev = F.stddev_pop if ddof == 0 else F.stddev_samp
    stats = train.agg(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(nan_to_null(F.col(c).cast("double"))).alias("n"),
                F.avg(nan_to_null(F.col(c).cast("double"))).alias("mean"),
                dev(nan_to_null(F.col(c).cast("double"))).alias("std"),
            ).alias(f"s{i}")
            for i, c in enumerate(columns)
        ]
    )
    long = stats.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(columns))])).alias("s"))
    return long.select(
        "s.column_name",
        F.col("s.n").cast("bigint").alias("n"),
        "s.mean",
        "s.std",
        F.when(F.col("s.std").isNull() | (F.col("s.std") == 0), F.lit(1.0)).otherwise(F.col("s.std")).alias("scale"),
    )


def scaler_params(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """The fitted (mean, scale) per column, as driver-side numbers (one row per column)."""
    return {r["column_name"]: (r["mean"], r["scale"]) for r in stats.collect()}


def apply_scaler(df: DataFrame, params: dict[str, tuple[float, float]], suffix: str = "") -> DataFrame:
    """``(x - mean) / scale`` for each fitted column, as ``<column><suffix>``."""
    return df.withColumns(
        {
            f"{c}{suffix}": (F.col(c).cast("double") - F.lit(mean)) / F.lit(scale)
            for c, (mean, scale) in params.items()
        }
    )
