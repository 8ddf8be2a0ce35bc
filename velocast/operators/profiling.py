"""Data-quality and statistical profiles.  Every profile is a handful of aggregations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from velocast.functions.numeric import is_missing, nan_to_null
from velocast.operators.dealing import deal_by_keys
from velocast.operators.ordered import running_totals
from velocast.session import shared_dir


def _floating(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}


def numeric_columns(df: DataFrame, exclude: list[str] | tuple[str, ...] = ()) -> list[str]:
    """Names of the numeric columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def null_counts(df: DataFrame, dataset: str) -> DataFrame:
    """Per column: missing values (null, or NaN in floating columns), in schema order.

    One aggregation pass; the wide result row is turned long with ``stack``.
    """
    floating = _floating(df)
    cols = df.columns
    wide = df.agg(*[F.count_if(is_missing(c, c in floating)).alias(f"m{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"{i + 1}, '{c}', m{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) as (position, column_name, missing_count)").select(
        F.lit(dataset).alias("dataset"),
        "column_name",
        F.col("position").cast("int"),
        F.col("missing_count").cast("bigint"),
    )


def quality_summary(df: DataFrame, dataset: str) -> DataFrame:
    """One row: rows, columns, missing cells and both duplicate counts.

    Identical rows compare all columns with null equal to null.  ``duplicate_members`` counts
    every row of a group of two or more, ``duplicate_extras`` the rows beyond the first.

    Rows are grouped by their full contents after one shuffle by a hash of them; they are
    counted first, to bound the different rows that a task holds.  A huge group of copies
    meets in one task, which holds a single row for it.
    """
    floating = _floating(df)
    missing_in_row = sum(
        (is_missing(c, c in floating).cast("long") for c in df.columns), F.lit(0).cast("long")
    )
    # Grouping by the hash as well keeps the rows where they were dealt.
    hashed = deal_by_keys(df.withColumn("_hash", F.xxhash64(*df.columns)), df.count(), "_hash")
    groups = hashed.groupBy("_hash", *df.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_miss", missing_in_row)
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.col("_n") * F.col("_miss")), F.lit(0)).cast("bigint").alias("missing_cells"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("duplicate_members"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_extras"),
    ).select(
        F.lit(dataset).alias("dataset"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        "missing_cells",
        "duplicate_members",
        "duplicate_extras",
    )


def schema_profile(df: DataFrame, dataset: str) -> DataFrame:
    """One row per column: position, name, Spark SQL type name, and the table's shape."""
    fields = df.schema.fields
    rows = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}'" for i, f in enumerate(fields)
    )
    count = df.agg(F.count(F.lit(1)).alias("row_count"))
    return count.selectExpr(
        f"stack({len(fields)}, {rows}) as (position, column_name, data_type)", "row_count"
    ).select(
        F.lit(dataset).alias("dataset"),
        F.col("position").cast("int"),
        "column_name",
        "data_type",
        F.col("row_count").cast("bigint"),
        F.lit(len(fields)).cast("int").alias("column_count"),
    )


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Linearly interpolated quantiles (position (n - 1) * q from 0) of each column, exactly.

    Nothing is gathered in one task: values are unpivoted and counted per
    (column, value), running counts come from bucketed running totals, and each wanted
    order statistic (at most two per probability and column, a broadcast table) is matched
    to the value whose count range holds it.  Null and NaN are skipped.
    Output: column_name, q, value.
    """
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    long = values.unpivot([], columns, "column_name", "v").where(F.col("v").isNotNull())
    # Read by several passes below: write the per-value counts once to the shared folder.
    shared_dir(df.sparkSession)
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt")).checkpoint(eager=True)
    sizes = {r["column_name"]: r["n"] for r in counts.groupBy("column_name").agg(F.sum("cnt").alias("n")).collect()}
    targets = []
    for c, n in sizes.items():
        for q in probs:
            pos = (n - 1) * q
            lo = int(pos // 1)
            targets.append((c, float(q), lo, min(lo + 1, n - 1), pos - lo))
    spark = df.sparkSession
    schema = "column_name string, q double, k_lo long, k_hi long, frac double"
    wanted = spark.createDataFrame(targets, schema)
    ranked = running_totals(counts, "v", ["cnt"], group_cols=["column_name"])
    # Each value covers 0-based positions [cum_cnt - cnt, cum_cnt).
    picks = wanted.select("column_name", "q", "frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("k_lo").alias("k")),
        F.struct(F.lit("hi").alias("side"), F.col("k_hi").alias("k")),
    )).alias("t")).select("column_name", "q", "frac", "t.side", "t.k")
    hit = ranked.join(
        F.broadcast(picks),
        (ranked["column_name"] == picks["column_name"])
        & (picks["k"] >= ranked["cum_cnt"] - ranked["cnt"])
        & (picks["k"] < ranked["cum_cnt"]),
        "inner",
    ).select(picks["column_name"], "q", "frac", "side", "v")
    lo_v = F.max(F.when(F.col("side") == "lo", F.col("v")))
    hi_v = F.max(F.when(F.col("side") == "hi", F.col("v")))
    return hit.groupBy("column_name", "q").agg(
        (lo_v + F.first("frac") * (hi_v - lo_v)).alias("value")
    )


def describe_numeric(df: DataFrame, columns: list[str], approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75, max per column; null and NaN skipped.

    Exact quartiles interpolate linearly at position (count - 1) * q (``exact_quantiles``,
    fully distributed); ``approx=True`` uses ``percentile_approx`` instead, one bounded
    sketch per column in the same pass as the other statistics.
    """
    stats = []
    for i, c in enumerate(columns):
        x = nan_to_null(F.col(c).cast("double"))
        fields = [
            F.lit(c).alias("column_name"),
            F.count(x).alias("count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
        ]
        if approx:
            fields.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("q"))
        stats.append(F.struct(*fields).alias(f"s{i}"))
    wide = df.agg(*stats)
    long = wide.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(columns))])).alias("s")).select("s.*")
    if approx:
        quart = long.select(
            "column_name",
            F.col("q")[0].cast("double").alias("p25"),
            F.col("q")[1].cast("double").alias("p50"),
            F.col("q")[2].cast("double").alias("p75"),
        )
    else:
        qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
        quart = qs.groupBy("column_name").agg(
            *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(n) for q, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
        )
    return long.join(quart, "column_name", "left").select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation for every ordered pair over rows where both values are present.

    Each row is expanded in memory (``stack``) to one (pair, a, b) entry per unordered pair
    with both values present; a grouped aggregation by pair (map-side combined, so at most
    pairs x tasks rows are shuffled) gives the co-moments.  Each unordered pair is computed
    once and emitted in both orders, so the matrix is symmetric by construction.  Null when
    fewer than two pairs or either side is constant there.
    """
    pairs = [(a, columns[j]) for i, a in enumerate(columns) for j in range(i, len(columns))]
    index = {c: i for i, c in enumerate(columns)}
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(f"_v{i}") for i, c in enumerate(columns)])
    rows = ", ".join(f"{k}, _v{index[a]}, _v{index[b]}" for k, (a, b) in enumerate(pairs))
    long = values.selectExpr(f"stack({len(pairs)}, {rows}) as (pair, a, b)").where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    moments = long.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("a", "b").alias("sxy"),
        F.var_pop("a").alias("saa"),
        F.var_pop("b").alias("sbb"),
    )
    names = F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y")) for a, b in pairs])
    n, sxy, saa, sbb = (F.col(c) for c in ("n", "sxy", "saa", "sbb"))
    valid = (n >= 2) & (saa > 0) & (sbb > 0)
    same = names[F.col("pair")]["x"] == names[F.col("pair")]["y"]
    corr = F.when(valid & same, F.lit(1.0)).when(
        valid, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(saa * sbb)))
    )
    found = moments.select(
        names[F.col("pair")]["x"].alias("x"), names[F.col("pair")]["y"].alias("y"), n.alias("n"), corr.alias("c")
    )
    # Pairs with no complete row still get a row: n_pairs 0, correlation null.
    spine = df.sparkSession.createDataFrame(pairs, "x string, y string")
    full = spine.join(F.broadcast(found), ["x", "y"], "left")
    both = F.array(
        F.struct(F.col("x").alias("column_a"), F.col("y").alias("column_b")),
        F.struct(F.col("y").alias("column_a"), F.col("x").alias("column_b")),
    )
    return (
        full.select(F.explode(F.array_distinct(both)).alias("k"), "n", "c")
        .select(
            "k.column_a",
            "k.column_b",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_pairs"),
            F.col("c").cast("double").alias("correlation"),
        )
    )


def _range_of(values: DataFrame, x: str) -> tuple[float | None, float | None, int, float | None]:
    row = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n"), F.stddev_samp(x).alias("s")).first()
    return row["lo"], row["hi"], row["n"], row["s"]


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max; bin i holds lo_i <= x < hi_i, the last also x = max.

    A constant column is widened to [x - 0.5, x + 0.5].  Empty bins are included.  Only the
    min and max reach the driver; rows are counted per bin in one aggregation.
    """
    spark = df.sparkSession
    x = nan_to_null(F.col(column).cast("double"))
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    lo, hi, n, _ = _range_of(values, "x")
    schema = "bin int, bin_lo double, bin_hi double, count bigint"
    if n == 0:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins

    def edge_lo(b):
        return F.lit(lo) + (b - F.lit(1)).cast("double") * F.lit(w)

    guess = F.least(F.greatest(F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(1)), F.lit(bins))
    fixed = (
        F.when(F.col("x") < edge_lo(guess), guess - 1)
        .when((guess < bins) & (F.col("x") >= edge_lo(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = values.select(F.greatest(F.least(fixed, F.lit(bins)), F.lit(1)).alias("bin")).groupBy("bin").count()
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        spine.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            edge_lo(F.col("bin")).alias("bin_lo"),
            (F.lit(lo) + F.col("bin").cast("double") * F.lit(w)).alias("bin_hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def kernel_density(df: DataFrame, column: str, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced x from min to max.

    Bandwidth ``s * n ** (-1/5)`` (Scott's rule, s the sample deviation).  Values are first
    reduced to (value, multiplicity); each distinct value then adds its weighted kernel to
    every grid point and the grid sums combine map-side, so the shuffle is at most
    ``points`` rows per task.  ``expected_count`` scales the density to the histogram.
    """
    spark = df.sparkSession
    x = nan_to_null(F.col(column).cast("double"))
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    lo, hi, n, s = _range_of(values, "x")
    schema = "point int, x double, density double, expected_count double"
    if n == 0 or s is None or s == 0:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    bin_width = (hi - lo) / bins
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    distinct = values.groupBy("x").agg(F.count(F.lit(1)).alias("m"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contributions = distinct.select(
        F.posexplode(
            F.transform(
                grid,
                lambda i: F.col("m") * F.exp(-F.pow((F.lit(lo) + i.cast("double") * F.lit(step) - F.col("x")) / F.lit(h), 2) / 2),
            )
        ).alias("point", "k")
    )
    sums = contributions.groupBy("point").agg(F.sum("k").alias("k"))
    return sums.select(
        F.col("point").cast("int"),
        (F.lit(lo) + F.col("point").cast("double") * F.lit(step)).alias("x"),
        (F.col("k") * F.lit(norm)).alias("density"),
        (F.col("k") * F.lit(norm) * F.lit(float(n)) * F.lit(bin_width)).alias("expected_count"),
    )


def fixed_width_bins(x, width: float = 5.0):
    """Right-closed bin ``(bin_lo, bin_hi]`` of ``width`` starting at 0; null for x <= 0."""
    v = nan_to_null(x)
    hi = F.when(v > 0, F.ceil(v / F.lit(width)).cast("double") * F.lit(width))
    return hi - F.lit(width), hi


def binned_label_counts(df: DataFrame, column: str, label: str, width: float = 5.0, labels=(0, 1)) -> DataFrame:
    """Counts per right-closed bin and label, from (0, width] up to the bin of the maximum.

    Every bin has one row per label, zero when empty; the bin spine is generated from the
    largest value only.
    """
    spark = df.sparkSession
    lo, hi = fixed_width_bins(F.col(column).cast("double"), width)
    binned = df.select(hi.alias("bin_hi"), F.col(label).alias("label")).where(F.col("bin_hi").isNotNull())
    counts = binned.groupBy("bin_hi", "label").agg(F.count(F.lit(1)).alias("count"))
    top = binned.agg(F.max("bin_hi").alias("m")).first()["m"]
    n_bins = int(round(top / width)) if top is not None else 0
    spine = spark.range(1, n_bins + 1).select(
        (F.col("id").cast("double") * F.lit(width)).alias("bin_hi"),
        F.explode(F.array(*[F.lit(v).cast("bigint") for v in labels])).alias("label"),
    )
    return spine.join(counts, ["bin_hi", "label"], "left").select(
        (F.col("bin_hi") - F.lit(width)).alias("bin_lo"),
        "bin_hi",
        F.col("label").cast("bigint").alias(label),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def rate_by_level(
    df: DataFrame, features: list[str], target: str, rate_name: str = "rate", z: float = 1.959963984540054
) -> DataFrame:
    """Mean of a 0/1 ``target`` per level of each feature, with a Wilson 95% interval.

    The features are unpivoted to (feature, level) and grouped once.  The Wilson score
    interval always contains the rate, stays inside [0, 1] and narrows as n grows.
    """
    levels = df.select(F.col(target).cast("double").alias("_y"), *[F.col(f).cast("bigint").alias(f) for f in features])
    long = levels.unpivot(["_y"], features, "feature", "level")
    g = long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("p"))
    n = F.col("n").cast("double")
    z2 = F.lit(z * z)
    denom = F.lit(1.0) + z2 / n
    center = (F.col("p") + z2 / (F.lit(2.0) * n)) / denom
    half = F.lit(z) / denom * F.sqrt(F.col("p") * (F.lit(1.0) - F.col("p")) / n + z2 / (F.lit(4.0) * n * n))
    return g.select(
        "feature",
        "level",
        F.col("n").cast("bigint").alias("n"),
        F.col("p").alias(rate_name),
        F.least(F.col("p"), F.greatest(F.lit(0.0), center - half)).alias("ci_low"),
        F.greatest(F.col("p"), F.least(F.lit(1.0), center + half)).alias("ci_high"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count of each non-null value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
