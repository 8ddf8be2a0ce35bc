"""Mix sources to target weights by hash-seeded Poisson replication."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from velocast.llm.storage import stored
from velocast.operators.broadcast import bounded_broadcast


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    flatten: float = 0.5,
    total_ratio: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """Repeat documents so that each source reaches its target share, in random order.

    Shares are counted in characters.  A document of source ``s`` occurs ``Poisson(r_s)``
    times, with ``r_s`` chosen so that the source's expected size is its weight times
    ``total_ratio`` times the input size.  ``weights`` are relative; sources that they don't
    name are left out.  Without ``weights`` a source weighs its size to the power
    ``flatten``, which lifts small sources.  Null is a source of its own, named None.

    The number of copies and the order depend only on ``seed`` and the row's id and text,
    so a lost task repeats exactly.  Returns the input's columns; equal rows with equal ids
    occur equally often.
    """
    sizes = docs.groupBy(F.col(source_col).alias("name")).agg(
        F.sum(F.char_length(F.coalesce(text_col, F.lit(""))) + 1).alias("size")
    )
    if weights is None:
        targets = sizes.withColumn("weight", F.pow(F.col("size").cast("double"), F.lit(flatten)))
    else:
        given = docs.sparkSession.createDataFrame(
            [(name, float(weight)) for name, weight in weights.items()], "given string, weight double"
        )
        targets = sizes.join(F.broadcast(given), F.col("name").eqNullSafe(F.col("given"))).drop("given")
    targets = stored(targets, "sources")
    whole = targets.agg(F.sum("weight").alias("weight"), F.sum("size").alias("size")).first()
    scale = total_ratio * (whole["size"] or 0) / (whole["weight"] or 1.0)
    rates = targets.select("name", (F.col("weight") * scale / F.col("size")).alias("rate"))

    # The row travels as one column, so its column names can't clash with the ones used here.
    rows = docs.select(F.struct("*").alias("row"))
    key = [F.col(f"row.`{c}`") for c in (id_col, text_col)]
    rows = rows.join(bounded_broadcast(rates), F.col(f"row.`{source_col}`").eqNullSafe(F.col("name")))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(1 << 53))
    copies = (
        rows.withColumn("n", _poisson_quantile(draw, F.col("rate")))
        .where("n > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    )
    order = F.xxhash64(F.lit(seed + 1), "copy", *key)
    return copies.orderBy(order).select("row.*")


@F.arrow_udf(IntegerType())
def _poisson_quantile(u: pa.Array, rate: pa.Array) -> pa.Array:
    """Smallest n with ``P(Poisson(rate) <= n) > u``, summed up from 0 in log space."""
    u, rate = u.to_numpy(), rate.to_numpy()
    n = np.zeros(len(u), dtype=np.int32)
    log_p = -rate
    below = np.exp(log_p)
    # Past this many deviations the remaining probability is lost to rounding.
    last = np.ceil(rate + 12 * np.sqrt(rate) + 30)
    active = np.flatnonzero(below <= u)
    while len(active):
        n[active] += 1
        log_p[active] += np.log(rate[active] / n[active])
        below[active] += np.exp(log_p[active])
        active = active[(below[active] <= u[active]) & (n[active] < last[active])]
    return pa.array(n)
