"""A filter of fixed size that tells which ids can't belong to a set."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

WORDS = 1 << 20


def may_contain(ids: DataFrame, column: str, tested: Column) -> Column:
    """True where ``tested`` may be among the ids; false only where it surely isn't.

    The ids are marked in a bitmap of 8 MB, whatever their number.  Use it before a join, to
    move fewer rows; with very many ids it lets more rows pass, and the join still decides.
    """

    marks = ids.select(F.xxhash64(column).alias("h")).selectExpr(
        f"pmod(h, {WORDS}) as word", "shiftleft(1L, cast(pmod(shiftright(h, 32), 64) as int)) as bit"
    )
    rows = marks.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(WORDS, dtype=np.int64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    shared = ids.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf(BooleanType())
    def marked(hashes: pa.Array) -> pa.Array:
        h = hashes.to_numpy()
        return pa.array((shared.value[h % WORDS] >> ((h >> 32) % 64)) & 1 == 1)

    return marked(F.xxhash64(tested))
