"""Text quality by a regularised quadratic discriminant over document statistics.

Each class is a normal distribution over twelve transformed statistics of a text.  The
score compares the two log-densities, computed with the Cholesky factors of the shrunken
class covariances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from velocast.llm.hashing import blocks, span_hashes, words

STATISTICS = (
    "length",
    "word length",
    "upper-case letters",
    "digits",
    "symbols",
    "exclamation marks",
    "sentence marks",
    "lines",
    "repeated words",
    "stuttered words",
    "repeated lines",
    "non-ASCII bytes",
)
_LOWER, _UPPER, _DIGIT, _SPACE, _LINE, _MARK, _SHOUT, _SYMBOL, _OTHER = range(9)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SYMBOL)
    for chars, kind in (
        ("abcdefghijklmnopqrstuvwxyz", _LOWER),
        ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER),
        ("0123456789", _DIGIT),
        (" \t\r\v\f", _SPACE),
        ("\n", _LINE),
        (".,;:?'\"()-", _MARK),
        ("!", _SHOUT),
    ):
        kinds[[ord(c) for c in chars]] = kind
    kinds[128:] = _OTHER
    return kinds


_KINDS = _byte_kinds()


@dataclass(frozen=True)
class QualityModel:
    """Log prior odds, and each class's mean and inverse Cholesky factor (class 0 first)."""

    log_odds: float
    means: np.ndarray
    whitening: np.ndarray
    log_volume: np.ndarray


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The ``STATISTICS`` of each whole text, as logarithms; null counts as the empty text."""
    out = [_statistics(data, offsets) for _, data, offsets in blocks(texts)]
    values = np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))
    offsets = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))


def fit_quality(
    labelled: DataFrame, statistics_col: str = "statistics", label_col: str = "quality", shrinkage: float = 0.02
) -> QualityModel | None:
    """Fit both classes from all labelled rows; None unless each class has a row.

    Tasks send only sums and cross-products of the statistics.  ``shrinkage`` moves each
    class covariance towards the diagonal of the pooled one, which keeps it invertible
    when a statistic never varies within a class.
    """
    rows = labelled.select(F.col(label_col).cast("int").alias("label"), F.col(statistics_col)).dropna()
    sums = rows.where("label in (0, 1)").mapInArrow(_moments, "label int, i int, value double")
    totals = sums.groupBy("label", "i").agg(F.sum("value").alias("value")).toPandas()
    d = len(STATISTICS)
    moments = np.zeros((2, 1 + d + d * d))
    moments[totals["label"], totals["i"]] = totals["value"]
    n = moments[:, 0]
    if not n.all():
        return None
    means = moments[:, 1 : 1 + d] / n[:, None]
    spreads = moments[:, 1 + d :].reshape(2, d, d) / n[:, None, None]
    spreads -= means[:, :, None] * means[:, None, :]
    pooled = np.diag(np.einsum("c,cii->i", n, spreads) / n.sum() + 1e-3)
    factors = np.linalg.cholesky((1 - shrinkage) * spreads + shrinkage * pooled)
    log_volume = np.log(np.einsum("cii->ci", factors)).sum(axis=1)
    return QualityModel(float(np.log(n[1] / n[0])), means, np.linalg.inv(factors), log_volume)


def quality_score(statistics: Column, model: QualityModel | None) -> Column:
    """Probability that a text with these statistics is good; 0.5 without a model."""

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
        if model is None:
            return pa.array(np.full(len(x), 0.5))
        density = [
            -0.5 * np.square((x - mean) @ white.T).sum(axis=1) - volume
            for mean, white, volume in zip(model.means, model.whitening, model.log_volume)
        ]
        odds = model.log_odds + density[1] - density[0]
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -700, 700))))

    return score(statistics)


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    length = np.diff(offsets)
    owner = np.repeat(np.arange(n), length)
    kinds = np.bincount(owner * 9 + _KINDS[data], minlength=n * 9).reshape(n, 9)
    starts, ends, first_word = words(data, offsets)
    n_words = np.diff(first_word)
    hashes = span_hashes(data, starts, ends, lower=True)
    same = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])
    stutters = same[np.maximum(first_word[1:] - 1, 0)] - same[np.minimum(first_word[:-1], len(same) - 2)]
    line_ends = np.flatnonzero(data == 10)
    bounds = np.unique(np.concatenate([offsets, line_ends + 1]))
    lines = span_hashes(data, bounds[:-1], bounds[1:])
    repeated_lines = _repeats(lines, np.searchsorted(bounds, offsets))

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log(part / np.maximum(whole, 1) + 1e-3)

    letters = kinds[:, _LOWER] + kinds[:, _UPPER]
    return np.stack(
        [
            np.log(length + 1.0),
            np.log((length - kinds[:, _SPACE] - kinds[:, _LINE] + 1) / (n_words + 1)),
            share(kinds[:, _UPPER], letters),
            share(kinds[:, _DIGIT], length),
            share(kinds[:, _SYMBOL], length),
            share(kinds[:, _SHOUT], length),
            share(kinds[:, _MARK], n_words),
            share(kinds[:, _LINE], n_words),
            share(_repeats(hashes, first_word), n_words),
            share(np.maximum(stutters, 0), n_words),
            share(repeated_lines, np.diff(np.searchsorted(bounds, offsets))),
            share(kinds[:, _OTHER], length),
        ],
        axis=1,
    )


def _repeats(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, how many of its items repeat an earlier one."""
    return np.array([b - a - len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])], dtype=np.int64)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per label: the number of rows, the sums and the cross-products of the statistics."""
    d = len(STATISTICS)
    total = np.zeros((2, 1 + d + d * d))
    for batch in batches:
        labels = batch.column(0).to_numpy()
        x = batch.column(1).flatten().to_numpy().reshape(-1, d)
        for label in (0, 1):
            part = x[labels == label]
            total[label] += np.concatenate([[len(part)], part.sum(axis=0), (part.T @ part).ravel()])
    label, i = np.indices(total.shape).astype(np.int32)
    yield pa.RecordBatch.from_arrays(
        [pa.array(label.ravel()), pa.array(i.ravel()), pa.array(total.ravel())], names=["label", "i", "value"]
    )
