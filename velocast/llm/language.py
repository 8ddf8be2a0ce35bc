"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.hashing import blocks, characters, gram_buckets, letters_only

UNKNOWN = "und"
GRAM_SIZES = (1, 2, 3)
BUCKET_BITS = 16


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages in alphabetical order and the broadcast log-probability matrix."""

    languages: list[str]
    log_probabilities: Broadcast  # one row per bucket, one column per language


def fit_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5
) -> LanguageModel:
    """Count hashed n-grams per language over all rows with a text and a language.

    Tasks send one count per language and bucket, so neither the shuffle nor the result
    grows with the length of the texts.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = labelled.mapInArrow(_count_grams, "lang string, bucket int, n long")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((1 << BUCKET_BITS, len(languages)), smoothing)
    table[rows["bucket"].to_numpy(), np.searchsorted(languages, rows["lang"])] += rows["n"].to_numpy()
    log_probabilities = np.log(table / table.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, docs.sparkSession.sparkContext.broadcast(log_probabilities))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score>`` of the likeliest language of each whole text.

    The score is the language's posterior probability under equal priors.  A text that is
    null or has no letter is ``und`` with score 0, as is every text if nothing was learned.
    """
    languages = np.array([*model.languages, UNKNOWN], dtype=object)
    shared = model.log_probabilities

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        best, scores = [], []
        for _, data, offsets in blocks(texts):
            found, score = _classify(data, offsets, shared.value)
            best.append(found)
            scores.append(score)
        names = languages[np.concatenate(best)] if best else []
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
            names=["lang", "score"],
        )

    return identify(text)


def _text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of a block, its text offsets, and one row of buckets per n-gram size."""
    codes, first = characters(data, offsets)
    codes = letters_only(codes)
    return codes, first, np.stack([gram_buckets(codes, size, BUCKET_BITS) for size in GRAM_SIZES])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).to_numpy(zero_copy_only=False)
        for row, data, offsets in blocks(batch.column(1)):
            codes, first, grams = _text_grams(data, offsets)
            names, which = np.unique(langs[row : row + len(offsets) - 1].astype(str), return_inverse=True)
            owner = np.repeat(which, np.diff(first))
            for i, name in enumerate(names):
                # A run that starts outside a word says nothing about the language.
                chosen = grams[:, (owner == i) & (codes != 0x20)].ravel()
                total = counts.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
                total += np.bincount(chosen, minlength=1 << BUCKET_BITS)
    for name, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])],
            names=["lang", "bucket", "n"],
        )


def _classify(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the best language (or one past the last) and its posterior, for each text."""
    n_languages = table.shape[1]
    codes, first, grams = _text_grams(data, offsets)
    inside = np.flatnonzero(codes != 0x20)
    start = np.searchsorted(inside, first)
    total = np.zeros((len(offsets) - 1, n_languages))
    lettered = np.flatnonzero(np.diff(start))
    if not len(lettered) or not n_languages:
        return np.full(len(total), n_languages), np.zeros(len(total))
    for buckets in grams:
        total[lettered] += np.add.reduceat(table[buckets[inside]], start[lettered], axis=0, dtype=np.float64)
    share = np.exp(total - total.max(axis=1, keepdims=True))
    best = np.full(len(total), n_languages)
    best[lettered] = total[lettered].argmax(axis=1)
    score = np.zeros(len(total))
    score[lettered] = 1 / share[lettered].sum(axis=1)
    return best, score
