"""Toxicity by multiple-instance learning: sentence scores learned from document labels.

Each sentence has a probability of being toxic, and a document is toxic if any of its
sentences is (noisy-or).  Training sees only document labels, yet the fitted sentence
scores point to the offending sentences.

A sentence is judged by its telling words, those that toxic documents hold clearly more often
than clean ones.  One without such words can't be toxic, so a text's score doesn't grow with
its length alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.hashing import blocks, character_span_hashes, characters, letters_only

SAMPLE_PER_CLASS = 2500
# How many missed toxic documents weigh as much as one clean document that is flagged.
CLEAN_WEIGHT = 4.0
_ENDS_SENTENCE = np.array([ord(c) for c in ".!?\n。！？"], dtype=np.uint32)
# From here on, scripts mostly put no spaces between words.
_FIRST_UNSPACED = 0x2E80


@dataclass(frozen=True)
class ToxicWords:
    """Telling words as sorted hashes, what each adds to a sentence's log-odds, and where these begin."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_per_class: int = SAMPLE_PER_CLASS,
    steps: int = 200,
) -> Broadcast:
    """Fit the weights of telling words from labelled documents; returns broadcast ``ToxicWords``.

    At most ``sample_per_class`` documents of each label are used, chosen by the hash of
    their id.  Without documents of both labels every score is 0.
    """
    chosen = None
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(sample_per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    sample = texts.join(F.broadcast(chosen), "id").select("toxic", "text")
    rows = sample.mapInArrow(_sentence_words, "toxic int, words binary, sentences binary").toArrow()
    weights = _fit_noisy_or(
        rows["toxic"].to_numpy(),
        [np.frombuffer(x, np.uint64) for x in rows["words"].to_pylist()],
        [np.frombuffer(x, np.int32) for x in rows["sentences"].to_pylist()],
        steps,
    )
    return docs.sparkSession.sparkContext.broadcast(weights)


def toxicity(text: Column, weights: Broadcast, threshold: float = 0.3) -> Column:
    """``struct<score, sentences>`` of each whole text.

    ``score`` is the probability that any sentence is toxic.  ``sentences`` lists those of at
    least ``threshold`` as ``(start, length, score)``, counted in characters.  Null and empty
    texts score 0 and have no sentences.
    """

    @F.arrow_udf("score double, sentences array<struct<start: int, length: int, score: double>>")
    def judge(texts: pa.Array) -> pa.Array:
        scores, spans = [], []
        for _, data, offsets in blocks(texts):
            score, found = _judge(data, offsets, weights.value, threshold)
            scores.append(score)
            spans += found
        kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(scores) if scores else [], pa.float64()), pa.array(spans, kind)],
            names=["score", "sentences"],
        )

    return judge(text)


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the sentence of each, starts of all sentences, and each text's first character.

    A word is a run of letters in lower case.  In scripts without spaces every letter counts as
    a word together with the next one.
    """
    codes, first = characters(data, offsets)
    begins = np.zeros(len(codes) + 1, dtype=bool)
    begins[1:] = np.isin(codes, _ENDS_SENTENCE)
    begins[first] = True
    starts = np.flatnonzero(begins[:-1])
    letters = letters_only(codes)
    inside = letters != 0x20
    unspaced = letters >= _FIRST_UNSPACED
    opens = begins[:-1] | unspaced
    opens[1:] |= ~inside[:-1] | unspaced[:-1]
    word = np.flatnonzero(inside & opens)
    closes = np.append(np.flatnonzero(opens | ~inside), len(codes))
    ends = closes[np.searchsorted(closes, word, side="right")]
    pairs = unspaced[word] & np.append(inside, False)[ends] & ~begins[ends]
    hashes = character_span_hashes(letters, word, ends + pairs)
    return hashes, np.searchsorted(starts, word, side="right") - 1, starts, first


def _sentence_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each sentence, one row per document."""
    for batch in batches:
        out = []
        for _, data, offsets in blocks(batch.column(1)):
            hashes, sentence, starts, first = _sentences(data, offsets)
            bounds = np.searchsorted(sentence, np.searchsorted(starts, first))
            for a, b in zip(bounds[:-1], bounds[1:]):
                order = np.lexsort((hashes[a:b], sentence[a:b]))
                word, number = hashes[a:b][order], np.unique(sentence[a:b][order], return_inverse=True)[1]
                new = np.append(True, (np.diff(number) > 0) | (word[1:] != word[:-1]))[: len(word)]
                out.append((word[new].tobytes(), number[new].astype(np.int32).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([x[0] for x in out], pa.binary()), pa.array([x[1] for x in out], pa.binary())],
            names=["toxic", "words", "sentences"],
        )


def _fit_noisy_or(labels: np.ndarray, words: list[np.ndarray], sentences: list[np.ndarray], steps: int) -> ToxicWords:
    """The telling words and the weights that maximise the noisy-or likelihood."""
    usable = [i for i, w in enumerate(words) if len(w)]
    toxic = labels[usable] == 1
    if toxic.all() or not toxic.any():
        return ToxicWords(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    document = np.repeat(np.arange(len(usable)), [len(words[i]) for i in usable])
    known, word = np.unique(np.concatenate([words[i] for i in usable]), return_inverse=True)
    chosen = _telling_words(word, document, toxic)[word]
    if not chosen.any():
        return ToxicWords(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    # Only sentences with telling words take part.
    sentence = document.astype(np.int64) << 32 | np.concatenate([sentences[i] for i in usable])
    present, sentence = np.unique(sentence[chosen], return_inverse=True)
    used, word, n_uses = np.unique(word[chosen], return_inverse=True, return_counts=True)
    owner = present >> 32
    # Steps grow for rarer words, though less than their rarity.
    rate = 2 / np.sqrt(n_uses / len(toxic))
    w, bias, decay = np.zeros(len(used)), -4.0, 1e-5
    speed, bias_speed = np.zeros(len(used)), 0.0
    for _ in range(steps):
        z = bias + np.bincount(sentence, weights=w[word], minlength=len(owner))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(owner, weights=np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(toxic)))
        slope = np.where(toxic, clean / np.maximum(1 - clean, 1e-12), -CLEAN_WEIGHT)[owner] * p / len(toxic)
        speed = 0.9 * speed + rate * (np.bincount(word, weights=slope[sentence], minlength=len(used)) - decay * w)
        bias_speed = 0.9 * bias_speed + 0.6 * slope.sum()
        w += speed
        bias += bias_speed
    return ToxicWords(known[used], w, bias)


def _telling_words(
    word: np.ndarray, document: np.ndarray, toxic: np.ndarray, least: int = 4, deviations: float = 5.0
) -> np.ndarray:
    """Which words occur in toxic documents significantly more often than in clean ones.

    So many words are compared that a smaller deviation would often be chance.
    """
    n_words = word.max() + 1
    each = np.unique(document.astype(np.int64) * n_words + word)
    document, word = np.divmod(each, n_words)
    in_toxic, in_clean = (np.bincount(word[toxic[document] == kind], minlength=n_words) for kind in (True, False))
    n_toxic, n_clean = toxic.sum(), (~toxic).sum()
    pooled = (in_toxic + in_clean + 1) / (len(toxic) + 2)
    error = np.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_clean))
    return (in_toxic + in_clean >= least) & (in_toxic / n_toxic - in_clean / n_clean >= deviations * error)


def _judge(data: np.ndarray, offsets: np.ndarray, model: ToxicWords, threshold: float) -> tuple[np.ndarray, list]:
    n_texts, n_words = len(offsets) - 1, len(model.words)
    spans: list[list] = [[] for _ in range(n_texts)]
    if not len(data) or not n_words:
        return np.zeros(n_texts), spans
    hashes, sentence, starts, first = _sentences(data, offsets)
    place = np.minimum(np.searchsorted(model.words, hashes), n_words - 1)
    telling = model.words[place] == hashes
    # A word counts once per sentence, as in training.
    sentence, place = np.divmod(np.unique(sentence[telling] * n_words + place[telling]), n_words)
    present, number = np.unique(sentence, return_inverse=True)
    z = np.bincount(number, weights=model.weights[place], minlength=len(present)) + model.bias
    p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    owner = np.searchsorted(first, starts[present], side="right") - 1
    score = -np.expm1(np.bincount(owner, weights=np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=n_texts))
    ends = np.append(starts[1:], first[-1])
    for i in np.flatnonzero(p >= threshold):
        begin, end, text = starts[present[i]], ends[present[i]], owner[i]
        spans[text].append({"start": begin - first[text], "length": end - begin, "score": p[i]})
    return np.clip(score, 0, 1), spans
