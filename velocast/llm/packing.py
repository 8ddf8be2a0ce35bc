"""Pack documents into training sequences next to lexically similar ones.

Documents are dealt to shards by content: each goes where the most documents share one of its
weightiest words.  Within a shard an inverted index with BM25 weights, whose word rarity and
mean length are those of all documents, finds, for the document that opens a window, the unused documents closest to it; they fill the
window in that order.  The document that crosses the end of the window continues in the
next one and becomes its seed.  So no document is repeated or dropped, and nothing is left
empty: the last, shorter window of a shard is cut into pieces of power-of-two length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.hashing import blocks
from velocast.llm.storage import stored
from velocast.llm.tokenizing import word_hashes, word_tokenizer

SHARD_DOCUMENTS = 512
K1, B = 1.2, 0.75
# Words whose document counts every task holds, the most widespread ones; 12 bytes each.
COUNTED_WORDS = 2_000_000
# Weightiest words of a document that may decide its shard.
LEADING_WORDS = 8


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 2048,
    end_id: int = 1,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Cut all documents into pieces and place them in sequences of at most ``window`` ids.

    A document is its token ids followed by ``end_id``; null texts count as empty.  Returns
    one row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in
    the sequence.  Every row is packed, also rows that repeat an id; many equal rows are
    spread over the shards.  ``tokenizer_path`` names a file that every executor can open.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    repeats = rows.groupBy("doc_id", F.xxhash64("text").alias("text_hash")).agg(F.count("*").alias("n"))
    total, most = repeats.agg(F.sum("n"), F.max("n")).first()
    n_shards = max(1, -(-(total or 0) // shard_documents))
    key = ["doc_id", "text"]
    if n_shards > 1 and most * 8 > shard_documents:
        rows = _numbered_copies(rows)
        key.append("copy")
    # Sent once to each worker; within a function it would be held twice, and again for each task.
    vocabulary = docs.sparkSession.sparkContext.broadcast(_count_words(rows, total or 0))
    rows = rows.select("doc_id", "text", F.xxhash64(*key).alias("spread"))
    if n_shards > 1:
        rows = _deal_by_content(rows, vocabulary, shard_documents)
    else:
        rows = rows.withColumn("shard", F.lit(0).cast("long"))
    rows = rows.select("doc_id", "text", "shard")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _pack_shard(key[0].as_py(), table, tokenizer_path, window, end_id, vocabulary.value)

    return rows.groupBy("shard").applyInArrow(
        pack,
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def _numbered_copies(rows: DataFrame, step: int = 1 << 16) -> DataFrame:
    """The same rows, equal ones numbered from 0 as ``copy``.

    Equal rows are counted before they are shuffled, and written out again in short runs.
    """
    counted = rows.groupBy("doc_id", "text").agg(F.count("*").alias("n"))
    runs = counted.withColumn("first", F.explode(F.expr(f"sequence(0L, n - 1, {step}L)")))
    return runs.select(
        "doc_id", "text", F.explode(F.expr(f"sequence(first, least(first + {step}, n) - 1)")).alias("copy")
    )


@dataclass
class _Vocabulary:
    """In how many of all documents each word is found; words left out are in ``fewer`` at most."""

    words: np.ndarray  # sorted hashes
    counts: np.ndarray
    fewer: int
    documents: int
    mean_length: float

    def places(self, words: np.ndarray) -> np.ndarray:
        """Place of each word in ``words``, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def weights(self, places: np.ndarray, uses: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """BM25 weights of words used so often in documents of these lengths."""
        found = np.append(self.counts, self.fewer)[places]
        rarity = np.log1p((self.documents - found + 0.5) / (found + 0.5))
        return rarity * uses * (K1 + 1) / (uses + K1 * (1 - B + B * lengths / max(self.mean_length, 1e-9)))


def _word_uses(hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(distinct words, word, document, uses)``: the last three for each word of each document."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    words, word = np.unique(hashes, return_inverse=True)
    pairs, uses = np.unique(word.astype(np.int64) * len(lengths) + owner, return_counts=True)
    return words, *np.divmod(pairs, len(lengths)), uses


def _count_words(rows: DataFrame, documents: int, most: int = COUNTED_WORDS) -> _Vocabulary:
    """Count the documents of each word; rare words are left out where there are too many."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0)):
                hashes, first = word_hashes(data, offsets)
                words, word, _, _ = _word_uses(hashes, np.diff(first))
                # The row without a word counts all words.
                found = pa.array([*words.view(np.int64).tolist(), None], pa.int64())
                n = np.append(np.bincount(word, minlength=len(words)), len(hashes))
                yield pa.RecordBatch.from_arrays([found, pa.array(n, pa.int64())], names=["word", "n"])

    counted = rows.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = stored(counted.where("n > 1 or word is null"), "word-counts")
    length = counted.where("word is null").agg(F.sum("n")).first()[0] or 0
    shared = counted.where("word is not null")
    least, held = 2, 0
    for level in shared.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).collect():
        held += level.words
        if held > most:
            least = level.n + 1
            break
    table = shared.where(F.col("n") >= least).toArrow()
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    counts = table["n"].to_numpy()[order].astype(np.int32)
    return _Vocabulary(words[order], counts, least - 1, documents, length / max(documents, 1))


def _deal_by_content(rows: DataFrame, vocabulary: Broadcast[_Vocabulary], shard_documents: int) -> DataFrame:
    """``rows`` with a ``shard`` of about ``shard_documents`` rows that share weighty words.

    Every document names its weightiest words and follows the one that most others name too,
    of those that a shard can hold.  Followers of one word stay together; only if they are more
    than a shard holds they are spread over several by ``spread``.
    """
    n_words = len(vocabulary.value.words)

    @F.arrow_udf("array<int>")
    def leading(text: pa.Array) -> pa.Array:
        out = [np.zeros((0, LEADING_WORDS), np.int32)]
        for _, data, offsets in blocks(text):
            hashes, first = word_hashes(data, offsets)
            lengths = np.diff(first)
            words, word, document, uses = _word_uses(hashes, lengths)
            place = vocabulary.value.places(words)[word]
            known = place >= 0
            place, document, uses = place[known], document[known], uses[known]
            weight = vocabulary.value.weights(place, uses, lengths[document])
            order = np.lexsort((place, -weight, document))
            place, document = place[order], document[order]
            rank = np.arange(len(place)) - np.searchsorted(document, document)
            top = rank < LEADING_WORDS
            # The last place stands for no word.
            named = np.full((len(lengths), LEADING_WORDS), n_words, np.int32)
            named[document[top], rank[top]] = place[top]
            out.append(np.sort(named, axis=1))
        flat = np.concatenate(out).ravel()
        return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, LEADING_WORDS, dtype=np.int32), pa.array(flat))

    def totals(words: DataFrame) -> np.ndarray:
        found = words.groupBy("word").agg(F.count("*").alias("n")).toArrow()
        out = np.zeros(n_words + 1, np.int64)
        out[found["word"].to_numpy()] = found["n"].to_numpy()
        return out

    rows = stored(rows.withColumn("leading", leading("text")), "leading-words")
    named = totals(rows.select(F.explode("leading").alias("word")).where(F.col("word") < n_words))
    # Words that too many name come after all others, and no word last.
    appeal = np.where(named <= shard_documents, named, -named)
    appeal[n_words] = np.iinfo(np.int64).min
    appeal = rows.sparkSession.sparkContext.broadcast(appeal)

    def followed(leading: pa.Array) -> np.ndarray:
        words = leading.flatten().to_numpy().reshape(-1, LEADING_WORDS)
        return words[np.arange(len(words)), appeal.value[words].argmax(axis=1)]

    @F.arrow_udf("int")
    def word_of(leading: pa.Array) -> pa.Array:
        return pa.array(followed(leading), pa.int32())

    followers = totals(rows.select(word_of("leading").alias("word")))
    places = rows.sparkSession.sparkContext.broadcast((followers, np.cumsum(followers) - followers))

    @F.arrow_udf("long")
    def shard_of(leading: pa.Array, spread: pa.Array) -> pa.Array:
        word = followed(leading)
        followers, first = places.value
        size = followers[word]
        within = np.where(size > shard_documents, spread.to_numpy() % size, size // 2)
        return pa.array((first[word] + within) // shard_documents, pa.int64())

    return rows.withColumn("shard", shard_of("leading", "spread"))


def _pack_shard(
    shard: int, table: pa.Table, tokenizer_path: str, window: int, end_id: int, vocabulary: _Vocabulary
) -> pa.Table:
    # The order in which rows arrive must not matter, or a repeated task would pack differently.
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    tokenizer = word_tokenizer(tokenizer_path)
    documents, n_words, uses = [], [], []
    for row, data, offsets in blocks(table["text"]):
        ids, first_id, hashes, first_word = tokenizer.encode(data, offsets)
        documents += [np.append(ids[a:b], np.uint32(end_id)) for a, b in zip(first_id[:-1], first_id[1:])]
        n_words.append(np.diff(first_word))
        # Long texts repeat their words: each is kept once for its document.
        words, word, document, times = _word_uses(hashes, n_words[-1])
        uses.append((words[word], (row + document).astype(np.int32), times.astype(np.int32)))
    lengths = np.array([len(d) for d in documents])
    index = _Bm25Index(np.concatenate(n_words), *map(np.concatenate, zip(*uses)), vocabulary)
    del uses
    order = _neighbour_order(lengths, index, window)

    stream_end = np.cumsum(lengths[order])
    stream_start = stream_end - lengths[order]
    cuts = _sequence_starts(int(stream_end[-1]), window)
    begins = np.union1d(cuts, stream_start)
    ends = np.append(begins[1:], stream_end[-1])
    place = np.searchsorted(stream_start, begins, side="right") - 1
    sequence = np.searchsorted(cuts, begins, side="right") - 1
    start = begins - stream_start[place]
    row = order[place]
    pieces = [documents[r][s : s + n].astype("<u4").tobytes() for r, s, n in zip(row, start, ends - begins)]
    return pa.table(
        {
            "doc_id": table["doc_id"].take(pa.array(row)),
            "start": start,
            "length": ends - begins,
            "ids": pa.array(pieces, pa.binary()),
            "doc_tokens": lengths[row],
            "sequence_id": (shard << 32) + sequence,
            "offset": begins - cuts[sequence],
        }
    )


def _sequence_starts(total: int, window: int) -> np.ndarray:
    """Where sequences begin: every ``window`` ids, then at falling powers of two."""
    full = total // window * window
    starts, at = list(range(0, full, window)), full
    while at < total:
        starts.append(at)
        at += 1 << ((total - at).bit_length() - 1)
    return np.array(starts)


def _neighbour_order(lengths: np.ndarray, index: _Bm25Index, window: int) -> np.ndarray:
    """Order of the documents: each window's seed, then its nearest unused neighbours."""
    unused = np.ones(len(lengths), dtype=bool)
    order, filled, next_seed = [], 0, 0
    ranked = iter(())
    while len(order) < len(lengths):
        chosen = next((d for d in ranked if unused[d]), None)
        if chosen is None:
            while not unused[next_seed]:
                next_seed += 1
            chosen = next_seed
        order.append(chosen)
        unused[chosen] = False
        crossed = filled + lengths[chosen] >= window
        filled = (filled + lengths[chosen]) % window
        if crossed or len(order) == 1:
            ranked = iter(np.argsort(-index.scores(chosen), kind="stable").tolist())
    return np.array(order)


class _Bm25Index:
    """Inverted index of one shard; words of a single document find nothing and are left out."""

    def __init__(
        self,
        n_words: np.ndarray,
        hashes: np.ndarray,
        document: np.ndarray,
        uses: np.ndarray,
        vocabulary: _Vocabulary,
    ) -> None:
        """``n_words`` of each document, and once for each of its words: hash, document and uses."""
        self.size = len(n_words)
        order = np.lexsort((document, hashes))
        hashes, document, uses = hashes[order], document[order], uses[order]
        new = np.diff(hashes, prepend=~hashes[:1]) != 0
        shared = ~(new & np.append(new[1:], True))
        hashes, self.document, uses = hashes[shared], document[shared], uses[shared]
        first = np.flatnonzero(new[shared])
        self.first = np.append(first, len(hashes))
        term = np.repeat(np.arange(len(first), dtype=np.int32), np.diff(self.first))
        places = vocabulary.places(hashes[first])
        self.weight = vocabulary.weights(places[term], uses, n_words[self.document])
        by_document = np.argsort(self.document, kind="stable")
        self.terms = term[by_document]
        self.terms_first = np.searchsorted(self.document[by_document], np.arange(self.size + 1))

    def scores(self, document: int) -> np.ndarray:
        """BM25 score of every document for the distinct words of ``document``."""
        terms = self.terms[self.terms_first[document] : self.terms_first[document + 1]]
        first, count = self.first[terms], self.first[terms + 1] - self.first[terms]
        ends = np.cumsum(count)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - count), count)
        return np.bincount(self.document[at], weights=self.weight[at], minlength=self.size)
