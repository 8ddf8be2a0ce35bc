"""Exact top-k search with BM25: sharded inverted indexes and block-max pruning.

Every task indexes its own documents in shards, so documents are never shuffled.  A shard
keeps, for each word and each block of documents, the largest weight.  Their sum over a
query's words bounds what any document of the block can score; blocks that can't reach the
query's current k-th score are skipped.  Word weights use document frequencies and lengths
of the whole collection, so the shards' best results merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.llm.hashing import blocks, span_hashes, words

K1, B = 1.2, 0.75
QUERIES_AT_ONCE = 4096
SHARD_DOCUMENTS = 4096
BLOCK_DOCUMENTS = 64


@dataclass(frozen=True)
class _Queries:
    """Queries that run together: their distinct words, as places in a sorted vocabulary."""

    ids: np.ndarray
    vocabulary: np.ndarray
    terms: list[np.ndarray]


@dataclass(frozen=True)
class _Statistics:
    """Over the whole collection: each vocabulary word's rarity and the mean text length."""

    rarity: np.ndarray
    mean_length: float


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "doc_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each query: ``(query_id, rank, doc_id, score)``.

    A query is the set of distinct words of its whole text, A-Z lower-cased.  Equal scores
    rank by ascending document id.  Documents that share no word with a query are no
    results, so a query may have fewer than ``k``, and a query without words has none.
    Queries run in blocks of about ``QUERIES_AT_ONCE``, each a pass over the documents; ids
    must be integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.dropna()
    asked = queries.select(
        F.col(query_id_col).cast("long").alias("doc_id"), F.col(query_text_col).alias("text")
    ).dropna()
    n_blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    found = [_search_block(texts, asked.where(block == b), k) for b in range(n_blocks)]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _search_block(texts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    rows = asked.mapInArrow(_distinct_words, "doc_id long, words binary").toArrow()
    hashes = [np.frombuffer(w, np.uint64) for w in rows["words"].to_pylist()]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    terms = [np.searchsorted(vocabulary, h) for h in hashes]
    shared = sc.broadcast(_Queries(rows["doc_id"].to_numpy(), vocabulary, terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # After the words' document counts: the numbers of documents and of words.
        size = len(shared.value.vocabulary)
        total = np.zeros(size + 2, dtype=np.int64)
        for shard in _shards(batches, shared.value.vocabulary):
            total[:size] += np.bincount(shard.term, minlength=size)
            total[size:] += len(shard.ids), shard.lengths.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    counts = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(vocabulary) + 2)
    total[counts["term"].to_numpy(dtype=np.int64)] = counts["n"]
    n_docs, n_words = total[-2:]
    rarity = np.log1p((n_docs - total[:-2] + 0.5) / (total[:-2] + 0.5))
    statistics = sc.broadcast(_Statistics(rarity, n_words / max(n_docs, 1)))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The k-th score that a query has reached in this task's earlier shards.
        floor = np.zeros(len(shared.value.ids))
        for shard in _shards(batches, shared.value.vocabulary):
            index = _BlockMaxIndex(shard, statistics.value)
            for q, query_terms in enumerate(shared.value.terms):
                documents, scores = index.top(query_terms, k, floor[q])
                if len(scores) == k:
                    floor[q] = max(floor[q], scores[-1])
                if len(documents):
                    query = np.full(len(documents), shared.value.ids[q])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query), pa.array(shard.ids[documents]), pa.array(scores)],
                        names=["query_id", "doc_id", "score"],
                    )

    return texts.mapInArrow(_joined(best), "query_id long, doc_id long, score double")


def _joined(function):
    """Let ``function`` yield many small batches, and pass them on as few large ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in function(batches):
            held.append(batch)
            if len(held) == 5000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held = []
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return run


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for _, data, offsets in blocks(batch.column(1)):
            starts, ends, first = words(data, offsets)
            hashes = span_hashes(data, starts, ends, lower=True)
            out += [np.unique(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["doc_id", "words"])


@dataclass(frozen=True)
class _Shard:
    """Postings of the queried words in some documents, ordered by word and document."""

    ids: np.ndarray
    lengths: np.ndarray
    term: np.ndarray
    document: np.ndarray
    uses: np.ndarray


def _shards(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[_Shard]:
    """Collect postings until a shard is full; texts are let go as soon as they are read."""
    ids, lengths, postings, n = [], [], [], 0

    def shard() -> _Shard:
        found, uses = np.unique(np.concatenate(postings), return_counts=True)
        # Word and document share one number: the document takes the low 32 bits.
        return _Shard(np.concatenate(ids), np.concatenate(lengths), found >> 32, found & 0xFFFFFFFF, uses)

    for batch in batches:
        names = batch.column(0).to_numpy()
        for row, data, offsets in blocks(batch.column(1)):
            starts, ends, first = words(data, offsets)
            hashes = span_hashes(data, starts, ends, lower=True)
            term = np.searchsorted(vocabulary, hashes)
            document = np.repeat(np.arange(n, n + len(offsets) - 1), np.diff(first))
            known = np.append(vocabulary, np.uint64(0))[term] == hashes
            known &= term < len(vocabulary)
            postings.append(term[known] << 32 | document[known])
            ids.append(names[row : row + len(offsets) - 1])
            lengths.append(np.diff(first))
            n += len(offsets) - 1
            if n >= SHARD_DOCUMENTS:
                yield shard()
                ids, lengths, postings, n = [], [], [], 0
    if n:
        yield shard()


class _BlockMaxIndex:
    """Inverted index of a shard with the largest weight per word and block of documents."""

    def __init__(self, shard: _Shard, statistics: _Statistics) -> None:
        self.ids = shard.ids
        self.document = shard.document
        relative = shard.lengths[shard.document] / max(statistics.mean_length, 1e-9)
        saturated = shard.uses * (K1 + 1) / (shard.uses + K1 * (1 - B + B * relative))
        self.weight = statistics.rarity[shard.term] * saturated
        groups = shard.term << 32 | shard.document // BLOCK_DOCUMENTS
        self.start = np.flatnonzero(np.diff(groups, prepend=-1))
        self.end = np.append(self.start[1:], len(groups))
        self.block = groups[self.start] & 0xFFFFFFFF
        self.most = np.maximum.reduceat(self.weight, self.start) if len(groups) else self.weight
        self.first = np.searchsorted(shard.term[self.start], np.arange(len(statistics.rarity) + 1))

    def top(self, terms: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents that score at least ``floor``, best first, ties by id."""
        entries = _ranges(self.first[terms], self.first[terms + 1])
        if not len(entries):
            return entries, np.zeros(0)
        # Rounding may put a bound a hair below the score that it covers.
        bound = np.bincount(self.block[entries], weights=self.most[entries]) * (1 + 1e-9)
        leading = np.argsort(-bound)[: max(1, k // 8)]
        scores = np.zeros(len(self.ids))
        done = np.zeros(len(bound), dtype=bool)
        done[leading] = True
        self._score(entries[done[self.block[entries]]], scores)
        if len(scores) > k:
            floor = max(floor, np.partition(scores, -k)[-k])
        rest = (bound >= floor) & ~done
        self._score(entries[rest[self.block[entries]]], scores)
        if len(scores) > k:
            floor = max(floor, np.partition(scores, -k)[-k])
        found = np.flatnonzero((scores >= floor) & (scores > 0))
        found = found[np.lexsort((self.ids[found], -scores[found]))][:k]
        return found, scores[found]

    def _score(self, entries: np.ndarray, scores: np.ndarray) -> None:
        postings = _ranges(self.start[entries], self.end[entries])
        scores += np.bincount(self.document[postings], weights=self.weight[postings], minlength=len(scores))


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All integers of the given half-open ranges, one range after the other."""
    count = end - start
    stop = np.cumsum(count)
    return np.arange(stop[-1] if len(stop) else 0) + np.repeat(start - (stop - count), count)
