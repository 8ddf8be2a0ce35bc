"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; the ``k`` smallest hashes of a document are its
sketch.  Inverted lists of these retained values bring together documents that overlap,
the union of two sketches estimates their similarity, and pairs that may pass are checked
on their full shingle sets.

Two documents with a Jaccard similarity of 0.8 or more share at least half of their
retained values but for a chance of about one in a million at ``k = 32``, so every filter
below keeps what shares half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.llm.components import connected_components
from velocast.llm.hashing import blocks, shingle_hashes, span_hashes, words
from velocast.llm.membership import may_contain
from velocast.llm.storage import stored

SHINGLE_WORDS = 5
SKETCH_SIZE = 32
# Retained values found in more documents than this are treated as common passages.
COMMON = 64
# Shingles of one block of a group; a task compares at most two blocks.
BLOCK_SHINGLES = 400_000
# Documents of one block.
BLOCK_DOCUMENTS = 1000


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 85,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns ``(doc_id, n_shingles, component_id, kept, text_hash)``, one row per input row.
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the document
    of that id.  Texts are compared by their distinct runs of ``shingle_words`` words, A-Z
    lower-cased; a shorter text is one run.  Null, empty and blank texts have no shingles
    and link with nothing.  A row without an id links with nothing either: its component is
    null and it is kept.  Equal texts are compared once.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    members, leaders = _distinct_sets(texts, shingle_words)
    groups = _groups(leaders)
    links = stored(_confirmed_links(texts, groups, percent, shingle_words), "confirmed")
    found = connected_components(links, "left", "right")
    joined = members.join(found, members.leader == found.node, "left")
    component = F.coalesce("component", "leader", "doc_id")
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without those that repeat another document, all columns kept.

    Of each group the document with the smallest id stays, once even if its row is repeated.
    """
    kept = stored(
        near_duplicates(docs, id_col, text_col, **options)
        .where("kept")
        .groupBy(F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash"))
        .agg(F.count("*").alias("_kept_rows")),
        "kept",
    )
    same = docs[id_col].eqNullSafe(kept["_kept_id"]) & (F.xxhash64(docs[text_col]) == kept["_kept_hash"])
    rows = docs.join(kept, same, "left_semi")
    # Repeated rows are rare, so the whole-row shuffle that removes them is made only for them.
    return rows.dropDuplicates([id_col, text_col]) if kept.where("_kept_rows > 1").head(1) else rows


def _distinct_sets(texts: DataFrame, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """All documents with the smallest id of their equal sets, and one sketch per such id."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _shingle_sets(batches, shingle_words):
            key = [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets]
            check = [int((s * (s >> np.uint64(7))).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            low = [s[:SKETCH_SIZE].view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    ids.field("doc_id"),
                    ids.field("text_hash"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(key),
                    pa.array(check),
                    _lists(low),
                ],
                names=["doc_id", "text_hash", "n_shingles", "key", "check", "sketch"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    sets = stored(
        texts.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row"), "text").mapInArrow(
            sketch,
            f"doc_id {id_type}, text_hash long, n_shingles long, key long, check long, sketch array<long>",
        ),
        "sketches",
    )
    same = ["n_shingles", "key", "check"]
    first = sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("leader"))
    linked = F.when(F.col("doc_id").isNotNull(), F.col("leader"))
    members = sets.join(first, same, "left").select(
        "doc_id", "text_hash", "n_shingles", linked.alias("leader"), "sketch"
    )
    members = stored(
        members.withColumn("sketch", F.when(F.col("doc_id") == F.col("leader"), F.col("sketch"))), "members"
    )
    leaders = members.where("sketch is not null").select("doc_id", "n_shingles", "sketch")
    return members.drop("sketch"), leaders


def _groups(leaders: DataFrame) -> DataFrame:
    """``(hub, doc_id, n_shingles)``: the groups within which documents must be compared.

    Documents that share a retained value meet in the group of the smallest id that has it.
    A document stays only where it can have a partner: half of its values must be retained
    elsewhere too, and common values count only for documents that consist mostly of them
    (other partners share a rarer value).  A group with which it shares hardly a value is left
    out, unless many of its values lie in such groups: two partners then still meet elsewhere.
    """
    postings = leaders.select(
        "doc_id", "n_shingles", F.size("sketch").alias("kept_values"), F.explode("sketch").alias("value")
    )
    lengths = postings.groupBy("value").agg(F.count("*").alias("n_docs")).where("n_docs > 1")
    shared = stored(postings.join(lengths, "value"), "shared")
    half = F.col("kept_values") / 2
    common = F.col("n_docs") > COMMON
    able = (
        shared.groupBy("doc_id")
        .agg(
            (F.count("*") >= F.first(half)).alias("able"),
            (F.count(F.when(common, 1)) >= F.first(half)).alias("mostly_common"),
        )
        .where("able")
    )
    usable = shared.join(able, "doc_id").where(~common | F.col("mostly_common"))
    usable = stored(usable.select("value", "doc_id", "n_shingles", "kept_values"), "usable")
    hubs = usable.groupBy("value").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    met = (
        usable.join(hubs.select("value", "hub"), "value")
        .groupBy("hub", "doc_id")
        .agg(
            F.first("n_shingles").alias("n_shingles"),
            F.count("*").alias("n_values"),
            (F.count("*") < F.ceil(F.first("kept_values") / 16)).alias("slight"),
        )
    )
    # A document has at most as many groups as retained values.
    own = Window.partitionBy("doc_id")
    slight_values = F.sum(F.when(F.col("slight"), F.col("n_values")).otherwise(0)).over(own)
    scattered = slight_values * 8 >= F.sum("n_values").over(own)
    return (
        met.withColumn("scattered", scattered)
        .where(~F.col("slight") | F.col("scattered"))
        .select("hub", "doc_id", "n_shingles")
    )


def _confirmed_links(texts: DataFrame, groups: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links that connect the documents of each group as all its similar pairs would.

    Large groups are cut into blocks.  First each block meets one leader of its group, which
    mostly connects all copies of a text.  Only what stays apart from the leader then meets the
    other blocks: pairs of documents that are both connected to it would add nothing.
    """
    groups = stored(groups, "groups")
    sizes = _blocks(groups).where("n > 1")
    members = groups.join(sizes, "hub").withColumn("block", _part("n_blocks"))
    ids = members.select(F.col("doc_id").alias("wanted")).distinct()
    # Few texts have possible partners; the others stay where they are read.
    wanted = texts.where(may_contain(ids, "wanted", F.col("doc_id")))
    wanted = wanted.join(ids, texts.doc_id == ids.wanted, "left_semi")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, sets in _shingle_sets(batches, shingle_words):
            yield pa.RecordBatch.from_arrays(
                [found, pa.array([s.tobytes() for s in sets], pa.binary())], names=["doc_id", "shingles"]
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    sets = stored(wanted.mapInArrow(full_sets, f"doc_id {id_type}, shingles binary"), "sets")

    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(~table["leads"].to_numpy(), kind="stable")
        ids = table["doc_id"].to_numpy()[order]
        shingles = table["shingles"]
        left, right = _links([np.frombuffer(shingles[int(i)].as_buffer(), dtype=np.uint64) for i in order], percent)
        return pa.table({"hub": table["hub"].slice(0, len(left)), "left": ids[left], "right": ids[right]})

    def compared(meetings: DataFrame, *together: str) -> DataFrame:
        links = meetings.join(sets, "doc_id").groupBy("hub", *together)
        return links.applyInArrow(compare, f"hub {id_type}, left {id_type}, right {id_type}")

    columns = ["hub", "block", "doc_id", "leads"]
    visits = sizes.where("n_blocks > 1").withColumn("doc_id", F.col("leader")).withColumn("leads", F.lit(True))
    visits = visits.withColumn("block", _each("n_blocks")).where(F.col("block") != _part("n_blocks"))
    meetings = members.withColumn("leads", F.col("doc_id") == F.col("leader")).select(columns)
    links = stored(compared(meetings.unionByName(visits.select(columns)), "block"), "leader_links")

    large = members.where("n_blocks > 1")
    reached = links.select("hub", F.col("left").alias("doc_id"), F.col("right").alias("leader"))
    apart = large.where("doc_id <> leader").join(reached, ["hub", "doc_id", "leader"], "left_anti")
    apart = stored(apart.select("hub", "doc_id", "n_shingles", "n_blocks", "block"), "apart")
    if not apart.head(1):
        return links
    parts = _blocks(apart).select("hub", F.col("n_blocks").alias("n_parts"))
    columns = ["hub", "part", "block", "doc_id"]
    visits = apart.join(parts, "hub").withColumn("part", _part("n_parts")).withColumn("other", _each("n_blocks"))
    visits = visits.where("other <> block").drop("block").withColumnRenamed("other", "block")
    meetings = large.join(parts, "hub").withColumn("part", _each("n_parts")).select(columns)
    meetings = meetings.unionByName(visits.select(columns)).withColumn("leads", F.lit(False))
    return links.unionByName(compared(meetings, "part", "block"))


def _blocks(groups: DataFrame) -> DataFrame:
    """``(hub, n, n_blocks, leader)``: blocks hold few shingles and few documents."""
    by_shingles = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
    by_documents = F.ceil(F.count("*") / BLOCK_DOCUMENTS)
    return groups.groupBy("hub").agg(
        F.count("*").alias("n"),
        F.greatest(by_shingles, by_documents).alias("n_blocks"),
        F.min("doc_id").alias("leader"),
    )


def _part(n: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(n))


def _each(n: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))


def _links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from documents to the first one that pairs of at least ``percent`` similarity lead to.

    A document takes all that are like it out of the waiting ones.  They are compared with what
    still waits, so copies of one text need few comparisons, and memory grows with the sets alone.
    """
    alike = _Comparison(sets, percent).alike
    waiting = np.arange(len(sets))
    left, right = [], []
    while len(waiting):
        first, waiting = waiting[0], waiting[1:]
        reached = [first]
        while reached and len(waiting):
            places = alike(reached.pop(), waiting)
            found = waiting[places]
            waiting = np.delete(waiting, places)
            reached.extend(found)
            left.extend(found)
            right.extend([first] * len(found))
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


class _Comparison:
    """Compares one set with many.  Values are numbered in order; a sketch is a set's first ones."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        _, self.values = np.unique(np.concatenate(sets), return_inverse=True)
        blank = len(self.values)
        place = np.arange(SKETCH_SIZE)
        filled = place < self.sizes[:, None]
        self.sketches = np.full(filled.shape, blank)
        self.sketches[filled] = self.values[(self.starts[:, None] + place)[filled]]
        # Up to this value a sketch holds all of its set.
        self.last = np.where(self.sizes > SKETCH_SIZE, self.sketches[:, -1], blank - 1)
        self.marked = np.zeros(blank + 1, dtype=bool)

    def alike(self, one: int, others: np.ndarray) -> np.ndarray:
        """Places in ``others`` of the sets that are like set ``one``.

        The union of two sketches first rules out what is clearly unlike; full sets decide.
        """
        own = self.values[self.starts[one] : self.starts[one] + self.sizes[one]]
        retained, sketches = own[:SKETCH_SIZE], self.sketches[others]
        self.marked[retained] = True
        shared = self.marked[sketches].sum(axis=1)
        union = np.searchsorted(retained, self.last[others], side="right") - shared
        union += (sketches <= self.last[one]).sum(axis=1)
        likely = np.flatnonzero(shared * 2 >= union)
        if len(likely):
            self.marked[own] = True
            sizes = self.sizes[others[likely]]
            starts = np.cumsum(sizes) - sizes
            places = np.repeat(self.starts[others[likely]] - starts, sizes) + np.arange(sizes.sum())
            overlap = np.add.reduceat(self.marked[self.values[places]], starts, dtype=np.int64)
            likely = likely[100 * overlap >= self.percent * (sizes + len(own) - overlap)]
        self.marked[own] = False
        return likely


def _shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each ``(doc_id, text)`` row, in bounded blocks."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for row, data, offsets in blocks(texts):
            starts, ends, first_word = words(data, offsets)
            hashes = span_hashes(data, starts, ends, lower=True)
            runs, first_run = shingle_hashes(hashes, first_word, shingle_words)
            sets = [np.unique(runs[a:b]) for a, b in zip(first_run[:-1], first_run[1:])]
            yield ids.slice(row, len(sets)), sets


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(arrays), pa.int64()))
