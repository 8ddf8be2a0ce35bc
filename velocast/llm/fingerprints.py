"""Document fingerprints: a homomorphic multiset hash over paragraphs.

Every paragraph hashes to a wide vector and a document's fingerprint is their sum, lane by
lane modulo a power of two.  So the order of paragraphs doesn't matter, and a paragraph is
inserted or deleted by adding or subtracting its vector, without the rest of the text.

The vector has two parts.  ``EXACT_LANES`` 64-bit lanes are the BLAKE2 digest of the whole
paragraph: they tell equal multisets from different ones.  ``LIKENESS_LANES`` 16-bit lanes hold
a signed count of the paragraph's three-word runs: the distance of two sums measures how many
runs differ.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.hashing import blocks, shingle_hashes, span_hashes, words

EXACT_LANES = 4
LIKENESS_LANES = 256
RUN_WORDS = 3


def paragraph_sums(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exact lanes and the likeness lanes of each text of a block, summed over its lines."""
    n = len(offsets) - 1
    # The end of a text ends its last paragraph, which may be empty.
    breaks = np.flatnonzero(data == 10)
    begins = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    owner = np.repeat(np.arange(n), np.diff(np.searchsorted(breaks, offsets)) + 1)
    raw = data.tobytes()
    digests = [
        hashlib.blake2b(raw[a:b], digest_size=8 * EXACT_LANES).digest() for a, b in zip(begins.tolist(), ends.tolist())
    ]
    lanes = np.frombuffer(b"".join(digests), "<u8").reshape(-1, EXACT_LANES)
    exact = np.add.reduceat(lanes, np.searchsorted(owner, np.arange(n)), axis=0)

    starts, stops, _ = words(data, offsets)
    paragraph_words = np.append(np.searchsorted(starts, begins), len(starts))
    runs, first_run = shingle_hashes(span_hashes(data, starts, stops), paragraph_words, RUN_WORDS)
    text = np.repeat(owner, np.diff(first_run))
    lane = (runs & np.uint64(LIKENESS_LANES - 1)).astype(np.int64)
    sign = 1.0 - 2.0 * ((runs >> np.uint64(32)) & np.uint64(1)).astype(np.float64)
    likeness = np.bincount(text * LIKENESS_LANES + lane, weights=sign, minlength=n * LIKENESS_LANES)
    return exact, likeness.reshape(n, LIKENESS_LANES).astype(np.int64).astype(np.uint16)


def fingerprint(text: str) -> str:
    """Fingerprint of one text, as printable characters."""
    return _fingerprints(pa.array([text], pa.string()))[0][0]


def combine(one: str, other: str, sign: int = 1) -> str:
    """Fingerprint after the paragraphs of ``other`` are inserted into ``one`` (or, with -1, deleted)."""
    (a, b), (c, d) = _decode(one), _decode(other)
    if sign > 0:
        return _encode(a + c, b + d)
    return _encode(a - c, b - d)


def likeness(one: str, other: str) -> float:
    """Estimated share of word runs that two fingerprinted texts have in common, 0 to 1."""
    (a, b), (c, d) = _decode(one), _decode(other)
    return float(_likeness((a == c).all()[None], b[None], d[None])[0])


def fingerprint_with_edits(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_parts: int | None = None
) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare them.

    The edited text has its last third replaced by the beginning of the next document, in
    descending order of ids; the first document follows the last.  Returns ``(doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``, one
    row per input row.  Null texts count as empty.  Rows that share an id are ordered by the
    hash of their text, and rows without an id come last.

    Documents are dealt to ranges of ids and streamed through a task in order, so a task
    holds one batch; only the first document of each range is sent to a second task.
    """
    spark = docs.sparkSession
    n_parts = n_parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows without an id sort below every id.
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("key"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    quantiles = [i / n_parts for i in range(1, n_parts)]
    cuts = np.unique(rows.where("doc_id is not null").approxQuantile("key", quantiles, 0.2 / n_parts))

    @F.arrow_udf("int")
    def part_of(keys: pa.Array) -> pa.Array:
        return pa.array((len(cuts) - np.searchsorted(cuts, keys.to_numpy(), side="right")).astype(np.int32))

    rows = rows.withColumn("part", part_of("key"))
    firsts = {r["part"]: r["key"] for r in rows.groupBy("part").agg(F.max("key").alias("key")).collect()}
    parts = sorted(firsts)
    # The first document of each part also ends the part before it.
    before = {firsts[p]: parts[i - 1] for i, p in enumerate(parts)}
    borders = spark.createDataFrame(list(before.items()), "border long, earlier int")
    dealt = rows.join(F.broadcast(borders), F.col("key") == F.col("border"), "left").select(
        "doc_id",
        "key",
        "text",
        F.explode(
            F.when(
                F.col("earlier").isNotNull(),
                F.array(
                    F.struct("part", F.lit(False).alias("visits")),
                    F.struct(F.col("earlier").alias("part"), F.lit(True).alias("visits")),
                ),
            ).otherwise(F.array(F.struct("part", F.lit(False).alias("visits"))))
        ).alias("place"),
    )
    ordered = (
        dealt.repartitionById(max(len(cuts) + 1, 1), F.col("place.part"))
        .withColumn("tie", F.xxhash64("text"))
        .sortWithinPartitions("place.visits", F.desc("key"), "tie")
        .select("doc_id", "place.visits", "text")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(
        _compare_neighbours,
        f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the next row; rows that only visit get no result."""
    held: pa.Table | None = None
    done = False
    for batch in batches:
        # Long texts come in many small slices, to bound the memory of their edited forms.
        for row in range(0, batch.num_rows, 500):
            part = pa.Table.from_batches([batch.slice(row, 500)])
            table = part if held is None else pa.concat_tables([held, part]).combine_chunks()
            if not done and table.num_rows > 1:
                visits = table["visits"].to_pylist()
                n = visits.index(True) if True in visits else table.num_rows - 1
                done = True in visits
                yield _compared(table["doc_id"].combine_chunks().slice(0, n), table["text"].to_pylist()[: n + 1])
            held = table.slice(table.num_rows - 1)


def _compared(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    thirds = [len(t) // 3 for t in texts[:-1]]
    edited = [t[: len(t) - k] + after[:k] for t, after, k in zip(texts, texts[1:], thirds)]
    prints, exact, runs = _fingerprints(pa.array(texts, pa.string()))
    edited_prints, edited_exact, edited_runs = _fingerprints(pa.array(edited, pa.string()))
    columns = {
        "doc_id": ids,
        "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        "fingerprint": pa.array(prints[:-1], pa.string()),
        "edited_fingerprint": pa.array(edited_prints, pa.string()),
        "near_edited": pa.array(_likeness((exact[:-1] == edited_exact).all(axis=1), runs[:-1], edited_runs)),
        "near_next": pa.array(_likeness((exact[:-1] == exact[1:]).all(axis=1), runs[:-1], runs[1:])),
    }
    return pa.RecordBatch.from_pydict(columns)


def _fingerprints(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    sums = [paragraph_sums(data, offsets) for _, data, offsets in blocks(texts)]
    exact = np.concatenate([s[0] for s in sums] or [np.zeros((0, EXACT_LANES), np.uint64)])
    runs = np.concatenate([s[1] for s in sums] or [np.zeros((0, LIKENESS_LANES), np.uint16)])
    return [_encode(a, b) for a, b in zip(exact, runs)], exact, runs


def _likeness(equal: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 less the squared distance over the sum of squared lengths; 1 for equal fingerprints."""
    length = np.square(a.view(np.int16).astype(np.float64)).sum(axis=1)
    length += np.square(b.view(np.int16).astype(np.float64)).sum(axis=1)
    apart = np.square((a - b).view(np.int16).astype(np.float64)).sum(axis=1)
    return np.where(equal, 1.0, np.clip(1 - apart / np.maximum(length, 1), 0, 1))


def _encode(exact: np.ndarray, runs: np.ndarray) -> str:
    return base64.b64encode(exact.astype("<u8").tobytes() + runs.astype("<u2").tobytes()).decode()


def _decode(text: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(text)
    return np.frombuffer(raw, "<u8", EXACT_LANES), np.frombuffer(raw, "<u2", LIKENESS_LANES, 8 * EXACT_LANES)
