"""The operators applied to whole tables: functions of a session and a data folder.

``data_dir`` holds ``documents``, ``labels`` and ``pages`` as Parquet.  Jobs that tokenize
find tokenizer files in the folder that the environment variable TOKENIZER_DIR names,
unless they are given one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.fingerprints import fingerprint_with_edits
from velocast.llm.host_trust import judge_urls
from velocast.llm.language import fit_language_model, identify_language
from velocast.llm.licences import NOTICES, licence_notices
from velocast.llm.mixing import mix_sources
from velocast.llm.near_duplicates import near_duplicates
from velocast.llm.packing import pack_documents
from velocast.llm.quality import fit_quality, quality_score, text_statistics
from velocast.llm.ranked_search import search
from velocast.llm.storage import stored
from velocast.llm.toxicity import fit_toxicity, toxicity
from velocast.llm.warc import payload_digest, register_warc, write_warc
from velocast.session import scratch_path

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LICENCE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
DECISION = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document by its id; null without an id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by host rules and, where none fits, by its host's risk."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and its offending sentences, learned from three of four folds."""
    docs = _table(spark, data_dir, "documents")
    weights = fit_toxicity(docs, _table(spark, data_dir, "labels").where(_fold(4) != 2))
    judged = toxicity(F.col("text"), weights, DECISION)
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"), judged.alias("judged")).select(
        "doc_id",
        "held_out",
        "judged.score",
        (F.col("judged.score") >= DECISION).cast("int").alias("predicted"),
        "judged.sentences",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every twentieth document among all documents."""
    docs = _table(spark, data_dir, "documents")
    return search(docs, docs.where("doc_id % 20 = 0"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, with their likeness."""
    return fingerprint_with_edits(_table(spark, data_dir, "documents"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(_table(spark, data_dir, "documents")).drop("text_hash")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document cut into pieces of training sequences, each piece with its checksum."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_table(spark, data_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds."""
    docs = _table(spark, data_dir, "documents")
    measured = stored(docs.select("doc_id", text_statistics("text").alias("statistics")), "statistics")
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    model = fit_quality(measured.join(labels, "doc_id"))
    scored = measured.withColumn("score", quality_score(F.col("statistics"), model))
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and describe the records that are read back."""
    path = scratch_path(spark, "archive")
    pages = _table(spark, data_dir, "pages")
    write_warc(pages, path)
    register_warc(spark)
    id_type = pages.schema["page_id"].dataType

    def page_id(record: str) -> Column:
        return F.regexp_extract(record, "^<urn:page:(.*)>$", 1).try_cast(id_type)

    records = spark.read.format("warc").load(path).where("warc_type = 'response'")
    responses = records.select(
        page_id("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
        F.col("warc_type").alias("record_type"),
        F.lit(None).cast(id_type).alias("refers_to"),
    )
    # Revisits hold no payload; their headers describe it.
    headers = "warc_type string, record_id string, payload_digest string, refers_to string, payload_length long"
    revisits = spark.read.format("warc").schema(headers).load(path).where("warc_type = 'revisit'")
    return responses.unionByName(
        revisits.select(
            page_id("record_id").alias("page_id"),
            F.col("payload_length").alias("payload_bytes"),
            F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
            F.col("warc_type").alias("record_type"),
            page_id("refers_to").alias("refers_to"),
        )
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated to flattened source weights, in random order."""
    return mix_sources(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    docs = _table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(_fold(3) != 1))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    found = identify_language(F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: where they stand, what they name, and how free the text is."""
    found = licence_notices(F.col("text"), NOTICES | LICENCE_PHRASES)
    asked = F.filter("found.notices", lambda n: n["phrase"].isin(list(LICENCE_PHRASES)))
    docs = _table(spark, data_dir, "documents").select("doc_id", found.alias("found")).withColumn("asked", asked)
    tagged = F.flatten(F.transform("found.expressions", lambda e: e["labels"]))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return docs.select(
        "doc_id",
        F.col("found.words").alias("n_words"),
        F.size("asked").cast("long").alias("n_base"),
        F.array_min("asked.word").alias("first_word"),
        F.array_max("asked.word").alias("last_word"),
        joined(F.col("asked.label")).alias("base_labels"),
        joined(F.concat("found.notices.label", tagged)).alias("labels"),
        F.col("found.freedom").alias("score"),
        F.col("found.expressions").alias("expressions"),
    )
