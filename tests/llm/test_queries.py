"""Whole jobs over a small made-up collection with null, empty, very long and repeated texts."""

import base64
import hashlib
import os
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_text_operators import prose
from velocast.llm import queries

FRENCH = str.maketrans("aeiou", "éèêàù")


def fold(i, folds):
    return None if i is None else zlib.crc32(str(i).encode()) % folds


@pytest.fixture(scope="module")
def texts():
    """Every third text holds the made-up insult ``zorkvex``; every second one from 150 on is accented."""
    out = []
    for i in range(300):
        text = prose(i, 60 + i % 50) + (". you zorkvex there. " if i % 3 == 0 else ". ") + prose(i + 900, 30)
        out.append((i, text.translate(FRENCH) if i >= 150 and i % 2 else text))
    copy = out[1][1]
    return out + [(400, copy), (401, copy), (402, copy + " tail"), (403, None), (404, ""), (405, " \n "), (406, prose(7, 40_000)), (None, None)]


@pytest.fixture(scope="module")
def pages():
    """Pages with equal, empty and missing payloads under hosts with and without rules."""
    urls = ["https://a.example.net/en/x", "http://EXAMPLE.net/fr", "http://example.com/de/1?q", "http://b.org/fr/", "http://b.org/de", "nowhere", None]
    return [(i, urls[i % 7], [None, "", "<p>é</p>", "<p>é</p>", f"<p>{i}</p>"][i % 5]) for i in range(35)]


@pytest.fixture(scope="module")
def data_dir(spark, texts, pages, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("collection"))
    rows = [(i, t, "accented" if i and 150 <= i < 300 and i % 2 else "plain", f"source{(i or 0) % 3}", len(t or "")) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 2 == 0 or i < 150), int(i % 3 == 0)) for i in range(300)] + [(301, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def check_scores(rows, texts, folds, held_out, truth):
    """One row per document; folds and decisions follow their rules; unseen documents are judged well."""
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    assert all(r.held_out == (fold(r.doc_id, folds) == held_out) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 300]
    assert sum(r.predicted == truth(r.doc_id) for r in unseen) >= 0.95 * len(unseen) > 30


def test_toxicity_and_quality(spark, data_dir, texts):
    check_scores(queries.document_toxicity(spark, data_dir).collect(), texts, 4, 2, lambda i: i % 3 == 0)
    check_scores(queries.document_quality(spark, data_dir).collect(), texts, 5, 0, lambda i: i % 2 == 0 or i < 150)


def test_languages(spark, data_dir, texts):
    rows = queries.document_languages(spark, data_dir).collect()
    assert all(r.held_out == (fold(r.doc_id, 3) == 1) and 0 <= r.score <= 1 for r in rows)
    found = {r.doc_id: r.lang_pred for r in rows}
    assert {found[i] for i in (403, 404, 405, None)} == {"und"}
    assert all(found[i] == ("accented" if i >= 150 and i % 2 else "plain") for i in range(300))


def test_page_verdicts(spark, data_dir, pages):
    want = [
        ("a.example.net", "/en/x", "example.net/en/", "allow"),
        ("example.net", "/fr", "net/", "block"),
        ("example.com", "/de/1", "example.com/de/", "block"),
        ("b.org", "/fr/", "org/fr/", "allow"),
        ("b.org", "/de", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]
    rows = queries.page_verdicts(spark, data_dir).collect()
    assert len(rows) == len(pages)
    assert all((r.host, r.path, r.rule, r.verdict) == want[r.page_id % 7] for r in rows)


def test_archived_pages(spark, data_dir, pages):
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    found = {r.page_id: r for r in queries.archived_pages(spark, data_dir).collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        payload, leader = (html or "").encode(), first[html or ""]
        assert found[i].payload_bytes == len(payload)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if i == leader else ("revisit", leader))


def test_packed_documents_hold_every_token_once(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, data_dir).collect():
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    for parts, whole in [(p, len(ids[i])) for i, p in pieces.items()] + [(p, None) for p in sequences.values()]:
        ends = [start + length for start, length in sorted(parts)]
        assert [start for start, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == whole if whole else ends[-1] <= 2048
    assert pieces.keys() == ids.keys()


def test_duplicates_search_mixing_and_fingerprints(spark, data_dir, texts):
    groups = {r.doc_id: r for r in queries.document_duplicates(spark, data_dir).collect()}
    assert [groups[i].component_id for i in (1, 400, 401, 402, 404)] == [1, 1, 1, 1, 404]
    assert all(r.kept == (r.doc_id == r.component_id) for i, r in groups.items() if i is not None)
    ranks = defaultdict(list)
    for r in queries.similar_documents(spark, data_dir).collect():
        ranks[r.query_id].append(r["rank"])
    assert ranks.keys() == {*range(0, 300, 20), 400}
    assert all(sorted(r) == list(range(1, 11)) for r in ranks.values())
    known = set(texts)
    assert all((r.doc_id, r.text) in known for r in queries.mixed_documents(spark, data_dir).collect())
    assert queries.document_fingerprints(spark, data_dir).count() == len(texts)


def test_pipeline(spark, data_dir, texts):
    """Insulting texts, texts without letters and copies go; every other text is packed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, data_dir).collect()}
    assert kept == {i for i, t in texts if "zorkvex" not in (t or "").translate(str.maketrans("éèêàù", "aeiou"))}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, data_dir).select("doc_id").distinct().collect()}
    assert packed <= kept - {403, 404, 405, None} and len(packed & {1, 400, 401, 402}) <= 1
