"""Small tables built here, with odd rows: null, empty, blank, very long and repeated texts."""

import base64
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_copy
from velocast.llm.components import connected_components
from velocast.llm.fingerprints import combine, fingerprint, fingerprint_with_edits, likeness
from velocast.llm.host_trust import judge_urls
from velocast.llm.language import UNKNOWN, fit_language_model, identify_language
from velocast.llm.mixing import mix_sources
from velocast.llm.near_duplicates import _blocks, _groups, drop_near_duplicates, near_duplicates
from velocast.llm.packing import _numbered_copies, _pack_shard, _Vocabulary, pack_documents
from velocast.llm.quality import fit_quality, quality_score, text_statistics
from velocast.llm.ranked_search import search
from velocast.llm.toxicity import fit_toxicity, toxicity
from velocast.llm.warc import payload_digest, register_warc, write_warc
from velocast.session import scratch_path

WORDS = [a + b for a in "ba ke li mo nu ra si to".split() for b in "den fel gor hin jat kul mes pon".split()]


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "."]) for _ in range(n))


def table(spark, texts):
    """Documents with columns whose names the operators also use inside."""
    rows = [(i, t, "x", 1, 2.0, True) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n int, rate double, kept boolean")


@pytest.fixture(scope="module")
def odd(spark):
    base = prose(1, 300)
    texts = [(i, prose(i, 40 + i)) for i in range(20, 40)]
    texts += [(1, base), (2, base), (3, base + " ending"), (3, base + " ending"), (4, base.upper())]
    texts += [(5, None), (6, ""), (7, " \n\t "), (8, "one"), (9, "One"), (10, "one two"), (11, "ß é 漢字 🙂")]
    texts += [(12, prose(7, 60_000)), (None, base), (None, None), (13, prose(3, 50) + "\n" * 5)]
    return table(spark, texts).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b").union(spark.createDataFrame([(500, 501)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(200)}, 500: 500, 501: 500}


def test_near_duplicates_match_all_pairs(spark, odd, empty):
    rows = near_duplicates(odd).collect()
    texts = [(r.doc_id, r.text) for r in odd.collect()]
    assert len(rows) == len(texts)

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts if i is not None}
    leader = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    leader[a] = min(leader[a], leader[b])
    for r in rows:
        assert r.component_id == leader.get(r.doc_id)
        assert r.kept == (r.doc_id is None or leader[r.doc_id] == r.doc_id)
        assert r.doc_id is None or r.n_shingles == len(sets[r.doc_id])
    assert near_duplicates(empty).count() == 0


def test_one_document_of_each_group_stays(odd):
    kept = drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert ids == [1, 5, 6, 7, 8, 10, 11, 12, 13, *range(20, 40)]


def test_large_group_of_edited_copies(spark):
    """Hundreds of copies with one changed word each stay one group; unrelated texts stay out."""
    base = prose(5, 200).split()
    texts = [(i, " ".join([*base[: i % 200], f"word{i}", *base[i % 200 + 1 :]])) for i in range(300)]
    texts += [(1000 + i, " ".join(base[:20]) + " " + prose(900 + i, 150)) for i in range(100)]
    found = {r.doc_id: r.component_id for r in near_duplicates(table(spark, texts)).collect()}
    assert all(found[i] == 0 for i in range(300))
    assert all(found[1000 + i] == 1000 + i for i in range(100))


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    """Four changed words leave 176 of 216 word runs in common, a similarity of 0.81."""
    base = prose(5, 200).split()
    edited = [f"changed{i}" if i in (20, 60, 100, 140) else w for i, w in enumerate(base)]
    docs = table(spark, [(1, " ".join(base)), (2, " ".join(edited)), (3, prose(6, 200))])
    assert sorted(r.doc_id for r in keep_one_copy(spark, docs, "").collect()) == [1, 3]


def test_many_short_texts_of_one_template(spark):
    """A group of short texts is spread over blocks of bounded size, and stays one group."""
    groups = spark.range(20_000).selectExpr("0L as hub", "id as doc_id", "16L as n_shingles")
    assert _blocks(groups).first().n_blocks >= 10
    texts = [(i, f"{prose(8, 19)} word{i}") for i in range(3000)]
    assert {r.component_id for r in near_duplicates(table(spark, texts)).collect()} == {0}


def test_documents_apart_from_the_leader_of_a_large_group(spark, monkeypatch):
    """Five texts with a long common part share groups of many blocks, but only copies are linked."""
    monkeypatch.setattr("velocast.llm.near_duplicates.BLOCK_DOCUMENTS", 7)
    common = prose(5, 150)
    texts = [(i, f"{common} {prose(50 + i % 5, 60)} word{i}") for i in range(200)]
    found = {r.doc_id: r.component_id for r in near_duplicates(table(spark, texts)).collect()}
    assert found == {i: i % 5 for i in range(200)}


def test_partners_meet_though_each_shared_value_has_another_first_document(spark):
    """Documents 900 and 901 share all sketch values, each of them with another earlier pair."""
    rows = [(i, 500, [i // 2 * 100 + j for j in range(32)]) for i in range(64)]
    rows += [(900 + i, 5000, [pair * 100 for pair in range(32)]) for i in range(2)]
    groups = _groups(spark.createDataFrame(rows, "doc_id long, n_shingles long, sketch array<long>")).collect()
    hubs = {i: {g.hub for g in groups if g.doc_id == i} for i in range(902)}
    assert hubs[900] & hubs[901]
    assert all(hubs[i] & hubs[i + 1] for i in range(0, 64, 2))


def test_fingerprints(spark, odd, empty):
    assert fingerprint("a b c d\ne f") == fingerprint("e f\na b c d") != fingerprint("e f\na b c")
    assert combine(fingerprint("a b\nc d"), fingerprint("c d"), -1) == fingerprint("a b")
    assert combine(fingerprint("a b"), fingerprint("c d")) == fingerprint("a b\nc d")
    assert likeness(fingerprint(prose(1, 300)), fingerprint(prose(1, 300) + " x")) > 0.9
    assert likeness(fingerprint(prose(1, 300)), fingerprint(prose(2, 300))) < 0.3

    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    found = {r.doc_id: r for r in fingerprint_with_edits(docs, n_parts=4).collect()}
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        k = len(text) // 3
        edited = text[: len(text) - k] + after[:k]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].edited_fingerprint == fingerprint(edited)
    assert fingerprint_with_edits(odd).count() == odd.count()
    assert fingerprint_with_edits(empty).count() == 0


def test_fingerprints_of_alternating_letters_differ():
    """Sums of powers modulo 2**64 are the same for this sequence and its mirror image."""
    odd_bits = [bin(i).count("1") % 2 for i in range(1024)]
    one, other = ("".join(letters[b] for b in odd_bits) for letters in ("ab", "ba"))
    assert fingerprint(one) != fingerprint(other)


def test_toxicity_in_scripts_without_spaces(spark):
    """The insult is a made-up pair of signs inside sentences without spaces."""
    signs = "天地人山水火木金土日月星風雨雪花草鳥魚虫"
    rng = random.Random(5)
    bad = {i: i % 3 == 0 for i in range(150)}
    texts = [
        (i, "。".join("".join(rng.choices(signs, k=12)) for _ in range(6)) + ("龍虎。" if bad[i] else "。")) for i in bad
    ]
    labels = spark.createDataFrame([(i, int(b)) for i, b in bad.items() if i < 100], "doc_id long, toxic int")
    docs = table(spark, texts)
    score = toxicity(F.col("text"), fit_toxicity(docs, labels))["score"]
    assert all((r.s >= 0.3) == bad[r.doc_id] for r in docs.select("doc_id", score.alias("s")).collect())


def test_languages(spark, odd, empty):
    """Two made-up languages with different letters are told apart on unseen texts."""
    rows = [(prose(i, 30), "aa") for i in range(30)] + [(prose(i, 30).translate(str.maketrans("aeiou", "yëüöä")), "bb") for i in range(30)]
    model = fit_language_model(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    asked = [prose(99, 9), prose(98, 9).translate(str.maketrans("aeiou", "yëüöä")), None, "", "12 !?"]
    got = spark.createDataFrame([(t,) for t in asked], "text string").select(identify_language(F.col("text"), model).alias("p"))
    assert [r.p.lang for r in got.collect()] == ["aa", "bb", UNKNOWN, UNKNOWN, UNKNOWN]
    nothing = fit_language_model(empty, lang_col="source")
    assert {r.p.lang for r in odd.select(identify_language(F.col("text"), nothing).alias("p")).collect()} == {UNKNOWN}


def test_toxicity_finds_the_offending_sentence(spark, odd, empty):
    """Insults are the made-up word ``zorkvex``."""
    bad = {i: i % 3 == 0 for i in range(150)}
    texts = [(i, prose(i, 60) + (". you zorkvex there. " if bad[i] else ". ") + prose(i + 500, 40)) for i in bad]
    labels = spark.createDataFrame([(i, int(b)) for i, b in bad.items() if i < 100] + [(101, None)], "doc_id long, toxic int")
    docs = table(spark, texts)
    weights = fit_toxicity(docs, labels)
    for r in docs.where("doc_id >= 100").select("doc_id", "text", toxicity(F.col("text"), weights).alias("t")).collect():
        assert (r.t.score >= 0.3) == bad[r.doc_id]
        assert all("zorkvex" in r.text[s.start : s.start + s.length] for s in r.t.sentences)
    scores = odd.select(toxicity(F.col("text"), weights)["score"].alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    assert fit_toxicity(empty, labels).value.bias == -np.inf


def test_toxicity_does_not_grow_with_length(spark):
    """Clean texts of 200,000 characters pass; one sentence with a made-up insult in them is found."""
    bad = {i: i % 3 == 0 for i in range(150)}
    texts = [(i, prose(i, 60) + (". you zorkvex there. " if bad[i] else ". ") + prose(i + 500, 40)) for i in bad]
    labels = spark.createDataFrame([(i, int(b)) for i, b in bad.items()], "doc_id long, toxic int")
    weights = fit_toxicity(table(spark, texts), labels)
    half = [prose(3000 + i, 20_000) for i in range(4)]
    long = [(i, f"{h}. {h}") for i, h in enumerate(half)] + [(10 + i, f"{h}. you zorkvex there. {h}") for i, h in enumerate(half)]
    assert min(len(t) for _, t in long) > 200_000
    for r in table(spark, long).select("doc_id", "text", toxicity(F.col("text"), weights).alias("t")).collect():
        assert (r.t.score >= 0.3) == (r.doc_id >= 10)
        assert [r.text[s.start : s.start + s.length].strip() for s in r.t.sentences] == ["you zorkvex there."] * (r.doc_id >= 10)


def test_quality(spark, odd, empty):
    """Shouted text is the bad class."""
    texts = [(i, prose(i, 80) if i % 2 else prose(i, 80).upper().replace(" ", "!! ")) for i in range(80)]
    rows = table(spark, texts).select("doc_id", text_statistics("text").alias("statistics"), (F.col("doc_id") % 2).alias("quality"))
    model = fit_quality(rows.where("doc_id < 60"))
    for r in rows.where("doc_id >= 60").select("quality", quality_score(F.col("statistics"), model).alias("s")).collect():
        assert (r.s >= 0.3) == (r.quality == 1)
    assert all(0 <= r.s <= 1 for r in odd.select(quality_score(text_statistics("text"), model).alias("s")).collect())
    assert fit_quality(empty.select(text_statistics("text").alias("statistics"), F.col("n").alias("quality"))) is None


def test_search_matches_scoring_every_document(odd, empty):
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0d]+", r.text.lower()) for r in docs.where("doc_id <> 11 and text is not null").collect()}
    mean = sum(map(len, texts.values())) / len(texts)
    found = search(docs.where("doc_id <> 11"), docs.where("doc_id % 4 = 0"), k=5).collect()
    for q in (i for i in texts if i % 4 == 0):
        scores = {}
        for i, w in texts.items():
            for term in set(texts[q]) & set(w):
                n = sum(term in x for x in texts.values())
                tf = w.count(term)
                part = np.log1p((len(texts) - n + 0.5) / (n + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(w) / mean))
                scores[i] = scores.get(i, 0) + part
        want = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:5]
        assert [r.doc_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == want
    assert search(empty, docs).count() == 0 == search(docs, empty).count()


def test_packing_places_every_token_once(odd, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = pack_documents(docs, path, window=128, shard_documents=10).toPandas()
    for r in docs.collect():
        own = pieces[pieces.doc_id == r.doc_id].sort_values("start")
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(own.ids) == ids.tobytes()
        assert list(own.start) == [0, *np.cumsum(own.length)[:-1]] and set(own.doc_tokens) == {len(ids)}
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        total = int(s.length.sum())
        assert list(s.offset) == [0, *np.cumsum(s.length)[:-1]]
        assert total <= 128 and total & (total - 1) == 0
    assert pack_documents(empty, path).count() == 0


def test_similar_documents_share_a_window_wherever_they_are(spark):
    """Twenty families of four texts each, far apart among 2000 others, are packed side by side."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    subjects = [" ".join(f"subject{f}x{j}" for j in range(6)) for f in range(20)]
    texts = {i: prose(i, 30) for i in range(2080)}
    family = {f * 97 + m * 20: f for f in range(20) for m in range(4)}
    assert len(family) == 80
    rows = [(i, t + " " + subjects[family[i]] if i in family else t) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    pieces = pack_documents(docs, path, window=1024, shard_documents=50).toPandas()
    shard = {r.doc_id: r.sequence_id >> 32 for r in pieces.itertuples()}
    assert len(set(shard.values())) > 20
    together = sum(len({shard[i] for i in family if family[i] == f}) == 1 for f in range(20))
    assert together == 20


def test_many_equal_rows_are_packed_in_several_shards(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(None, None)] * 400 + [(1, "one two three")] * 300 + [(i, prose(i, 20)) for i in range(2, 102)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    pieces = pack_documents(docs, path, window=64, shard_documents=80).toPandas()
    starts = pieces[pieces.start == 0]
    assert len(starts) == 800 and (starts.doc_id == 1).sum() == 300 and starts.doc_id.isna().sum() == 400
    assert (starts.sequence_id // 2**32).value_counts().max() < 160
    whole = starts.doc_tokens.sum()
    assert pieces.length.sum() == whole
    assert [r.copy for r in _numbered_copies(docs.where("doc_id = 1"), step=7).orderBy("copy").collect()] == list(range(300))


def test_mixing_reaches_target_weights(spark, odd, empty):
    rows = [(i, f"text {i:05}", "big" if i % 10 else "small") for i in range(5000)] + [(-1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, {"big": 1, "small": 1})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts.keys() == {"big", "small"} and abs(counts["big"] - counts["small"]) < 400
    assert mixed.collect() == mix_sources(docs, {"big": 1, "small": 1}).collect()
    assert mix_sources(odd).columns == odd.columns
    assert mix_sources(empty).count() == 0


def test_archives_return_what_was_written(spark):
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "a\r\n\r\nWARC/1.1\r\n", 6: "x" * 3_000_000, 7: "<p>é</p>"}
    pages = spark.createDataFrame([(i, f"http://h/{i}\n" if i != 4 else None, h) for i, h in html.items()], "page_id long, url string, html string")
    path = scratch_path(spark, "archives")
    write_warc(pages, path)
    register_warc(spark)
    records = {r.record_id: r for r in spark.read.format("warc").load(path).collect()}
    first = {1: 1, 2: 1, 7: 1, 3: 3, 4: 3, 5: 5, 6: 6}
    for i, text in html.items():
        raw, r = (text or "").encode(), records[f"<urn:page:{i}>"]
        assert r.payload_length == len(raw)
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert r.warc_type == ("response" if first[i] == i else "revisit")
        assert r.payload == raw if first[i] == i else r.refers_to == f"<urn:page:{first[i]}>"
    some = spark.read.format("warc").schema("record_id string, warc_type string").load(path)
    some = some.where("warc_type = 'revisit'")
    assert sorted(r.record_id for r in some.collect()) == ["<urn:page:2>", "<urn:page:4>", "<urn:page:7>"]
    assert pages.select(payload_digest(F.lit("")).alias("d")).first().d == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_url_trust(spark):
    """A farm of hosts that link to a blocked host is blocked; hosts that trusted ones link to are not."""
    rules = {"bad.test/": "block", "good.test/": "allow", "good.test/private/": "block"}
    farm = [(10 + i, f"http://farm{i}.test/", '<a href="http://bad.test/x">' * 3) for i in range(3)]
    rows = [(1, "HTTP://Bad.Test/a?q", ""), (2, "https://www.good.test/p#f", '<a href="http://friend.test/">'), (3, "http://friend.test", None)]
    rows += [(4, "http://good.test/private/x", ""), (5, None, None), (6, "no url", ""), (7, "http://notbad.test/", "")]
    pages = spark.createDataFrame(rows + farm + [(i, "http://bad.test/", "") for i in range(20, 40)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got[1] == ("bad.test", "/a", "bad.test/", "block")
    assert got[2] == ("www.good.test", "/p", "good.test/", "allow")
    assert got[3] == ("friend.test", "", None, "allow")
    assert got[4][2:] == ("good.test/private/", "block")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7][2:] == (None, "allow")
    assert all(got[10 + i][2:] == (None, "block") for i in range(3))
    assert judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("size", [1, 30, 1000])
def test_link_farms_of_any_size_are_blocked(spark, size):
    """Also large hosts are, if all their links lead to a blocked host; one link among many is no reason."""
    rules = {"bad.test/": "block", "part.test/x/": "block"}
    rows = [(0, "http://bad.test/", ""), (1, "http://part.test/x/", ""), (2, "http://part.test/y", ""), (3, "http://part.test/z", "")]
    rows += [(10 + i, f"http://farm{i}.test/", '<a href="http://bad.test/x">') for i in range(size)]
    rows += [(5000 + i, "http://large.test/", '<a href="http://bad.test/x">') for i in range(500)]
    many = "".join(f'<a href="http://site{i}.test/">' for i in range(20))
    rows += [(9000, "http://news.test/", many + '<a href="http://bad.test/">')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    allowed = {r.page_id for r in judge_urls(pages, rules).collect() if r.verdict == "allow"}
    assert allowed == {2, 3, 9000}


def test_blocked_hosts_leave_their_siblings_alone(spark):
    """Hosts under one public suffix need have nothing to do with each other."""
    rules = {f"bad{i}.co.test/": "block" for i in range(20)}
    names = [*(f"bad{i}" for i in range(20)), "library", "museum"]
    rows = [(i, f"http://{name}.co.test/", "") for i, name in enumerate(names)]
    rows += [(100, "http://co.test/", ""), (101, "http://farm.co.test/", '<a href="http://bad1.co.test/">' * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id for r in judge_urls(pages, rules).collect() if r.verdict == "allow"} == {20, 21, 100}


def test_checksums_of_pieces(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"\x01\x00\x00\x00")).alias("c")).first().c == zlib.crc32(b"\x01\x00\x00\x00")


def test_packing_long_texts_takes_little_memory():
    texts = pa.table({"doc_id": range(40), "text": [prose(i, 20_000) for i in range(40)]})
    nothing = _Vocabulary(np.zeros(0, np.uint64), np.zeros(0, np.int32), 1, 40, 20_000.0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tracemalloc.start()
    try:
        packed = _pack_shard(0, texts, path, 2048, 1, nothing)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(set(packed["doc_id"].to_pylist())) == 40
    assert most < 6 * texts.nbytes
