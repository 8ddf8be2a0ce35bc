"""Licence notices against a plain search; the texts are made up for these tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from velocast.llm.licences import NOTICES, licence_notices, read_expression
from velocast.llm.queries import LICENCE_PHRASES, document_licences


@pytest.mark.parametrize(
    "text, labels, freedom",
    [
        ("MIT", ["mit"], 1.0),
        ("GPL-3.0-or-later OR Apache-2.0 AND CC-BY-NC-4.0", ["apache-2", "cc-by-nc-4", "gpl-3"], 0.3),
        ("(GPL-3.0 OR Apache-2.0) AND CC-BY-NC-4.0 */", ["apache-2", "cc-by-nc-4", "gpl-3"], 0.0),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", ["gpl-2", "mit"], 0.6),
        ("MIT AND (AGPL-3.0 OR (LGPL-2.1+ with x", ["agpl-3", "lgpl-2.1", "mit"], 0.6),
        ("MIT or\nGPL-3.0", ["mit"], 1.0),
        ("ISC. And so on", ["isc"], 1.0),
        ("MIT ) AND GPL-3.0", ["mit"], 1.0),
        ("(MIT AND (", ["mit"], 1.0),
        ("LicenseRef-own", ["licenseref-own"], 0.0),
    ],
)
def test_expressions(text, labels, freedom):
    found = read_expression(text.encode())
    assert (found.labels, found.freedom) == (labels, freedom)


@pytest.mark.parametrize("text", ["", "(", "and MIT", ") MIT", "é", "(((or"])
def test_no_expression(text):
    assert read_expression(text.encode()) is None


def words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_every_place_is_found(spark):
    """Random sequences of the phrases' own words, with odd separators, hold every kind of overlap."""
    rng = random.Random(4)
    phrases = NOTICES | LICENCE_PHRASES
    pool = [*phrases, "cc", "by", "nc", "CC-BY", "Under", "the", "MIT", "License", "é", "version 2.0", "İ"]
    texts = ["".join(rng.choice(pool) + rng.choice(" -,_\n\x00") for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " \n", "cc by nc", "xcc by nc", "cc by ncé", "cc by nc " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    for r in docs.select("text", licence_notices(F.col("text"), phrases).alias("l")).collect():
        own = words(r.text)
        assert r.l.words == len(own)
        want = [
            (i, p)
            for p in phrases
            for i in (m for m, w in enumerate(own) if w == p.split()[0])
            if own[i : i + len(p.split())] == p.split()
        ]
        assert [(n.word, n.phrase) for n in r.l.notices] == sorted(want)
        assert all(n.label == phrases[n.phrase] for n in r.l.notices)


def test_documents(spark, tmp_path):
    texts = {
        1: "é. Under the MIT License.\n// SPDX-License-Identifier: GPL-3.0-only OR ISC\n-- Apache License, Version 2.0; under the MIT license",
        2: None,
        3: "spdx_license identifier",
    }
    rows = [(i, t, "x") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, words string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_licences(spark, str(tmp_path)).collect()}
    assert found[1][1:8] == (23, 3, 1, 19, "apache-2,mit", "apache-2,gpl-3,isc,mit", 1.0)
    assert found[1].expressions[0].text == "GPL-3.0-only OR ISC"
    assert found[2][1:8] == (0, 0, None, None, "", "", 0.0)
    assert found[3][1:8] == (3, 0, None, None, "", "", 0.0)
