"""The columns that the jobs return, against plain Python over a small folder of tables, and the stages of the corpus pipeline."""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.llm import jobs

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PASSAGE = "which of these seven very old lighthouses was painted green before the war"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def story(seed, words=80):
    rng = np.random.default_rng(seed)
    return " ".join(f"{k:x}w" for k in rng.integers(0, 1 << 40, words))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    copied = story(1, 200)
    texts = [
        f"{copied} {PASSAGE}",  # 0: its copy below is clean
        copied,
        None,
        "",
        "The MIT  License, the APACHE license. mit license",
        # All credentials here are made up for the test.
        f"{story(2)} api_key: 'abcd1234efgh' AKIA{'Q' * 16} {'0f' * 20} token=short {story(3)}",
        f"Short item! {PASSAGE.upper()} {story(4)}",
        *(f"{story(10 + k)} {'you rotten fool' if k % 4 == 0 else ''}" for k in range(80)),
    ]
    ids = list(range(len(texts)))
    documents = {"doc_id": ids, "text": texts, "lang": ["en"] * len(ids), "source": [f"s{i % 3}" for i in ids], "n_chars": [len(t or "") for t in texts]}
    pq.write_table(pa.table(documents), f"{out}/documents.parquet")
    pq.write_table(pa.table({"item_id": [7, 10, 9, 8], "text": [PASSAGE, "short item", None, "?!"]}), f"{out}/benchmark.parquet")
    toxic = [int("rotten" in (t or "")) for t in texts]
    pq.write_table(pa.table({"doc_id": ids[7:], "quality": [1] * len(ids[7:]), "toxic": toxic[7:]}), f"{out}/labels.parquet")
    html = ["<p>one", "<p>é", "<p>one", None, "", "<p>one"]
    pq.write_table(pa.table({"page_id": [3, 1, 9, 4, 5, 2], "url": [f"http://x.org/{i}" for i in range(6)], "html": html}), f"{out}/pages.parquet")
    return out


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_document_secrets(spark, folder):
    assign = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    got = {r.doc_id: r for r in jobs.document_secrets(spark, folder).collect()}
    for doc in table(folder, "documents"):
        text = doc["text"] or ""
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 8]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        found = got[doc["doc_id"]]
        assert found.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (found.n_assign, found.n_access, found.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
    assert got[5].n_assign == got[5].n_access == got[5].n_hex == 1


def test_benchmark_overlap(spark, folder):
    got = {r.doc_id: r for r in jobs.benchmark_overlap(spark, folder).collect()}
    items = {str(i["item_id"]): WORD.findall(lower(i["text"])) for i in table(folder, "benchmark")}
    for doc in table(folder, "documents"):
        words = WORD.findall(lower(doc["text"]))
        hit, found = set(), set()
        for item, sought in items.items():
            size = min(10, len(sought))
            for start in range(len(sought) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == sought[start : start + size]:
                        hit |= set(range(at, at + size))
                        found.add(item)
        r = got[doc["doc_id"]]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(found), digest, bool(hit))
    assert got[0].contaminated and got[6].n_items == 2


def test_document_licenses(spark, folder):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    got = {r.doc_id: r for r in jobs.document_licenses(spark, folder).collect()}
    for doc in table(folder, "documents"):
        words = WORD.findall(lower(doc["text"]))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if tuple(words[at : at + len(phrase)]) == phrase]
        starts = [at for at, _ in places]
        r = got[doc["doc_id"]]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and set(r.base_labels.split(",")) <= set(r.labels.split(","))
    assert got[4].n_base == 3


def test_page_archive(spark, folder):
    pages = table(folder, "pages")
    got = {r.page_id: r for r in jobs.page_archive(spark, folder).collect()}
    assert len(got) == len(pages)
    for page in pages:
        payload = (page["html"] or "").encode()
        first = max(p["page_id"] for p in pages if (p["html"] or "").encode() == payload)
        revisit = page["page_id"] != first
        r = got[page["page_id"]]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", first) if revisit else ("response", None))


def test_stages_in_order(spark, folder):
    """Each stage works on what the one before it kept; a clean copy outlives a contaminated one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, gone = docs.columns, {}
    before = {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns + ["mix_position"] * (name == "mixing")
        after = {r.doc_id: r.text for r in docs.collect()}
        gone[name] = before.keys() - after.keys()
        changed = {i for i in after if after[i] != before[i]}
        assert changed == ({5} if name == "secrets" else set())
        before = after
    assert gone == {"toxicity": set(range(7, 87, 4)), "near_duplicates": {0}, "decontamination": {6}, "secrets": set(), "mixing": set()}
    whole = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert whole == before and "abcd1234efgh" not in whole[5]


def test_near_copies_without_a_clean_one(spark, folder):
    text = f"{story(5)} {PASSAGE}"
    docs = spark.createDataFrame([(8, text, 1), (9, text, 2), (None, text, 3), (4, None, 4)], "doc_id long, text string, component_id int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()
    assert sorted(r.component_id for r in kept) == [1, 3, 4]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), folder).count() == 0
