"""Similarity joins against brute force, archives by round trip, mixes by their windows, url rules by hand."""

from __future__ import annotations

import gzip
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import mixing, near_duplicates, url_filters, vector_links, warc
from starmart.session import fresh_path


def components(n, linked):
    label = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)  # several blocks in one group
    rng = np.random.default_rng(5)
    base = [f"w{k}" for k in rng.integers(0, 500, 120)]
    texts = [" ".join(base)] * 3
    for edits in (1, 1, 2, 2, 3, 3, 4, 5, 6, 8):
        copy = list(base)
        for at in rng.integers(0, 120, edits):
            copy[at] = "edited"
        texts.append(" ".join(copy))
    texts += ["two words", "Two  WORDS", "two", None, "", "   ", *(" ".join(f"u{k}" for k in rng.integers(0, 5000, 60)) for _ in range(12))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    sets = [shingles(t, 3) for t in texts]
    want = components(len(texts), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_of_odd_rows(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (9, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()), key=str)
    assert got == [(7, 7, True), (7, 7, True), (9, 7, False), (None, None, True)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(300, 16))
    points = np.vstack([points, points[:60] + rng.normal(size=(60, 16)) * 0.15, np.repeat(points[:1], 40, 0) * 3])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, [1.0] * 17]
    rows += [(2000 + i, [3.0, 4.0], 0) for i in range(3)]  # equal vectors of a rare width
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(None, points[0].tolist(), 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")
    got = {r.vec_id: r for r in vector_links.vector_links(table).collect()}
    assert len(got) == len(rows)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(points))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert all((got[1000 + i].n_links, got[1000 + i].component_id) == (0, 1000 + i) for i in range(len(odd)))
    assert {got[i].component_id for i in range(360, 400)} == {0}
    assert [(got[2000 + i].n_links, got[2000 + i].component_id) for i in range(3)] == [(2, 2000)] * 3
    assert vector_links.vector_links(table.limit(0)).count() == 0


@pytest.mark.parametrize("width", [64, 384, 768])
def test_links_of_vectors_with_uneven_spread_are_found(spark, monkeypatch, width):
    monkeypatch.setattr(vector_links, "CELL_VECTORS", 200)  # several cells, as in a large table
    rng = np.random.default_rng(width)
    spread = np.arange(1, width + 1) ** -0.7
    points = rng.normal(size=(2000, width)) * spread
    apart = rng.normal(size=(1000, width)) * spread
    apart *= (np.linalg.norm(points[:1000], axis=1) / np.linalg.norm(apart, axis=1))[:, None]
    points = np.vstack([points, points[:1000] + apart * 0.3])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([r.n_links for r in vector_links.vector_links(table).orderBy("vec_id").collect()])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum() > 500


@pytest.mark.parametrize("least", [0, 10])
def test_archive_round_trip(spark, least):
    long = "WARC/1.1\r\n\r\n é" * 50
    rows = [(1, "http://a/ b", long), (5, "http://c/", long), (3, None, long), (2, "u", None), (4, "u", ""), (6, "u", "x\n"), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path, store = fresh_path(spark, "archive"), fresh_path(spark, "store")
    warc.write_archive(pages, path, least, file_bytes=500)
    warc.store_archive(spark, path, store)
    got = {r.page_id: r for r in warc.full_records(spark, store).withColumn("bytes", warc.archived_bytes()).collect()}
    assert len(got) == len(rows)
    assert all(bytes(got[i].payload) == (html or "").encode() for i, _, html in rows)
    assert {i: r.refers_to for i, r in got.items()} == {1: 5, 3: 5, None: 5, 5: None, 2: None if least else 4, 4: None, 6: None}
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got.values())
    payloads = [bytes(r.payload) for r in spark.read.parquet(f"{store}/payloads").collect()]
    assert sorted(payloads) == sorted({(html or "").encode() for _, _, html in rows})
    files = spark.read.format("binaryFile").load(path).orderBy("path").collect()
    assert len(files) > 1
    # Each record is a gzip member of its own, and the store gives back its exact bytes.
    members = b"".join(bytes(f.content) for f in files).split(b"\x1f\x8b\x08")[1:]
    assert sorted(gzip.decompress(b"\x1f\x8b\x08" + m) for m in members) == sorted(bytes(r.bytes) for r in got.values())


def test_archives_of_odd_tables(spark):
    big = "".join(map(str, range(3_000_000)))  # over 16 MB
    twice = [(7, "u", big), (7, "u", big), (None, None, "z"), (None, None, "z")]
    for rows in (twice, []):
        path, store = fresh_path(spark, "archive"), fresh_path(spark, "store")
        warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
        warc.store_archive(spark, path, store)
        got = warc.full_records(spark, store).select("page_id", "record_type", F.octet_length("payload").alias("size")).collect()
        assert sorted(got, key=str) == sorted([(i, "response", len(html)) for i, _, html in rows], key=str)


def test_a_changed_payload_is_noticed():
    fields = {"warc-record-id": "r", "warc-payload-digest": "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ", "payload-sha256": "0" * 64}
    with pytest.raises(ValueError, match="does not match"):
        warc._checked_key(fields, b"")


def test_mix_places_every_row_within_its_window(spark):
    rows = [(i, "big" if i % 3 else ("small" if i % 2 else None), i) for i in range(700)] + [(1, "rare", 0), (1, "rare", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, position int")
    shares = {"big": 5, "small": 3, None: 2}
    got = sorted(mixing.mix_sources(docs, shares, 1).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(len(rows)))
    assert sorted((r.doc.doc_id, str(r.doc.source)) for r in got) == sorted((i, str(s)) for i, s, _ in rows)
    assert all(r.released <= r.position < r.deadline for r in got)
    # While all sources last, each is less than one row away from its exact share.
    seen = dict.fromkeys(["big", "small", None, "rare"], 0)
    weights = {**shares, "rare": 1}
    for place, r in enumerate(got[:20], 1):
        seen[r.doc.source] += 1
        assert all(abs(seen[s] - place * w / 11) < 1 for s, w in weights.items())
    ordered = mixing.in_mixed_order(docs, *mixing.tempered_shares(docs))
    assert ordered.columns == [*docs.columns, "mix_position"] and ordered.count() == len(rows)
    assert mixing.in_mixed_order(docs.limit(0), *mixing.tempered_shares(docs.limit(0))).count() == 0


def test_many_small_sources_keep_to_their_weights(spark):
    sources, each = 3000, 3
    docs = spark.range(sources * each).select(F.col("id").alias("doc_id"), F.concat(F.lit("site"), F.col("id") % sources).alias("source"))
    got = mixing.mix_sources(docs, *mixing.tempered_shares(docs)).select("doc.source", "position").orderBy("position").collect()
    assert [r.position for r in got] == list(range(sources * each))
    for turn in range(each):
        assert len({r.source for r in got[turn * sources : (turn + 1) * sources]}) == sources
    # Sources of different sizes: each stays near its share of the places while all last.
    sized = docs.withColumn("source", F.when(F.col("doc_id") < 6000, F.col("doc_id") % 1500).otherwise(1500 + F.col("doc_id") % 1500).cast("string"))
    got = mixing.mix_sources(sized, {}).select("doc.source", "position").orderBy("position").collect()
    weights = {str(s): (4 if s < 1500 else 2) ** mixing.POWER for s in range(3000)}
    total, seen = sum(weights.values()), dict.fromkeys(weights, 0)
    for place, r in enumerate(got[:5000], 1):
        seen[r.source] += 1
        assert abs(seen[r.source] - place * weights[r.source] / total) < 1.01


def test_urls_are_judged_by_the_list_of_their_day(spark):
    entries = [
        ("bad.org", "block", date(2024, 1, 10)),
        ("bad.org", "block", date(2024, 1, 20)),
        ("bad.org", "allow", date(2024, 2, 1)),
        ("ok.bad.org/shop", "allow", date(2024, 1, 1)),
        ("x.com", None, date(2024, 1, 1)),
    ]
    cases = [
        ("http://bad.org/", date(2024, 1, 9), False, None),
        ("http://bad.org/", date(2024, 1, 10), True, "bad.org"),
        ("https://u@A.Bad.org:80/x?y", date(2024, 1, 31), True, "bad.org"),
        ("http://bad.org", date(2024, 2, 1), False, "bad.org"),
        ("http://ok.bad.org/shop/1", date(2024, 1, 15), False, "ok.bad.org/shop"),
        ("http://ok.bad.org/shopping", date(2024, 1, 15), True, "bad.org"),
        ("http://notbad.org/", date(2024, 1, 15), False, None),
        ("x.com", date(2024, 1, 15), False, None),
        (None, date(2024, 1, 15), False, None),
        ("http://bad.org/", None, False, None),
    ]
    rows = [(i, url, day, "clash") for i, (url, day, _, _) in enumerate(cases)]
    captures = spark.createDataFrame(rows * 2, "page_id long, url string, fetched_on date, rule string")
    rules = spark.createDataFrame(entries, "rule string, action string, listed_on date")
    got = url_filters.filter_urls(captures, rules).collect()
    assert len(got) == 2 * len(cases)
    assert all((r.blocked, r.rule) == cases[r.page_id][2:] for r in got)
    assert not url_filters.filter_urls(captures, rules.limit(0)).where(F.col("blocked")).count()
