"""Quality rules by plain counting, hard negatives against all pairs, whitening against an eigensolver."""

from __future__ import annotations

import base64
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives as mining
from starmart.llm import quality_rules, whitening
from starmart.llm.jobs import document_quality

WORDS = (
    "the harbour opened late that year because ice held on until april and every captain who had wintered inland "
    "came back with a different story about prices, roads and the new bridge that nobody trusted yet"
).split()


def prose(count, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 18, rng.integers(2, 9))) if rng.random() < 0.4 else rng.choice(WORDS) for _ in range(count))


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_rules_match_plain_counts(spark):
    texts = [
        None, "", " \n\t ", "a b c d e f g h i j", "a b c d e a b c d e x y z", "A b c d e a b c d e", "same\nsame \nsame\n\n\n", "\n".join(["line one", "line two"] * 9),
        "é ü   　 x # * $ % & | < >", "word\x0bword\x0cword\rword\x1cword\x85word", "z" * 700_000 + " end", prose(300_000, 3), *(prose(n, n) for n in (9, 10, 60, 400)),
    ]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts + texts)], "doc_id long, text string, kept string")
    got = quality_rules.quality_rules(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in got] == [plain_counts(t) for t in texts + texts]
    assert all(not (r.few_or_repeated and r.kept) for r in got)
    assert quality_rules.quality_rules(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [200, 500, 1500, 5000, 60_000])
def test_bands_keep_prose_and_reject_noise_and_repetition(size):
    rng = np.random.default_rng(size)
    assert quality_rules.compression_verdict(prose(size // 5, size)[:size])[2]
    if size >= 500:  # random bytes, as in an embedded file
        assert not quality_rules.compression_verdict(base64.b64encode(rng.bytes(size)).decode()[:size])[2]
    assert not quality_rules.compression_verdict(("cheap pills, buy now! " * size)[:size])[2]


@pytest.mark.parametrize("size", [130, 200, 300, 500, 1000, 4096, 20_000])
def test_bands_keep_scripts_without_spaces(size):
    # Independent characters with long-tailed frequencies compress worse than any real text of that script.
    share = 1 / np.arange(1, 2501) ** 0.9
    picked = np.random.default_rng(size).choice(2500, size // 3, p=share / share.sum())
    assert quality_rules.compression_verdict("".join(chr(0x4E00 + 7 * k) for k in picked))[2]


def test_chunks_find_noise_inside_a_long_text():
    noise = base64.b64encode(np.random.default_rng(1).bytes(30_000)).decode()
    text = prose(16_000, 1)
    ratio, bad, kept = quality_rules.compression_verdict(text + noise + text[:100])
    assert quality_rules.in_band(text.encode(), ratio, quality_rules.BANDS) and bad > 30_000 and not kept
    assert quality_rules.compression_verdict(text)[1:] == (0, True)


def test_document_quality_columns(spark, tmp_path):
    spark.createDataFrame([(1, prose(50, 1)), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_quality(spark, str(tmp_path)).collect()}
    assert list(got[1].asDict())[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert (got[1].kept, got[2].kept, got[2].base_failed, got[2].n_words) == (True, False, True, 0)


def mined_by_hand(rows, percent=80):
    def score(a, b):
        return sum(x * y for x, y in zip(a[2], b[2]))

    out = []
    for a in (r for r in rows if r[0] % 9 == 0):
        ranked = sorted(rows, key=lambda r: (-score(r, a), r[0]))
        for p in [r for r in ranked if r[1] == a[1] and r[0] != a[0]][:5]:
            most = score(p, a)
            fit = [r for r in ranked if r[1] != a[1] and percent * most <= 100 * score(r, a) <= 100 * most]
            out += [(a[0], p[0], k + 1, r[0], most, score(r, a)) for k, r in enumerate(fit[:5])]
    return sorted(out)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "LEAF", 8)
    monkeypatch.setattr(mining, "TILE_VALUES", 6 * 60)  # several tiles, spans and blocks of anchors
    monkeypatch.setattr(mining, "ANCHORS", 7)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(320, 6)) + rng.normal(size=(4, 6))[rng.integers(0, 4, 320)]
    points[50:130] = points[50]  # a large group of equal vectors: only ids break their ties
    labels = np.where(np.arange(320) < 110, 0, rng.integers(0, 4, 320))  # one label holds over a third
    rows = [(int(k), int(c), [float(v) for v in p]) for k, (c, p) in enumerate(zip(labels, points))]
    odd = [(400, None, rows[0][2]), (None, 1, rows[0][2]), (401, 1, None), (402, 1, [1.0, None]), (403, 1, [float("nan")] * 6), (404, 1, [float("inf")] * 6), (405, 2, []), (406, 2, [3.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:40]], "vec_id long, label int, embedding array<double>, rank string")
    whole = [(i, c, [int(np.floor(256 * v)) for v in p]) for i, c, p in rows] + [(405, 2, [0] * 6), (406, 2, [768, 0, 0, 0, 0, 0])]
    got = mining.hard_negatives(table, F.col("vec_id") % 9 == 0)
    assert sorted(map(tuple, got.collect())) == mined_by_hand(whole)
    assert mining.hard_negatives(table.limit(0), F.col("vec_id") % 9 == 0).count() == 0


def test_leaves_hold_every_row_once():
    x = np.random.default_rng(3).integers(0, 5, (1000, 3)).astype(float)
    leaves = mining.tile_order(x, np.arange(1000))
    assert sorted(np.concatenate(leaves)) == list(range(1000)) and max(map(len, leaves)) <= mining.LEAF


@pytest.mark.parametrize("spectrum", [np.arange(1, 13.0), 4.0 ** -np.arange(12), np.array([9, 9, 9, 4, 4, 1, 1, 1, 1, 1, 0, 0.0]), np.array([0, 1, 2.0]), np.ones(5)])
def test_components_match_an_eigensolver(spectrum):
    size = len(spectrum)
    turn, _ = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    matrix = turn * spectrum @ turn.T
    values, vectors = whitening.leading_components(matrix, size)
    want = np.sort(spectrum)[::-1]
    assert len(values) == np.count_nonzero(want) and np.allclose(values, want[: len(values)], rtol=1e-9, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * want[0])
    few, _ = whitening.leading_components(matrix, 2)
    assert np.allclose(few, values[:2])


def test_whitening_matches_an_eigensolver(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(200, 7)) * np.arange(1, 8)
    rows = [(k, [float(v) for v in p]) for k, p in enumerate(points)] + [(500 + k, [float(v) for v in points[0]]) for k in range(150)]  # copies
    odd = [(900, None), (901, [None] * 7), (902, [float("nan")] * 7), (903, [1.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, n int")
    got = whitening.whitened(table).orderBy("vec_id", "component").collect()
    x = np.floor(256 * np.array([p for _, p in rows] + [[1.0] + [0.0] * 6])).astype(int)
    fit = np.unique(x, axis=0)
    mean, sums, n = fit.mean(0), fit.sum(0), len(fit)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    want = (x - mean) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-9)
    assert [int(r.deviation) for r in got[::4]] == [int(((n * v - sums) ** 2).sum()) for v in x]
    assert {r.n for r in got} == {n} and all(r.identity_error < 1e-9 for r in got)
    assert np.allclose([r.explained for r in got[:4]], values[::-1][:4] / values.sum())


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whitened(table).count() == 0
    assert whitening.whitened(table.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [1e30, 2.0]), (2, [-1e300, 2.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert whitening.whitened(huge).where("component = 1").count() == 3
