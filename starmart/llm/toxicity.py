"""Toxicity by a chain of linear models.

The categories are predicted one after the other.  Each model is a logistic
regression over the words of a text, their beginnings, and the probabilities of the
categories before it.  While fitting, those probabilities come from models that
have not seen the document (out-of-fold predictions), so that a later model learns
to trust an earlier one only as far as it is right on new texts.

Beginnings of words count besides whole words, because inflected and compound forms
of an insult share them.  Scripts that put no spaces between words, such as Chinese or
Thai, give overlapping pairs and triples of characters instead.  The models are fitted on the driver to at most ``SAMPLE``
labelled documents and are then applied to every text where it lies.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import keep_texts, mix, text_slices

SAMPLE = 8_000  # labelled documents that the models are fitted to, at most
BEGINNINGS = (4, 6)  # characters of a word that make a feature
PIECE_CHARS = 1 << 19  # characters worked on at once
FEATURES = 256  # features of a model: those that tell its category best
LEAST_TEXTS = 5  # sampled documents that must hold a feature
FOLDS = 5
RIDGE = 0.3
CLEAN_COST = 2  # losing a clean text counts as much as missing this many


# Thai to Tibetan, Myanmar, Khmer, kana, and Chinese characters: no spaces between words.
UNSPACED = (
    *((0x0E00, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF)),
    *((0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x323AF)),
)


@cache
def _kinds() -> np.ndarray:
    """Character -> 0 between words, 1 in a word, 2 in a script without spaces."""
    kinds = np.zeros(0x110000, np.uint8)
    kinds[:0x323B0] = [unicodedata.category(chr(c))[0] in "LMN" for c in range(0x323B0)]
    for first, last in UNSPACED:
        kinds[first : last + 1] *= 2
    return kinds


def _piece_features(chars: np.ndarray, kinds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of the features of some characters."""
    starts = np.flatnonzero((kinds != 0) & (kinds != np.append(0, kinds[:-1])))
    ends = np.flatnonzero((kinds != 0) & (kinds != np.append(kinds[1:], 0))) + 1
    place = np.zeros(len(chars), np.uint64)  # of each character in its word
    inside = kinds != 0
    place[inside] = np.flatnonzero(inside) - np.repeat(starts, ends - starts)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(mix(chars | place << np.uint64(21)), out=sums[1:])
    yield starts, mix(~(sums[ends] - sums[starts]))
    spaced = kinds[starts] == 1
    starts, ends = starts[spaced], ends[spaced]
    for size in BEGINNINGS:
        yield starts, mix(sums[np.minimum(starts + size, ends)] - sums[starts])
    unspaced = kinds == 2
    for size in (2, 3):
        at = np.flatnonzero(unspaced)
        at = at[at + size <= len(chars)]
        for k in range(1, size):
            at = at[unspaced[at + k]]
        joined = np.zeros(len(at), np.uint64)
        for k in range(size):
            joined = joined << np.uint64(21) | chars[at + k]
        yield at, mix(joined)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text indexes and features: words, their beginnings, and groups of characters of scripts without spaces."""
    lower = pc.utf8_lower(texts.fill_null("")).to_pylist()
    chars = np.frombuffer("".join(f"{t}\n" for t in lower).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in lower])
    rows, features = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    at = 0
    while at < len(chars):
        # A piece ends between two words; one that holds no such place grows until it does.
        size = PIECE_CHARS
        while not len(gaps := np.flatnonzero(_kinds()[chars[at : at + size]] == 0)):
            size *= 2
        stop = at + int(gaps[-1]) + 1
        piece = chars[at:stop]
        for places, hashes in _piece_features(piece.astype(np.uint64), _kinds()[piece]):
            rows.append(np.searchsorted(ends, places + at, "right"))
            features.append((hashes >> np.uint64(32)).astype(np.uint32))
        at = stop
    return np.concatenate(rows), np.concatenate(features)


@dataclass
class Link:
    """One model of the chain: weights by feature, then those of earlier categories, a constant, and
    the probability from which a text counts as of the category."""

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    constant: float
    cut: float = 0.5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], RIDGE)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(15):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-3:
            break
    return w


def _best_cut(p: np.ndarray, y: np.ndarray) -> float:
    """The probability that parts the two kinds with the least cost of errors, midway (in log odds) between them."""
    order = np.argsort(p, kind="stable")
    p, y = np.concatenate([[1e-9], p[order], [1 - 1e-9]]), y[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([CLEAN_COST * np.cumsum((1 - y)[::-1])[::-1], [0]])
    errors = np.where(p[1:] > p[:-1], errors, np.inf)
    odds = np.log(p / (1 - p))
    best = np.flatnonzero(errors == errors.min())
    widest = best[np.argmax(odds[best + 1] - odds[best])]
    return float(_sigmoid((odds[widest] + odds[widest + 1]) / 2))


def _telling(rows: np.ndarray, columns: np.ndarray, width: int, y: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The columns whose presence depends most on ``y`` (chi-squared), judged by the texts marked in ``seen`` only."""
    rows, columns = rows[seen[rows]], columns[seen[rows]]
    texts = np.bincount(columns, minlength=width).astype(float)
    toxic = np.bincount(columns, y[rows], minlength=width)
    n, share = seen.sum(), y[seen].mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        chi = (toxic - texts * share) ** 2 * n / (texts * (n - texts) * share * (1 - share))
    chi[(texts < LEAST_TEXTS) | (texts == n) | ~np.isfinite(chi)] = 0
    best = np.argsort(-chi, kind="stable")[:FEATURES]
    return np.sort(best[chi[best] > 0])


def _folds(texts_features: Sequence[np.ndarray]) -> np.ndarray:
    """A fold for each text.  Equal texts share one, and near copies mostly do, because they share their smallest feature."""
    smallest = np.array([f.min() if len(f) else 0 for f in texts_features], np.uint64)
    return (mix(smallest) % np.uint64(FOLDS)).astype(int)


def fit_category(rows: np.ndarray, columns: np.ndarray, width: int, y: np.ndarray, earlier: np.ndarray, fold: np.ndarray):
    """Fit one model: its columns, its weights, and the probabilities that models which have not seen a text give it.

    Those models choose their columns anew, so that no label of the fold reaches them."""

    def fit(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chosen = _telling(rows, columns, width, y, seen)
        place = np.full(width, -1)
        place[chosen] = np.arange(len(chosen))
        held = place[columns] >= 0
        x = np.zeros((len(y), len(chosen)))
        x[rows[held], place[columns[held]]] = 1
        x = np.hstack([x, earlier])
        w = _regression(x[seen], y[seen])
        return chosen, w, _sigmoid(x @ w[:-1] + w[-1])

    unseen = np.full(len(y), y.mean())
    for k in np.unique(fold):
        if (fold != k).any():
            unseen[fold == k] = fit(fold != k)[2][fold == k]
    chosen, w, _ = fit(np.ones(len(y), bool))
    return chosen, w, unseen


def fit_chain(texts_features: Sequence[np.ndarray], labels: np.ndarray) -> list[Link]:
    """Fit one model per column of ``labels`` (0 or 1), in order.

    A category without examples of both kinds gets a constant model of its share."""
    rows = np.repeat(np.arange(len(texts_features)), [len(f) for f in texts_features])
    known, columns = np.unique(np.concatenate([*texts_features, np.zeros(0, np.uint32)]), return_inverse=True)
    fold = _folds(texts_features)
    earlier = np.zeros((len(labels), 0))
    chain = []
    for y in labels.T.astype(float):
        if not 0 < y.sum() < len(y):
            share = y.mean() if len(y) else 0.0
            chain.append(Link(known[:0], np.zeros(0), np.zeros(earlier.shape[1]), 30.0 if share else -30.0))
            earlier = np.hstack([earlier, np.full((len(y), 1), share)])
            continue
        chosen, w, unseen = fit_category(rows, columns, len(known), y, earlier, fold)
        chain.append(Link(known[chosen], w[: len(chosen)], w[len(chosen) : -1], float(w[-1]), _best_cut(unseen, y)))
        earlier = np.hstack([earlier, unseen[:, None]])
    return chain


def predict(chain: list[Link], texts: pa.Array) -> np.ndarray:
    """Probability of each category (columns) for each text (rows)."""
    rows, features = _features(texts)
    out = np.zeros((len(texts), len(chain)))
    for k, link in enumerate(chain):
        logit = np.full(len(texts), link.constant) + out[:, :k] @ link.earlier
        if len(link.features) and len(features):
            at = np.minimum(np.searchsorted(link.features, features), len(link.features) - 1)
            held = link.features[at] == features
            once = np.unique(rows[held] * len(link.features) + at[held])
            logit += np.bincount(once // len(link.features), link.weights[once % len(link.features)], len(texts))
        out[:, k] = _sigmoid(logit)
    return out


def _sampled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        rows, features = _features(batch.column("text"))
        order = np.argsort(rows, kind="stable")
        parts = np.split(features[order], np.cumsum(np.bincount(rows, minlength=batch.num_rows))[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([np.unique(p).tobytes() for p in parts], pa.binary()), batch.column("labels")], ["features", "labels"]
        )


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str]) -> list[Link]:
    """Fit the chain for the 0/1 columns ``categories`` of ``labels``, joined to ``docs`` by doc_id.

    At most ``SAMPLE`` labelled documents are used, chosen by a hash of their id.
    Rows with a null id, a null label or no document are left out.
    """
    marks = labels.select("doc_id", F.array(*[F.col(c).cast("double") for c in categories]).alias("labels"))
    marks = marks.where(F.col("doc_id").isNotNull() & ~F.exists("labels", F.isnull))
    sample = marks.orderBy(F.xxhash64("doc_id"), "doc_id", "labels").limit(SAMPLE)
    table = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .mapInArrow(_sampled_features, "features binary, labels array<double>")
        .toArrow()
    )
    rows = sorted(zip(table.column("features").to_pylist(), table.column("labels").to_pylist()))
    values = np.array([y for _, y in rows]).reshape(len(rows), len(categories))
    return fit_chain([np.frombuffer(f, np.uint32) for f, _ in rows], values)


def toxicity_scores(docs: DataFrame, chain: list[Link], categories: Sequence[str]) -> DataFrame:
    """Score every document: ``doc_id``, one probability column per category, and ``toxic_text``,
    whether the last category's probability reaches the cut that parted unseen texts best.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.  A null
    or empty text has no features and gets what the models say of no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = predict(shared.value, batch.column("text"))
            judged = pa.array(scores[:, -1] >= shared.value[-1].cut)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column) for column in scores.T), judged],
                ["doc_id", *categories, "toxic_text"],
            )

    schema = ", ".join(["doc_id long", *(f"`{c}` double" for c in categories), "toxic_text boolean"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def without_toxic(docs: DataFrame, chain: list[Link]) -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose last category stays below its cut."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    return keep_texts(docs, lambda texts: predict(shared.value, texts)[:, -1] < shared.value[-1].cut)
