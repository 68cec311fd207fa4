"""Words of whole Arrow batches as 64-bit hashes, computed on their UTF-8 bytes.

Texts of one batch lie in one buffer.  Words are runs of bytes of a given set,
so runs are found with array comparisons and hashed with prefix sums instead of
a Python loop over words.  Both word rules work on bytes because every byte of
a non-ASCII character has its high bit set:

* ``LETTERS_DIGITS``: ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` after lower-casing A-Z;
* ``NOT_SPACE``: ``[^\\x20\\x09-\\x0D]+`` after lower-casing A-Z.

Equal words have equal hashes; two different words share one with a chance of
about 2^-64.  A text of any length is hashed in pieces, so the extra memory does
not grow with it beyond its number of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 4 << 20  # texts worked on at once
PIECE_BYTES = 1 << 19  # bytes hashed at once

_BASE = 0x9E3779B97F4A7C15 | 1  # odd, so that it has an inverse modulo 2^64


def _codes(is_word) -> np.ndarray:
    """Byte -> 0 between words, else a code that is the same for both cases of a letter."""
    table = np.zeros(256, np.uint64)
    for b in range(256):
        lower = b + 32 if 65 <= b <= 90 else b
        if is_word(lower):
            table[b] = lower + 1
    return table


LETTERS_DIGITS = _codes(lambda b: b >= 128 or 48 <= b <= 57 or 97 <= b <= 122)
NOT_SPACE = _codes(lambda b: b != 32 and not 9 <= b <= 13)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, PIECE_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), PIECE_BYTES)


@dataclass
class Words:
    """Words of some texts in order: ``hashes[first[i]:first[i + 1]]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``BATCH_BYTES`` of text, or one longer text."""
    for batch in batches:
        offsets, _ = _buffer(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + BATCH_BYTES, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array; a null text has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    return offsets, np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)


def hash_words(texts: pa.Array, codes: np.ndarray, prefix: int = PIECE_BYTES) -> Words:
    """Hash every word of every text, or only the first ``prefix`` bytes of each word."""
    offsets, data = _buffer(texts)
    begin, end = int(offsets[0]), int(offsets[-1])
    hashes, starts = [], []
    at = begin
    while at < end:
        stop = min(at + PIECE_BYTES, end)
        piece = codes[data[at:stop]]
        if stop < end:
            cuts = np.flatnonzero(piece == 0)
            inner = offsets[(offsets > at) & (offsets < stop)]
            last = max(at + int(cuts[-1]) + 1 if len(cuts) else at, int(inner[-1]) if len(inner) else at)
            if last == at:  # one word longer than a piece
                value, stop = _long_word(data, codes, at, int(offsets[np.searchsorted(offsets, at, "right")]))
                hashes.append(value)
                starts.append(np.array([at], np.int64))
                at = stop
                continue
            piece, stop = piece[: last - at], last
        inside = piece != 0
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        texts_at = offsets[(offsets >= at) & (offsets < stop)] - at
        opens[texts_at] = inside[texts_at]
        first = np.flatnonzero(opens)
        # Codes are 0 between words, so a word's sum may run up to where the next one opens.
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _UP[: len(piece)], out=sums[1:])
        closes = np.minimum(np.append(first[1:], len(piece)), first + prefix)
        hashes.append(mix((sums[closes] - sums[first]) * _DOWN[first]))
        starts.append(first + at)
        at = stop
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets))


def _long_word(data: np.ndarray, codes: np.ndarray, at: int, text_end: int) -> tuple[np.ndarray, int]:
    """Hash of a word longer than a piece, and where it ends."""
    total, factor, step = 0, 1, pow(_BASE, PIECE_BYTES, 1 << 64)
    while at < text_end:
        piece = codes[data[at : min(at + PIECE_BYTES, text_end)]]
        gaps = np.flatnonzero(piece == 0)
        piece = piece[: gaps[0]] if len(gaps) else piece
        total += factor * int(np.sum(piece * _UP[: len(piece)]))
        factor = factor * step % (1 << 64)
        at += len(piece)
        if len(gaps):
            break
    return mix(np.array([total % (1 << 64)], np.uint64)), at


def keep_texts(docs: DataFrame, judge: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text ``judge`` accepts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array(judge(batch.column("text"))))

    return docs.mapInArrow(run, docs.schema)


def runs_of(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that begin at each word; the last ``n - 1`` words begin none."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + words[k : k + len(out)]
    return mix(out)


def run_starts(words: Words, n: int) -> np.ndarray:
    """Word indexes at which ``n`` words of one text begin."""
    room = np.maximum(words.counts - n + 1, 0)
    total = int(room.sum())
    return np.arange(total) + np.repeat(words.first[:-1] - (np.cumsum(room) - room), room)
