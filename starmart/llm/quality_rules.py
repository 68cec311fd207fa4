"""Quality rules: repeated words and lines, and how well a text compresses.

Ordinary prose of a given length compresses to a narrow band of ratios.  Text that
falls below the band repeats itself; text above it is encoded data, keys or noise.
Short texts compress badly whatever they say, so every length has limits of its own.

The whole text is judged once, which finds repetition over any distance, and every
chunk of it is judged by its own length, which finds junk inside a long text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import hash_words, mix, run_starts, runs_of, text_slices


class Band(NamedTuple):
    """Ratios of compressed to plain bytes that texts of ``size`` bytes may have."""

    size: int
    lowest: float
    highest: float


# At level 3, licence texts and software manuals lie well inside these bands.  Random base64 lies above them
# from about 500 bytes on; shorter noise cannot be told from Chinese or Japanese text by its ratio.
# Between two sizes the limits change evenly with the logarithm of the size.  Texts below the first size
# have no limits, those above the last size have its limits.
BANDS = (
    Band(128, 0.35, 1.10),
    Band(256, 0.30, 0.95),
    Band(512, 0.25, 0.83),
    Band(1024, 0.22, 0.77),
    Band(2048, 0.20, 0.755),
    Band(4096, 0.18, 0.74),
)
LEVEL = 3  # of zstandard; the bands hold for this level
CHUNK_BYTES = 4096
BAD_PERCENT = 20  # of a text's bytes may lie in chunks outside their band
FEWEST_WORDS = 10
REPEAT_WORDS = 5  # words of a window
REPEAT_PERCENT = 20  # of a text's words may lie in windows that the text repeats

SPACES = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
# Byte -> 0 for white space, else a code of its own: words differ by case.
CASED = np.arange(1, 257, dtype=np.uint64)
CASED[[ord(c) for c in SPACES]] = 0


def ratio(data: bytes) -> float:
    """Compressed bytes per plain byte."""
    return len(zstandard.ZstdCompressor(level=LEVEL).compress(data)) / len(data)


def in_band(data: bytes, found: float, bands: Sequence[Band]) -> bool:
    sizes, lowest, highest = zip(*bands)
    place = np.log(len(data)), np.log(sizes)
    return len(data) < sizes[0] or np.interp(*place, lowest) <= found <= np.interp(*place, highest)


def compression_verdict(text: str, bands: Sequence[Band] = BANDS) -> tuple[float | None, int, bool]:
    """The ratio of the whole text, the bytes in chunks outside their band, and whether the text passes."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return None, 0, True
    whole = ratio(data)
    chunks = (data[at : at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES))
    bad = sum(len(c) for c in chunks if not in_band(c, whole if len(c) == len(data) else ratio(c), bands))
    return whole, bad, in_band(data, whole, bands) and 100 * bad <= BAD_PERCENT * len(data)


def repeated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many of them lie in windows that stand in the text twice or more."""
    words = hash_words(texts, CASED)
    starts = run_starts(words, REPEAT_WORDS)
    text_of = np.repeat(np.arange(len(texts)), words.counts)
    if not len(starts):
        return words.counts, np.zeros(len(texts), np.int64)
    windows = mix(runs_of(words.hashes, REPEAT_WORDS)[starts] + mix(text_of[starts].astype(np.uint64) + np.uint64(1)))
    _, kind, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = starts[times[kind] > 1]
    hit = np.zeros(len(words.hashes), bool)
    for k in range(REPEAT_WORDS):
        hit[again + k] = True
    return words.counts, np.bincount(text_of[hit], minlength=len(texts))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def quality_rules(docs: DataFrame, bands: Sequence[Band] = BANDS) -> DataFrame:
    """Measure every text and decide whether it is kept.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.  Words are
    runs of characters other than white space.  Returns one row per input row:

    * ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
      ``n_dup_lines`` (lines with a word that equal an earlier one) and ``n_repeat_words``
      (words in windows of five that the text holds more than once);
    * ``few_or_repeated``: fewer than ten words, or over a fifth of them repeated;
    * ``ratio`` (null without text), ``bad_bytes`` (in chunks outside their band) and
      ``kept``, which is false for texts that fail either the rule above or the bands.

    A null text counts as empty: it has no words and is not kept.  Repeated rows are judged
    one by one, so all get the same verdict.  An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, repeated = repeated_words(batch.column("text"))
            texts = [t or "" for t in batch.column("text").to_pylist()]
            verdicts = [compression_verdict(t, bands) for t in texts]
            failed = (counts < FEWEST_WORDS) | (100 * repeated > REPEAT_PERCENT * counts)
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(counts, pa.int64()),
                "word_chars": pa.array([len(t) - sum(map(t.count, SPACES)) for t in texts], pa.int64()),
                "n_symbols": pa.array([sum(map(t.count, SYMBOLS)) for t in texts], pa.int64()),
                "n_dup_lines": pa.array(map(repeated_lines, texts), pa.int64()),
                "n_repeat_words": pa.array(repeated, pa.int64()),
                "few_or_repeated": pa.array(failed),
                "ratio": pa.array([v[0] for v in verdicts], pa.float64()),
                "bad_bytes": pa.array([v[1] for v in verdicts], pa.int64()),
                "kept": pa.array(~failed & np.array([v[2] for v in verdicts], bool)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "few_or_repeated boolean, ratio double, bad_bytes long, kept boolean",
    )
