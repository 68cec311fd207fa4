"""License mentions in whole texts: exact phrases, and short notices that may hold edits.

Phrases are looked up as consecutive words.  Notices are searched with up to
``EDITS`` inserted, deleted or changed characters: cut into ``EDITS`` + 1 pieces,
a notice with that many edits still holds one piece unchanged (the pigeonhole
principle), so exact occurrences of the pieces give every candidate place, and
only there does the ``regex`` library's bounded-error matching run.

Notices often stand in code comments, wrapped over several lines.  They are searched
in a copy of the text in which a line break, with the indent and comment marks
around it, is one space; their places are then traced back to the text itself.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import LETTERS_DIGITS, hash_words, text_slices

# Phrase of consecutive words, and the label that it gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

RESERVED = "proprietary"  # counts only in texts that name no license, because most licenses reserve rights too

# Short notices in lower case, with the labels of the licenses that they name.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted, free of charge, to any person": "mit",
    "permission to use, copy, modify, and/or distribute this software": "isc",
    "licensed under the apache license": "apache",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by": "cc-by",
    "licensed under cc by-sa": "cc-by-sa",
    "licensed under cc by-nc": "cc-by-nc",
    "licensed under cc by-nd": "cc-by-nd",
    "licensed under cc by-nc-sa": "cc-by-nc-sa",
    "licensed under cc by-nc-nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution-sharealike": "cc-by-sa",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "creative commons attribution-noncommercial-sharealike": "cc-by-nc-sa",
    "creative commons attribution-noncommercial-noderivatives": "cc-by-nc-nd",
    "released under cc0": "cc0",
    "creative commons zero": "cc0",
    "all rights reserved": RESERVED,
}
# Words that an edit or two turn into another license's.  A notice with one of them must hold it unchanged.
TELLING = re.compile(r"\b(?:mit|cc0|by(?:-nc|-nd|-sa)*)\b")

# Machine-readable lines name licenses by their identifiers, perhaps several of them.
SPDX = re.compile(r"spdx-license-identifier:[\t\x20]*([^\r\n]*)")
SPDX_LICENSE = re.compile(r"(?<![\w.-])(mit|isc|apache|bsd|0bsd|epl|mpl|unlicense|cc0|[al]?gpl|cc(?:-(?:by|nc|nd|sa))+)(?:-[\w.+-]+)?(?![\w.-])")
EDITS = 2

# What parts two words of a notice besides one space: line breaks with the marks that close a line and
# those that open the next ones, and other white space.
_CLOSING = r"\t\x20\xa0*#|/\\;%!-"
GAP = re.compile(
    rf"(?<![{_CLOSING}])[{_CLOSING}]*[\r\n](?:[\W_]|(?<=[\r\n])(?:dnl|rem)(?=\s))*"
    r"|\s{2,}|[^\S\x20]"
)

_NOTICE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("similarity", pa.float64())])


def _pieces(notice: str) -> list[tuple[str, int]]:
    """The notice cut into EDITS + 1 pieces of nearly equal length, with their places in it."""
    cuts = [round(k * len(notice) / (EDITS + 1)) for k in range(EDITS + 2)]
    return [(notice[a:b], a) for a, b in zip(cuts, cuts[1:])]


_SEARCHES = [
    (notice, label, _pieces(notice), TELLING.findall(notice), regex.compile(rf"(?b)(?:{regex.escape(notice)}){{e<={EDITS}}}"))
    for notice, label in NOTICES.items()
]


def find_notices(wrapped: str) -> list[tuple[int, int, str, float]]:
    """Start, end, label and similarity (0 to 1) of every notice in a text with A-Z lower-cased."""
    text = GAP.sub(" ", wrapped)
    found = []
    for notice, label, pieces, telling, pattern in _SEARCHES:
        places = set()
        for piece, offset in pieces:
            at = text.find(piece)
            while at >= 0:
                places.add(at - offset)
                at = text.find(piece, at + 1)
        done = 0
        for place in sorted(places):
            low = max(place - EDITS, done)
            match = pattern.search(text, low, max(low, place + len(notice) + EDITS))
            if match and TELLING.findall(match[0]) == telling:
                found.append((*match.span(), label, 1 - sum(match.fuzzy_counts) / len(notice)))
                done = match.end()
    # Of notices that overlap, the one with the fewest edits stands.
    kept: list[tuple[int, int, str, float]] = []
    for notice in sorted(found, key=lambda n: (-n[3], n[0] - n[1], n)):
        if all(notice[1] <= other[0] or other[1] <= notice[0] for other in kept):
            kept.append(notice)
    named = [
        (line.start(1) + name.start(), line.start(1) + name.end(), name[1], 1.0)
        for line in SPDX.finditer(wrapped)
        for name in SPDX_LICENSE.finditer(line[1])
    ]
    if not kept:
        return named
    # Where the text goes on after each gap, in the copy and in the text itself.
    copied, original = [0], [0]
    for gap in GAP.finditer(wrapped):
        copied.append(copied[-1] + gap.start() - original[-1] + 1)
        original.append(gap.end())

    def traced(at: int) -> int:
        k = bisect_right(copied, at) - 1
        return original[k] + at - copied[k]

    return sorted(named + [(traced(start), traced(end - 1) + 1, label, alike) for start, end, label, alike in kept])


def license_labels(labels: set[str]) -> list[str]:
    """The labels of a text in order; reserved rights count only where no license is named."""
    return sorted(labels - {RESERVED} or labels)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrases = [
        (hash_words(pa.array([phrase]), LETTERS_DIGITS).hashes, label) for phrase, label in PHRASES.items()
    ]
    for batch in text_slices(batches):
        words = hash_words(batch.column("text"), LETTERS_DIGITS)
        labels = [set() for _ in range(batch.num_rows)]
        starts = []
        for phrase, label in phrases:
            at = np.flatnonzero(words.hashes == phrase[0])
            text = np.searchsorted(words.first, at, "right") - 1
            fits = at + len(phrase) <= words.first[text + 1]
            at, text = at[fits], text[fits]
            same = np.ones(len(at), bool)
            for k in range(1, len(phrase)):
                same &= words.hashes[at + k] == phrase[k]
            starts.append(at[same])
            for i in text[same].tolist():
                labels[i].add(label)
        starts = np.sort(np.concatenate(starts))
        bounds = np.searchsorted(starts, words.first)
        places = np.diff(bounds)
        notices = [find_notices(t) for t in pc.ascii_lower(batch.column("text").fill_null("")).to_pylist()]
        first = [int(starts[a] - f) if b > a else None for a, b, f in zip(bounds, bounds[1:], words.first)]
        last = [int(starts[b - 1] - f) if b > a else None for a, b, f in zip(bounds, bounds[1:], words.first)]
        strings = pa.list_(pa.string())
        every = [own | {label for _, _, label, _ in found} for own, found in zip(labels, notices)]
        best = [1.0 if own else max((alike for *_, alike in found), default=0.0) for own, found in zip(labels, notices)]
        spans = [[dict(zip(_NOTICE.names, notice)) for notice in found] for found in notices]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(words.counts.astype(np.int64)),
                pa.array(places.astype(np.int64)),
                pa.array(first, pa.int64()),
                pa.array(last, pa.int64()),
                pa.array([sorted(x) for x in labels], strings),
                pa.array([license_labels(x) for x in every], strings),
                pa.array(best, pa.float64()),
                pa.array(spans, pa.list_(_NOTICE)),
            ],
            ["doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score", "notices"],
        )


def license_mentions(docs: DataFrame) -> DataFrame:
    """Find the license phrases and notices of each document.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_phrases`` (places
    where a phrase stands), ``first_word`` and ``last_word`` (smallest and largest
    word position, from 0, at which a phrase starts; else null), ``phrase_labels``,
    ``labels`` (of phrases and notices, both distinct and sorted; ``proprietary`` only
    where no license is named), ``score``
    (1 with a phrase, else the best similarity of a notice, else 0) and
    ``notices`` (start, end, label and similarity of each, in characters).

    A null or empty text has no words and no labels.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan,
        "doc_id long, n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
        "labels array<string>, score double, notices array<struct<start: long, end: long, label: string, similarity: double>>",
    )
