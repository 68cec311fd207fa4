"""Secrets in whole texts: known forms by pattern, others by entropy.

Known forms are assignments to a secret's name, access key ids and long hex
strings.  Beyond them, every candidate string is read with a sliding window for
each character class.  The window's Shannon entropy follows from counts that
change by one character at a step, so a string of any length takes one pass.
One window above the class's bound makes the whole run of that class a secret, so
that none of it stays behind.  Strings of the allow-list (words, numbers and UUIDs,
also joined by signs) are suppressed.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import text_slices

# Kinds in order, with their pattern; a match counts if the group is long enough.
ASSIGN = re.compile(
    r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "entropy")
ASSIGNED_CHARS = 8

WINDOW = 20  # characters over which entropy is measured
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# Character classes with the bits per character from which a window counts.  Of windows of random
# characters of the class, 1 in 200 or fewer have less.
CLASSES = (
    (re.compile(r"[0-9a-f]{20,}"), 2.8),
    (re.compile(r"[0-9A-F]{20,}"), 2.8),
    (re.compile(r"[A-Z2-7]{20,}"), 3.2),
    (re.compile(r"[a-z0-9]{20,}"), 3.2),
    (re.compile(r"[A-Za-z0-9+/]{20,}"), 3.5),
    (re.compile(r"[A-Za-z0-9_-]{20,}"), 3.5),
)
# Strings that are no secrets whatever their entropy are made of these, joined by signs.
UUID = re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Za-z])")
SIGNS = re.compile(r"[+/_=-]+")
CAPITAL, LETTER, NUMBER = re.compile("[A-Z]"), re.compile("[A-Za-z]"), re.compile("[0-9]+")
_WORDS = r"[a-z]*([A-Z]{1,15}[a-z]{2,})*"  # words written together
PLAIN = re.compile(
    r"[0-9]*"  # a number
    r"|([A-Z]?[a-z]{1,5}|[A-Z]{1,5})[0-9]{0,4}"  # a short word, perhaps with a number, such as H264
    r"|[0-9]{1,4}[a-z]{1,5}"  # the same the other way round, such as 1st
    r"|(?=.{6})("
    rf"{_WORDS}[A-Z]{{0,15}}[0-9]{{0,4}}"  # words, perhaps with a number
    rf"|(?=.{{1,16}}\Z)[0-9]{{0,4}}{_WORDS}[0-9]{{0,4}}{_WORDS}"  # a few words around a number, such as http2client
    r")"
    r"|[a-z][0-9][a-z]"  # such as b2b
)
# Characters in other parts from which a long string may be a secret; short ones need fewer.  A short odd
# part, such as the id at the end of a page's address, makes none.
ODD_CHARS = 12

_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def dense_spans(string: str, bits: float) -> list[tuple[int, int]]:
    """Joined windows of the string whose entropy is ``bits`` per character or more."""
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the characters' counts
    limit = WINDOW * (math.log2(WINDOW) - bits) + 1e-9
    spans: list[tuple[int, int]] = []
    for i, char in enumerate(string):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _TERM[n + 1] - _TERM[n]
        if i >= WINDOW:
            old = string[i - WINDOW]
            n = counts[old]
            counts[old] = n - 1
            total += _TERM[n - 1] - _TERM[n]
        if i >= WINDOW - 1 and total <= limit:
            start = i - WINDOW + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def _reads_as_words(part: str) -> bool:
    """Whether a part is a number or words.  Of words written together, few letters are capitals; of random ones, half are."""
    if PLAIN.fullmatch(part):
        return True
    capitals, letters = len(CAPITAL.findall(part)), len(LETTER.findall(part))
    return len(part) >= 8 and 0 < 10 * capitals <= 3 * letters and len(NUMBER.findall(part)) <= 1


def is_plain(string: str) -> bool:
    """Whether the string is made of words, numbers and UUIDs, each part between signs judged by itself."""
    parts = SIGNS.split(UUID.sub("", string))
    return sum(len(part) for part in parts if not _reads_as_words(part)) < min(ODD_CHARS, 0.6 * (len(string) - 12))


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, exclusive) of each secret, by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(found)
    for candidate in CANDIDATE.finditer(text):
        if is_plain(candidate[0]):
            continue
        runs = [
            (candidate.start() + run.start(), candidate.start() + run.end())
            for chars, bits in CLASSES
            for run in chars.finditer(candidate[0])
            if not is_plain(run[0]) and dense_spans(run[0], bits)
        ]
        joined: list[tuple[int, int]] = []
        for a, b in sorted(runs):
            if joined and a < joined[-1][1]:
                joined[-1] = (joined[-1][0], max(b, joined[-1][1]))
            else:
                joined.append((a, b))
        found += [("entropy", a, b) for a, b in joined if not any(start <= a and b <= stop for _, start, stop in known)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found = [find_secrets(t or "") for t in batch.column("text").to_pylist()]
        known = [[s for s in spans if s[0] != "entropy"] for spans in found]
        counts = [pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                *counts,
                pa.array([hashlib.sha256(_listed(s).encode()).hexdigest() for s in known], pa.string()),
                pa.array([_listed(s) for s in found], pa.string()),
            ],
            ["doc_id", *(f"n_{kind}" for kind in KINDS), "known_sha256", "spans"],
        )


def secret_spans(docs: DataFrame) -> DataFrame:
    """Find the secrets of each document.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, the number of secrets of each kind
    (``n_assign``, ``n_access``, ``n_hex``, ``n_entropy``), ``spans`` (``kind:start:end``
    in characters, comma-joined, by start and then kind) and ``known_sha256`` (hex
    digest of the same list without the spans found by entropy).

    A null or empty text holds no secrets.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan,
        "doc_id long, n_assign long, n_access long, n_hex long, n_entropy long, known_sha256 string, spans string",
    )


def mask_secrets(text: str, mask: str = "[secret]") -> str:
    """The text with each secret, overlapping ones as one, replaced by ``mask``."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` masked; rows and other columns stay as they are.

    A null text stays null.  A column ``n_chars``, if there is one, is counted anew
    for the texts that changed.
    """
    counted = "n_chars" in docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            clean = [t if t is None else mask_secrets(t) for t in texts]
            new = {"text": pa.array(clean, batch.column("text").type)}
            if counted:
                old = batch.column("n_chars")
                sizes = [n if a == b else len(b) for n, a, b in zip(old.to_pylist(), texts, clean)]
                new["n_chars"] = pa.array(sizes, old.type)
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in batch.schema.names], batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
