"""Find secrets in texts: fixed patterns, and guessed passwords by the cost of guessing them.

A value that stands in a credential context (``password: ...``) is cut into dictionary words,
dates, repeats, keyboard walks and brute-force spans in the way that makes it cheapest to guess.
If even the cheapest cut takes many guesses, the value is a secret.

``common_words.txt`` ranks the words: the words and word parts of three letters or more in the 32k
SentencePiece vocabulary, most frequent first. The most common passwords come before them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from importlib.resources import files
from math import inf, log10
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from flightlens.llm.frames import with_last_text

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "guess")

CONTEXT = re.compile(r"""((?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|api_?key|credentials?))["']?[ \t]*[:=][ \t]*(?:"([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"',;]{6,}))""", re.ASCII)
# A value that is looked up or filled in elsewhere: ${NAME}, $(command), {{ name }}, %(name)s, <name>,
# or code such as os.environ[ or settings.get(key).
PLACEHOLDER = re.compile(r"\$\{[^}]*\}|\$\([^)]*\)|\{\{[^}]*\}\}|%\([^)]*\)s|<[\w .-]*>|[A-Za-z_]\w*(?:\.\w+)*[\[(](?:[\w.]*[\])])?")
LEAST_GUESSES = 8.0
MOST_COMMON = ("password passwd secret admin login welcome letmein master user test guest default changeme example dragon "
               "monkey sunshine football baseball princess shadow michael jordan summer winter spring autumn hello love "
               "token key none null true false value string your here insert placeholder").split()
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "1qaz2wsx3edc4rfv5tgb6yhn7ujm8ik9ol0p", "abcdefghijklmnopqrstuvwxyz")
LEET = str.maketrans("@4301!$57", "aaeoiisst")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)\d\d|\d\d)")
WORDS = files(__package__).joinpath("common_words.txt").read_text("utf-8").split()
RANK = {word: i for i, word in enumerate(dict.fromkeys([*MOST_COMMON, *WORDS]), 1)}
WALKS = tuple(row[::way] for row in KEY_ROWS for way in (1, -1))
LONGEST_WORD = max(map(len, RANK))


def _span_costs(value: str, lower: str, plain: str, start: int) -> Iterator[tuple[int, float]]:
    """Ends and log10 guesses of the patterns that begin at ``start``.

    Of a repeat only the last three ends are given: no word or date that begins inside it reaches further back.
    """
    for end in range(start + 3, min(start + LONGEST_WORD, len(value)) + 1):
        for word, extra in ((lower[start:end], 0.0), (plain[start:end], 0.5)):
            if word in RANK:
                yield end, log10(RANK[word] + 1) + extra + (0.0 if value[start:end].islower() else 0.5)
    for size in (10, 8, 7, 6, 4):
        if start + size <= len(value) and DATE.fullmatch(value, start, start + size):
            yield start + size, 4.6 if size > 4 else 2.1
    for unit in range(1, 5):
        again, end = value[start:start + unit], start + unit
        while value.startswith(again, end) and end < len(value):
            end += unit
        for last in range(end, max(start + unit, end - 3 * unit), -unit):
            yield last, unit * 1.3 + log10((last - start) // unit)
    for row in WALKS:
        at = row.find(lower[start])
        end = start
        while at >= 0 and end < len(value) and at + end - start < len(row) and lower[end] == row[at + end - start]:
            end += 1
            if end - start >= 3:
                yield end, 1.7 + log10(end - start)


def guesses(value: str, enough: float = inf) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes.

    Positions are visited by the least cost of the characters before them. A brute-force character
    costs its alphabet's size; every pattern after the first adds a factor for its place in the order.
    Once no way on costs less than ``enough``, a lower bound of at least that is returned, so a long
    random value is read only at its start.
    """
    lower = value.lower()
    plain = lower.translate(LEET)
    cheapest, ahead = {0: 0.0}, [(0.0, 0)]
    while True:
        so_far, start = heappop(ahead)
        if start == len(value) or so_far >= enough:
            return so_far
        if so_far > cheapest[start]:
            continue
        char = value[start]
        steps = [(start + 1, 1.0 if char.isdigit() else 1.4 if char.islower() else 1.5)]
        steps += [(end, cost + (0.3 if start else 0.0)) for end, cost in _span_costs(value, lower, plain, start)]
        for end, cost in steps:
            if so_far + cost < cheapest.get(end, inf):
                cheapest[end] = so_far + cost
                heappush(ahead, (so_far + cost, end))


def _joined(spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The parts of a text that the spans cover, in order; spans that touch make one part."""
    parts: list[tuple[int, int]] = []
    for start, end, _ in sorted(spans):
        if parts and start <= parts[-1][1]:
            parts[-1] = parts[-1][0], max(parts[-1][1], end)
        else:
            parts.append((start, end))
    return parts


def find_secrets(text: str, least_guesses: float = LEAST_GUESSES) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret by start and kind, in code points.

    A ``guess`` span is a credential value that takes at least 10**least_guesses guesses, is no
    placeholder such as ``${NAME}``, and is not wholly inside other kinds. One that they cover only
    in part is given whole.
    """
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12] if ":" in text or "=" in text else []
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        known = _joined(found)
        for m in CONTEXT.finditer(text):
            start, end = next(m.span(g) for g in (2, 3, 4) if m[g])
            value, before = text[start:end], bisect_right(known, start, key=itemgetter(0))
            if (not PLACEHOLDER.fullmatch(value) and (before == 0 or known[before - 1][1] < end)
                    and guesses(value, least_guesses) >= least_guesses):
                found.append((start, end, "guess"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "[SECRET]") -> str:
    """The text with each run of overlapping spans replaced by ``mark``."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


SPANS = ArrayType(StructType().add("start", "integer").add("end", "integer").add("kind", "string"))


def _scanned(batches: Iterable[pa.RecordBatch], least_guesses: float, redacted: bool) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    for batch in batches:
        texts = batch.columns[-1].to_pylist()
        spans = [find_secrets(t or "", least_guesses) for t in texts]
        columns, names = [*batch.columns[:-1]], batch.schema.names[:-1]
        columns.append(pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row] for row in spans], kind))
        if redacted:
            columns.append(pa.array([redact(t, s) if s else t for t, s in zip(texts, spans)], pa.string()))
        yield pa.RecordBatch.from_arrays(columns, [*names, "secret_spans", "redacted"][:len(columns)])


def scan_secrets(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                 least_guesses: float = LEAST_GUESSES, redacted: bool = False) -> DataFrame:
    """The columns ``keep`` (default: all but the text) with ``secret_spans`` and, if asked for, ``redacted``.

    A null text has no spans and stays null. A kept column named like a result is replaced by it.
    """
    source, schema = with_last_text(docs, text_col, keep, ("secret_spans", "redacted"))
    schema = schema.add("secret_spans", SPANS)
    if redacted:
        schema = schema.add("redacted", "string")
    return source.mapInArrow(lambda batches: _scanned(batches, least_guesses, redacted), schema)
