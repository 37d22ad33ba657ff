"""Secrets in texts: fixed token formats, and values in a credential context that are hard to guess.

How hard a value is to guess is the cost of its cheapest split into common words, dates, repeats,
keyboard walks and single characters to be tried by brute force.
"""

from __future__ import annotations

import hashlib
import re
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fixed formats in the order in which their spans are listed: pattern, group and its least length.
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6
KINDS = ("assign", "access", "hex", "guess")

#: Names before a value that make it a credential, beyond those of ASSIGN.
CONTEXT = re.compile(
    r"""(?i:password|passwd|passphrase|pwd|secret|token|api[_-]?key|credentials?|private[_-]?key|access[_-]?key|bearer)"""
    r"""["']?\x20*[:=]\x20*(?:"([^"\r\n]{8,})"|'([^'\r\n]{8,})'|([^\s"',;]{8,}))""", re.ASCII)
#: Values that take at least ten to this power guesses are secrets; shorter ones are if
#: each character adds so much, as random mixed characters do and words do not.
HARD_TO_GUESS, HARD_CHARACTER = 12.0, 0.9
#: Words and the signs between them: the brute-force cost of these says how long a text is, not how random.
JOINTS = r"\s._/:;,()\[\]{}<>-"
LANGUAGE = re.compile(rf"(?<![^{JOINTS}])[^\W\d_][a-z\u00df-\U0010ffff]+(?![^{JOINTS}])|[A-Z][a-z\u00df-\U0010ffff]{{3,}}|"
                      rf"[a-z\u00df-\U0010ffff]{{4,}}|[A-Z]{{4,}}|[{JOINTS}]")
#: So many other characters must be left to brute force in a secret.
RANDOM_CHARACTERS = 3

#: Frequent parts of passwords and placeholders, most frequent first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "letmein", "dragon", "monkey", "master", "football", "baseball", "shadow",
    "sunshine", "princess", "superman", "batman", "trustno", "iloveyou", "hello", "freedom", "whatever", "secret",
    "test", "example", "changeme", "default", "guest", "user", "root", "system", "server", "database", "public",
    "private", "token", "apikey", "key", "value", "string", "your", "my", "the", "here", "insert", "replace", "sample",
    "demo", "dummy", "none", "null", "true", "false", "summer", "winter", "spring", "autumn", "january", "february",
    "march", "april", "may", "june", "july", "august", "september", "october", "november", "december", "monday",
    "friday", "sunday", "love", "computer", "internet", "access", "account", "office", "company", "pass", "word",
)
WORD_COST = {word: log10(rank + 2) for rank, word in enumerate(COMMON_WORDS)}
LONGEST_WORD = max(map(len, COMMON_WORDS))
#: Look-alike characters and the letters they stand for.
LOOK_ALIKE = str.maketrans("@4301!5$7", "aaeoiisst")
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEYS = {a + b for row in KEYBOARD_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-/.]?"
                  r"(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d", re.ASCII)
DAYS, YEARS = log10(365 * 120), log10(120)


def guess_cost(value: str) -> float:
    """Power of ten of the guesses that the cheapest segmentation needs."""
    return cheapest_split(value)[0]


def cheapest_split(value: str) -> tuple[float, int]:
    """Cost of the cheapest segmentation as a power of ten, and its brute-force characters outside of language.

    By brute force a character costs a factor of ten or more, but less within a run of lower-case
    letters, as in prose. Time and memory grow with the length only:
    runs of repeats and keyboard walks count once, in full length.
    """
    lower = value.lower()
    lower = lower if len(lower) == len(value) else value
    plain = lower.translate(LOOK_ALIKE)
    ends: dict[int, list[tuple[int, float]]] = {}
    for follows, symbols in ((lambda a, b: a == b, 1.0), (lambda a, b: a + b in NEXT_KEYS, 1.7)):
        start = 0
        for i in range(1, len(lower) + 1):
            if i == len(lower) or not follows(lower[i - 1], lower[i]):
                if i - start >= 3:
                    ends.setdefault(i, []).append((start, symbols + log10(i - start)))
                start = i
    for match in DATE.finditer(value):
        ends.setdefault(match.end(), []).append((match.start(), DAYS if len(match[0]) > 4 else YEARS))
    odd = [1] * len(value)
    for match in LANGUAGE.finditer(value):
        odd[match.start():match.end()] = [0] * len(match[0])
    best, tried = [0.0], [0]
    for i in range(1, len(value) + 1):
        at, brute = i - 1, odd[i - 1]
        cost = best[i - 1] + (0.8 if value[max(0, i - 2):i].isalpha() and value[max(0, i - 2):i].islower() else 1.2)
        for start, extra in ends.get(i, ()):
            if best[start] + extra < cost:
                cost, at, brute = best[start] + extra, start, 0
        for start in range(max(0, i - LONGEST_WORD), i - 1):
            for word in (lower[start:i], plain[start:i]):
                if word in WORD_COST:
                    own = best[start] + WORD_COST[word] + (word != value[start:i]) * log10(2)
                    if own < cost:
                        cost, at, brute = own, start, 0
        best.append(cost)
        tried.append(tried[at] + brute)
    return best[-1], tried[-1]


def hard_to_guess(value: str) -> bool:
    """Whether a value takes many guesses because it is random, and not because it is a long piece of language or code."""
    cost, tried = cheapest_split(value)
    return tried >= RANDOM_CHARACTERS and cost >= min(HARD_TO_GUESS, HARD_CHARACTER * len(value)) - 1e-9


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in code points, in order; ``kind`` is an index of ``KINDS``."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans += [(m.start(m.lastindex), 3, m.end(m.lastindex)) for m in CONTEXT.finditer(text)
              if hard_to_guess(m[m.lastindex])]
    return sorted(spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, counts per fixed format, and all spans.

    Returns ``doc_id, n_assign, n_access, n_hex, n_guess, base_sha256, spans``. ``spans`` lists
    ``kind:start:end`` by start, then kind; ``base_sha256`` digests that list without the ``guess``
    spans. Null and empty texts have none. Repeated rows give repeated results; other columns of
    ``docs`` are ignored.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string"
    columns = [part.split()[0] for part in schema.split(", ")]
    shown = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                spans = find_secrets(text.as_py() or "")
                counts = [sum(kind == k for _, kind, _ in spans) for k in range(len(KINDS))]
                base = shown(s for s in spans if s[1] < 3)
                rows.append((doc_id, *counts, hashlib.sha256(base.encode()).hexdigest(), shown(spans)))
            yield pa.RecordBatch.from_pylist([dict(zip(columns, row, strict=True)) for row in rows],
                                             schema=pa.schema([(c, pa.string() if c in ("base_sha256", "spans") else pa.int64())
                                                               for c in columns]))

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _redact(text: str | None, mark: str) -> str | None:
    spans = find_secrets(text or "")
    if not spans:
        return text
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redacted(text: Column, mark: str = "[SECRET]") -> Column:
    """The text with ``mark`` in place of every secret; overlapping spans become one mark, null stays null."""
    return F.udf(_redact, "string", useArrow=True)(text, F.lit(mark))
