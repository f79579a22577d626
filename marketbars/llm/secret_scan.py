"""Scan texts for secrets through a trigram index.

A rule is a regular expression. From each one follow trigrams that any match must
hold, as an AND of ORs of strings. Every batch of documents gets an inverted index
from those trigrams to its documents; postings are intersected, and only the
documents left are searched. A rule without mandatory trigrams searches every
document.

Null texts count as empty and hold no secret. Rows are scanned one by one, so
repeated rows get equal results, and other columns play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketbars.llm.words import text_bytes, text_chunks

MAX_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``min_length`` are dropped, after they used up their text."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    ignore_case: bool = False
    base: bool = False
    search: str = field(default="", compare=False)  # an equal, faster pattern for the search itself


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, ignore_case=True, base=True),
    Rule("access", r"AKIA[A-Z0-9]+", 20, base=True),
    Rule("hex", r"[0-9a-f]+", 24, base=True, search=r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]+:[^\s/:@]{3,}@", 12),
)

SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long, base: boolean>>"


def required_strings(pattern: str) -> list[set[str]]:
    """Clauses of strings of three characters or more, in lower case: a match holds one string of every clause."""
    clauses, strings = _required(parser.parse(pattern))
    return clauses + _clause(strings)


def _clause(strings: set[str]) -> list[set[str]]:
    return [strings] if strings and min(map(len, strings)) >= 3 else []


def _required(items) -> tuple[list[set[str]], set[str]]:
    """Clauses so far, and all strings that the part since the last clause can be."""
    clauses: list[set[str]] = []
    strings = {""}
    for op, value in items:
        options: set[str] | None = None
        inner: list[set[str]] = []
        if op is ops.LITERAL:
            options = {chr(value).lower()}
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif op is ops.SUBPATTERN:
            inner, options = _required(value[-1])
        elif op is ops.BRANCH:
            parts = [_required(x) for x in value[1]]
            if not any(c for c, _ in parts):
                options = set().union(*(s for _, s in parts))
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
            low, high, part = value
            once = _required(part)
            if (low, high) == (0, 1) and not once[0]:
                options = once[1] | {""}
            elif low:
                inner = once[0] + _clause(once[1])
        if inner:  # the inner part ended a run of known characters
            clauses += _clause(strings) + inner
            strings = options if op is ops.SUBPATTERN and options else {""}
        elif options is None or len(strings) * len(options) > MAX_STRINGS:
            clauses += _clause(strings)
            strings = options if options and len(options) <= MAX_STRINGS else {""}
        else:
            strings = {a + b for a in strings for b in options}
    return clauses, strings


class TrigramIndex:
    """Postings of a few trigrams over a batch of texts, and the candidates of each rule."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.queries = [[[self.trigrams(s) for s in clause] for clause in required_strings(r.pattern)] for r in rules]
        codes = sorted({t for q in self.queries for clause in q for s in clause for t in s})
        self.codes = np.array(codes, np.int64)
        self.wanted = np.zeros(1 << 24, bool)
        self.wanted[self.codes] = True
        self.lower = np.arange(256, dtype=np.int32)
        self.lower[65:91] += 32

    @staticmethod
    def trigrams(text: str) -> list[int]:
        raw = text.encode()
        return [raw[i] << 16 | raw[i + 1] << 8 | raw[i + 2] for i in range(len(raw) - 2)]

    def candidates(self, texts: pa.Array) -> list[np.ndarray]:
        """For each rule, which texts can match it."""
        data, bounds = text_bytes(texts)
        low = self.lower[data]
        grams = low[:-2] << 16 | low[1:-1] << 8 | low[2:] if len(low) > 2 else np.empty(0, np.int32)
        at = np.flatnonzero(self.wanted[grams])
        postings = np.zeros((len(self.codes), len(texts)), bool)
        postings[np.searchsorted(self.codes, grams[at]), np.searchsorted(bounds, at, side="right") - 1] = True
        rows = {code: postings[k] for k, code in enumerate(self.codes.tolist())}
        found = []
        for query in self.queries:
            left = np.ones(len(texts), bool)
            for clause in query:
                left &= np.logical_or.reduce([np.logical_and.reduce([rows[t] for t in s]) for s in clause])
            found.append(left)
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The spans of secrets of each row of ``docs``, by start and then by the order of ``rules``.

    Starts and ends count code points; ends are exclusive.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(rules)
        # ASCII: letters outside A-Z that fold to ASCII ones don't count as "either case".
        compiled = [re.compile(r.search or r.pattern, re.ASCII | (re.IGNORECASE if r.ignore_case else 0)) for r in rules]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])
        for batch in batches:
            for at, texts in text_chunks(batch["text"]):
                spans: list[list[tuple]] = [[] for _ in range(len(texts))]
                values = texts.to_pylist()
                for k, (rule, search, left) in enumerate(zip(rules, compiled, index.candidates(texts), strict=True)):
                    for d in np.flatnonzero(left).tolist():
                        for m in search.finditer(values[d] or ""):
                            if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                                spans[d].append((m.start(), k, m.end()))
                rows = [[{"kind": rules[k].kind, "start": a, "end": b, "base": rules[k].base} for a, k, b in sorted(x)] for x in spans]
                ids = batch["doc_id"].slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(rows, pa.list_(kind))], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
