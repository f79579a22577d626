"""Quality cleaning that judges lines first and documents second.

Each line is tested against punctuation, navigation and boilerplate rules. Lines that
fail are taken out, and a document is rejected when too much of its text went with
them, when it has too few words, or when it mostly repeats itself.

Null texts count as empty. An empty document has no words and is rejected. Lines
without a word are never failures. Rows are judged one by one, so repeated rows get
equal results, and columns other than the id and the text play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketbars.llm.words import covered, hash_windows, hash_words, mix, split_words, text_chunks

SYMBOLS = b"#*$%&|<>"
SEPARATORS = b"|>"
# Phrases of page furniture, not of prose. Licence grants are kept: they tell users of the corpus their rights.
BOILERPLATE = (
    r"all rights reserved|cookie (policy|settings)|accept (all )?cookies|privacy policy|terms of (use|service)|click here"
    r"|sign (in|up) (to|for|now)|subscribe to our|enable javascript|skip to (main )?content|back to top|share this"
)

SCHEMA = """doc_id long, text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_lines long, n_failed_lines long, lost_chars long, base_failed boolean, kept boolean"""


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's words, ``max_lost`` of a document's characters in words."""

    max_marked: float = 0.5  # words that carry "!" or a symbol
    max_separators: float = 0.2  # navigation separators for each word
    max_phrase_words: int = 15  # a longer line that holds a boilerplate phrase is prose
    max_lost: float = 0.5
    min_words: int = 20
    max_repeat: float = 0.3  # of the words, in runs that occur twice
    repeat_run: int = 8


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Cleaned text, measures and verdict for each row of ``docs`` (``doc_id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_chunks(batch["text"]):
                yield _judge(batch["doc_id"].slice(at, len(texts)), texts, rules)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def _judge(ids: pa.Array, texts: pa.Array, rules: LineRules) -> pa.RecordBatch:
    words = split_words(texts)
    data, bounds = words.data, words.text_start
    n_words = words.counts()

    def total(mask: np.ndarray) -> np.ndarray:
        out = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=out[1:])
        return out

    begins = np.zeros(len(data), bool)
    begins[words.start] = True
    letters = total(((data & 0xC0) != 0x80) & ~np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8)))
    symbols = total(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
    begins = total(begins)

    # Lines: a text without a byte has one empty line.
    breaks = np.flatnonzero(data == 10)
    n_lines = np.diff(np.searchsorted(breaks, bounds)) + 1
    doc = np.repeat(np.arange(len(n_lines)), n_lines)
    line_start = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    line_end = np.sort(np.concatenate([bounds[1:], breaks]), kind="stable")

    in_line = begins[line_end] - begins[line_start]
    marks = total(np.isin(data, np.frombuffer(b"!" + SYMBOLS.replace(b"|", b"").replace(b">", b""), np.uint8)))
    marked = total((marks[words.end] > marks[words.start]))
    first_word, last_word = begins[line_start], begins[line_end]
    separators = total(np.isin(data, np.frombuffer(SEPARATORS, np.uint8)))
    failed = marked[last_word] - marked[first_word] > rules.max_marked * in_line
    failed |= separators[line_end] - separators[line_start] > rules.max_separators * np.maximum(in_line, 5)
    failed &= in_line > 0

    raw = data.tobytes()
    hits = pc.fill_null(pc.match_substring_regex(texts, f"(?i){BOILERPLATE}"), False).to_numpy(zero_copy_only=False)
    phrase = re.compile(BOILERPLATE.encode(), re.IGNORECASE)
    for k in np.flatnonzero(hits[doc] & (in_line > 0) & (in_line <= rules.max_phrase_words)):
        failed[k] |= phrase.search(raw, line_start[k], line_end[k]) is not None

    duplicate = np.zeros(len(doc), bool)
    several = np.flatnonzero((n_lines[doc] > 1) & (in_line > 0))
    seen: set[bytes] = set()
    last = -1
    for k, d, a, b in zip(several.tolist(), doc[several].tolist(), line_start[several].tolist(), line_end[several].tolist(), strict=True):
        if d != last:
            seen, last = set(), d
        line = raw[a:b]
        duplicate[k] = line in seen
        seen.add(line)

    runs, at = hash_windows(hash_words(words), words.first, rules.repeat_run)
    of = np.searchsorted(words.first, at, side="right") - 1
    _, which, times = np.unique(mix(runs + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    repeated = total(covered(at[times[which] > 1], rules.repeat_run, len(words.start)))
    n_repeat = np.diff(repeated[words.first])

    chars = letters[line_end] - letters[line_start]
    per_doc = lambda values: np.bincount(doc, weights=values, minlength=len(n_lines)).astype(np.int64)
    word_chars, lost = np.diff(letters[bounds]), per_doc(chars * failed)
    # Rounded: 0.3 as a share must not reject a document that is exactly at 30 in 100.
    base_failed = (n_words < rules.min_words) | (n_repeat > np.round(rules.max_repeat * n_words, 6))
    kept = ~base_failed & (lost <= rules.max_lost * word_chars)

    cleaned = texts.to_pylist()
    for d in np.unique(doc[failed]).tolist():
        a, b = np.searchsorted(doc, [d, d + 1])
        cleaned[d] = b"\n".join(raw[line_start[k] : line_end[k]] for k in range(a, b) if not failed[k]).decode()
    columns = [ids, pa.array(cleaned, pa.string()), n_words, word_chars, np.diff(symbols[bounds]), per_doc(duplicate), n_repeat]
    columns += [n_lines, per_doc(failed), lost, base_failed, kept]
    names = [x.split()[0] for x in SCHEMA.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=names)
