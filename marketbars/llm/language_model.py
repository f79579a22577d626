"""Count runs of words into a stored model, and score texts with it: interpolated modified Kneser-Ney.

The model grows with the corpus, so it never lies on one machine. Its runs are stored as
arrays of sorted hashes, a row for each shard, which tasks read in place. A run's shard
follows from the word before its last one, so it holds all that follows in that context.
What follows very frequent words is spread over all shards:

1. Documents, in batches, send their runs to the runs' shards.
2. Each shard counts its runs over the model and sends what they add to the totals of
   single words and spread contexts to the shards of those, which send the totals back.
3. Each shard knows all about its runs then, and sends sums of logarithms for each
   document back to the document's batch. A task first adds up those of all its shards.

Null and empty texts have one token, the end. Rows are scored by their own text, so
repeated rows count as often as they occur; other columns are ignored. A model of no
texts gives every token the probability of an unknown word, and no texts give no rows. A
text of any length is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.storage import written
from marketbars.llm.words import hash_words, mix, split_words, text_chunks

BATCH_BYTES = 6 << 20
SHARD_TOKENS = 1_000_000
MOST_SPREAD = 20_000  # a word is spread if it is more than a shard's tokens, and more than this part of all
COMMON = 60_000  # as many frequent words are known to all tasks, which send their places instead of their hashes
BEGIN, END = np.uint64(1), np.uint64(2)
PARTS = 1 << 32  # logarithms are added up as whole numbers of such parts
HELD_BYTES = 64 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)

RUNS = "shard int, batch long, ids binary, train binary, words binary, fans binary, times binary, docs binary"
COLUMNS = tuple(column.split()[0] for column in RUNS.split(", "))
SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
SUMS = ("batch", "ids", "total", "sums")
COUNTS = 6  # of a word: tokens, distinct words before; of a context: what follows in all, once, twice, more often


@dataclass(frozen=True)
class Layout:
    """How runs are dealt and sent: over 2 to the power of ``bits`` shards, with the words whose followers are spread
    and the ``common`` ones that are sent as places in this list (both as sorted hashes)."""

    bits: int
    spread: np.ndarray
    common: np.ndarray

    def shards(self, head: np.ndarray, word: np.ndarray) -> np.ndarray:
        key = np.where(np.isin(head, self.spread), mix(head * FACTOR + word), mix(head ^ FACTOR))
        return (key >> np.uint64(1) >> np.uint64(63 - self.bits)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Counted runs of ``order`` words, a row for each shard."""

    runs: DataFrame
    order: int
    layout: Layout


def _pack(values: np.ndarray, width: int) -> bytes:
    """The low bytes of numbers, compressed with bytes of equal weight together, as small numbers have few kinds of them."""
    values = np.ascontiguousarray(values, np.uint64)
    low = values.view(np.uint8).reshape(len(values), 8)[:, :width].T.tobytes()
    return len(low).to_bytes(8, "little") + pa.compress(low, "zstd", asbytes=True)


def _unpack(data: bytes, width: int) -> np.ndarray:
    low = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd")
    parts = np.frombuffer(low, np.uint8).reshape(width, -1)
    out = np.zeros((parts.shape[1], 8), np.uint8)
    out[:, :width] = parts.T
    return out.view(np.uint64).ravel()


def _starts(columns: np.ndarray) -> np.ndarray:
    """Where a new combination begins in sorted columns."""
    new = np.ones(columns.shape[1], bool)
    new[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
    return np.flatnonzero(new)


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(float(x), 0.5) for x in seen)  # a tiny corpus may lack some
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.95, 2.95])])


def _seen(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in range(1, 5)]


def _places(names: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Where sorted hashes stand in ``common``, or behind it in ``names`` themselves."""
    places = np.minimum(np.searchsorted(common, names), len(common) - 1)
    return np.where(common[places] == names, places, len(common) + np.arange(len(names)))


def _coded(places: np.ndarray, names: np.ndarray, common: np.ndarray) -> tuple[bytes, bytes]:
    """Runs sorted by context, last word and earlier words, as a tree: each level's words, and how many branches each has.

    Words are places in ``common``, followed by the other words, whose hashes come first.
    """
    rare = places >= len(common)
    others, of = np.unique(places[rare], return_inverse=True)
    places[rare] = len(common) + of
    columns = places[[1, 0, *range(2, len(places))]]
    starts = [_starts(columns[: k + 1]) for k in range(len(columns))]
    fans = [np.diff(np.append(np.searchsorted(lower, upper), len(lower))) for upper, lower in zip(starts, starts[1:], strict=False)]
    packed = [_pack(column[at], 4) for column, at in zip(columns, starts, strict=True)]
    return _joined([_pack(names[others - len(common)], 8), *packed]), _joined([_pack(x, 4) for x in fans])


def _coded_words(words: np.ndarray, common: np.ndarray) -> tuple[bytes, bytes]:
    """:func:`_coded` for runs of hashes."""
    names, codes = np.unique(words, return_inverse=True)
    return _coded(_places(names, common)[codes.reshape(words.shape)], names, common)


def _sorted(columns: list[np.ndarray]) -> np.ndarray:
    """The order of rows by several columns of small numbers, the first one first; as many as fit are compared as one number."""
    keys, room = [], 0
    for column in columns:
        bits = int(column.max(initial=0)).bit_length()
        if bits > room or not keys:
            keys.append(np.zeros(len(column), np.uint64))
            room = 64
        keys[-1] = keys[-1] << np.uint64(bits) | column.astype(np.uint64)
        room -= bits
    return np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")


def _joined(parts: list[bytes]) -> bytes:
    return np.array([len(parts), *map(len, parts)], np.int64).tobytes() + b"".join(parts)


def _parted(data: bytes) -> list[bytes]:
    n = int(np.frombuffer(data, np.int64, 1)[0])
    ends = 8 * (n + 1) + np.cumsum(np.frombuffer(data, np.int64, n + 1)[1:])
    return [data[a:b] for a, b in zip([8 * (n + 1), *ends[:-1]], ends, strict=True)]


def _decoded(rows: list[dict], order: int, common: np.ndarray) -> np.ndarray:
    """All runs of some rows: the last words, those before them, and so on."""
    out = []
    for row in rows:
        columns = []
        others, *parts = _parted(row["words"])
        names = np.concatenate([common, _unpack(others, 8)])
        for part, fans in zip(parts, [None, *_parted(row["fans"])], strict=True):
            if fans is not None:
                times = _unpack(fans, 4).astype(np.int64)
                columns = [np.repeat(column, times) for column in columns]
            columns.append(names[_unpack(part, 4)])
        out.append(np.stack([columns[1], columns[0], *columns[2:]]))
    return np.concatenate(out, axis=1) if out else np.empty((order, 0), np.uint64)


def _layout(docs: DataFrame, shard_tokens: int) -> Layout:
    """Count tokens, and the words that are frequent somewhere."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_chunks(batch["text"], BATCH_BYTES):
                found = split_words(part, lower=True)
                names, n = np.unique(hash_words(found), return_counts=True)
                total = len(found.start) + len(part)
                often = n >= total / COMMON / 4
                words = np.concatenate([[np.uint64(0), BEGIN], names[often]]).view(np.int64)  # 0: all tokens
                yield pa.record_batch({"word": words, "n": np.concatenate([[total, len(part)], n[often]])})

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = counts.orderBy(F.desc("n")).limit(COMMON + 1).toArrow()
    words, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    tokens = int(n[words == 0].sum())
    words, n = words[words != 0], n[words != 0]
    return Layout((tokens // shard_tokens).bit_length(), np.sort(words[n >= shard_tokens][:MOST_SPREAD]), np.union1d(words, [BEGIN, END]))


def _following(of: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` contexts: how often anything follows, and how many runs do so once, twice and more often."""
    return np.stack([np.bincount(of, weights=x, minlength=size) for x in (counts, counts == 1, counts == 2, counts > 2)])


@dataclass
class _Level:
    """The distinct runs of one length, sorted by hash; ``shorter`` is each one's place among those without its first word."""

    counts: np.ndarray
    context: np.ndarray
    word: np.ndarray
    spread: np.ndarray  # whether the context's other runs may be in other shards
    shorter: np.ndarray | None = None


class _Shard:
    """All that reached a shard: runs of the model with their counts, and those of each batch with their documents."""

    def __init__(self, table: pa.Table, order: int, layout: Layout) -> None:
        rows = table.select(["batch", "ids", "train", "words", "fans", "times", "docs"]).to_pylist()
        words = _decoded(rows, order, layout.common)
        times = [_unpack(r["times"], 5).astype(np.int64) for r in rows]
        docs = [None if r["docs"] is None else _unpack(r["docs"], 4).astype(np.int64) for r in rows]
        train = [None if r["train"] is None else np.frombuffer(r["train"], bool) for r in rows]
        counted = np.concatenate([t if d is None else np.add.reduceat(f[d], np.cumsum(t) - t, dtype=np.int64) for t, d, f in zip(times, docs, train, strict=True)])
        ends = np.cumsum([len(t) for t in times])

        # Hashes of each run's ends of two words and more, and of what stands before the last word.
        word, context = words[0], words[1]
        contexts, runs = [context], [mix(mix(context) * FACTOR + word)]
        for earlier in words[2:]:
            context = mix(context * FACTOR + earlier)
            contexts.append(context)
            runs.append(mix(mix(context) * FACTOR + word))
        _, first, place = np.unique(runs[-1], return_index=True, return_inverse=True)
        counts = np.bincount(place, weights=counted, minlength=len(first)).astype(np.int64)
        spread = np.isin(words[1], layout.spread)
        self.levels = [_Level(counts, contexts[-1][first], word[first], spread[first])]
        self.batches = []  # of each batch: its number, ids, number of documents, and each token's run and document
        for row, n, end, doc, flags in zip(rows, times, ends, docs, train, strict=True):
            if doc is not None:
                self.batches.append((row["batch"], row["ids"], len(flags), np.repeat(place[end - len(n) : end], n), doc))
        for run, context in zip(runs[-2::-1], contexts[-2::-1], strict=True):  # shorter runs count the words before them
            _, at, place = np.unique(run[first], return_index=True, return_inverse=True)
            self.levels[0].shorter = place
            first = first[at]
            counts = np.bincount(place, weights=self.levels[0].counts > 0, minlength=len(at)).astype(np.int64)
            self.levels.insert(0, _Level(counts, context[first], word[first], spread[first]))

    def names(self) -> np.ndarray:
        """Hashes of all words here and of spread contexts."""
        return np.unique(np.concatenate([self.levels[0].word, *(level.context[level.spread] for level in self.levels)]))


def _bounds(names: np.ndarray, shards: int) -> np.ndarray:
    """The bounds of each shard in sorted hashes."""
    inner = np.arange(1, shards, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // shards)
    return np.concatenate([[0], np.searchsorted(names, inner), [len(names)]])


def _sent(docs: DataFrame, train: Column, order: int, layout: Layout) -> DataFrame:
    """The runs of all documents, a row for each batch and shard; those where ``train`` holds count for the model."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32  # the same again if the task is repeated
        for batch in batches:
            for at, texts in text_chunks(batch["text"], BATCH_BYTES):
                number += 1
                yield from _send(number, batch["doc_id"].slice(at, len(texts)), texts, batch["train"].slice(at, len(texts)), order, layout)

    return docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train")).mapInArrow(send, RUNS)


def fit_language_model(docs: DataFrame, order: int = 3, shard_tokens: int = SHARD_TOKENS) -> LanguageModel:
    """Count the runs of ``order`` words (2 or more) in ``text`` and store them. Letters A to Z are lower-cased."""
    if order < 2:
        raise ValueError("a model needs runs of two words or more")
    layout = _layout(docs, shard_tokens)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.select(["words", "fans", "times"]).to_pylist()
        words = _decoded(rows, order, layout.common)
        times = np.concatenate([_unpack(r["times"], 5) for r in rows])
        by = np.lexsort((*words[:1:-1], words[0], words[1]))
        words = words[:, by]
        first = _starts(words)
        row = (key[0].as_py(), None, None, None, *_coded_words(words[:, first], layout.common), _pack(np.add.reduceat(times[by], first), 5), None)
        return _table([row], COLUMNS)

    unused = F.lit(None).cast("binary")
    counted = _sent(docs, F.lit(True), order, layout).withColumns({"docs": unused, "ids": unused, "train": unused})
    return LanguageModel(written(counted.groupBy("shard").applyInArrow(merge, RUNS), "word-runs"), order, layout)


def _dealt(model: LanguageModel, layout: Layout) -> DataFrame:
    """The model's runs in another layout than it was stored in."""
    order = model.order

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, times = _decoded([row], order, layout.common), _unpack(row["times"], 5)
                shard = layout.shards(words[1], words[0])
                parts = [(s, shard == s) for s in np.unique(shard).tolist()]
                yield from _table([(s, None, None, None, *_coded_words(words[:, mine], layout.common), _pack(times[mine], 5), None) for s, mine in parts], COLUMNS).to_batches()

    return model.runs.mapInArrow(split, RUNS)


def score_texts(docs: DataFrame, model: LanguageModel, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Log10 probabilities of each text of ``docs`` (``doc_id``, ``text``) by ``model``.

    ``base_score`` is that of single words with one added to each count.
    """
    own, new = model.layout, _layout(docs, shard_tokens)
    layout = Layout(max(own.bits, new.bits), np.union1d(own.spread, new.spread), own.common)
    same = layout.bits == own.bits and len(layout.spread) == len(own.spread)
    counted = model.runs if same else _dealt(model, layout)
    return _scored(_sent(docs, F.lit(False), model.order, layout).unionByName(counted), model.order, layout)


def score_corpus(docs: DataFrame, train: Column, order: int = 3, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Score all texts like :func:`score_texts`, by a model of those where ``train`` holds (null: false).

    The model is counted where its runs are looked up, so texts travel once and nothing is stored.
    """
    layout = _layout(docs, shard_tokens)
    return _scored(_sent(docs, train, order, layout), order, layout)


def _scored(runs: DataFrame, order: int, layout: Layout) -> DataFrame:
    runs, shards = runs.groupBy("shard"), 1 << layout.bits

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        """For each shard of names: the words and contexts of this shard and what its runs add to their counts."""
        found = _Shard(table, order, layout)
        names = found.names()
        counts = np.zeros((COUNTS, len(names)), np.int64)
        add = lambda row, of, what: np.add(counts[row], np.bincount(of, weights=what, minlength=len(names)).astype(np.int64), out=counts[row])
        top, pairs = found.levels[-1], found.levels[0]
        add(0, np.searchsorted(names, top.word), top.counts)
        add(1, np.searchsorted(names, pairs.word), pairs.counts > 0)
        for level in found.levels:
            counts[2:] += _following(np.searchsorted(names, level.context[level.spread]), level.counts[level.spread], len(names)).astype(np.int64)
        seen = np.array([_seen(level.counts) for level in found.levels], np.int64).tobytes()
        bounds = _bounds(names, shards)
        out = [(s, key[0].as_py(), _pack(names[a:b], 8), _pack(counts[:, a:b].ravel(), 5), seen) for s, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
        return _table(out, ("name_shard", "shard", "names", "counts", "seen"))

    def total(key: tuple, table: pa.Table) -> pa.Table:
        """Sum the counts of words and contexts, and send each shard those of its own."""
        parts = [_unpack(x, 8) for x in table["names"].to_pylist()]
        names, of = np.unique(np.concatenate(parts), return_inverse=True)
        sums = np.zeros((COUNTS, len(names)), np.int64)
        ends = np.cumsum([len(x) for x in parts])
        mine = np.split(of, ends[:-1])
        for places, counts in zip(mine, table["counts"].to_pylist(), strict=True):  # a shard names each only once
            sums[:, places] += _unpack(counts, 5).reshape(COUNTS, -1).astype(np.int64)
        seen = np.sum([np.frombuffer(x, np.int64) for x in table["seen"].to_pylist()], axis=0)
        totals = np.array([sums[0].sum(), (sums[0] > 0).sum(), sums[1].sum(), (sums[1] > 2).sum(), *_seen(sums[1]), *seen], np.float64).tobytes()
        out = [(shard, key[0].as_py(), _pack(sums[:, places].ravel(), 5), totals) for shard, places in zip(table["shard"].to_pylist(), mine, strict=True)]
        return _table(out, ("shard", "name_shard", "counts", "totals"))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = _Shard(table, order, layout)
        answers = answers.sort_by("name_shard")
        counts = np.concatenate([_unpack(x, 5).reshape(COUNTS, -1) for x in answers["counts"].to_pylist()], axis=1).astype(np.float64)
        totals = np.array([np.frombuffer(x, np.float64) for x in answers["totals"].to_pylist()])
        tokens, vocabulary, kinds, more, *single = totals[:, :8].sum(axis=0)
        seen = totals[0, 8:].reshape(order - 1, 4)  # the same in all answers
        names = found.names()

        # How many different words a word follows, smoothed with an even share for all words and one unknown.
        word = counts[:, np.searchsorted(names, found.levels[0].word)]
        off = _discounts(single)
        left = off[1] * single[0] + off[2] * single[1] + off[3] * more
        chance = (word[1] - off[np.minimum(word[1], 3).astype(np.int64)] + left / (vocabulary + 1)) / kinds if kinds else np.full(word.shape[1], 1 / (vocabulary + 1))
        for level, some in zip(found.levels, seen, strict=True):
            if level.shorter is not None:
                chance = chance[level.shorter]
            own, of = np.unique(level.context, return_inverse=True)
            total, once, twice, more = _following(of, level.counts, len(own))[:, of]
            for mine, everywhere in zip((total, once, twice, more), counts[2:], strict=True):
                mine[level.spread] = everywhere[np.searchsorted(names, level.context[level.spread])]
            off = _discounts(some)
            left = off[1] * once + off[2] * twice + off[3] * more
            chance = np.where(total > 0, (level.counts - off[np.minimum(level.counts, 3)] + left * chance) / np.maximum(total, 1), chance)
        known = counts[0, np.searchsorted(names, found.levels[-1].word)]
        values = np.stack([-np.log10(chance) * PARTS, -np.log10((known + 1) / (tokens + vocabulary + 1)) * PARTS, known > 0])

        out = []
        for batch, ids, n_docs, run, doc in found.batches:
            sums = [np.rint(np.bincount(doc, weights=v[run], minlength=n_docs)) for v in values]
            sums.append(np.bincount(doc, minlength=n_docs))
            out.append((batch, ids, int(tokens), _pack(np.concatenate(sums).astype(np.int64), 8)))
        return _table(out, SUMS)

    def gather(table: pa.Table) -> pa.Table:
        ids = next(pa.ipc.open_stream(x).read_all()["doc_id"] for x in table["ids"].to_pylist() if x)
        score, base, known, n = sum(_unpack(x, 8) for x in table["sums"].to_pylist()).astype(np.int64).reshape(4, -1)
        total = np.full(len(ids), table["total"][0].as_py())
        return pa.table({"doc_id": ids, "n_tokens": n, "n_known": known, "train_tokens": total, "base_score": -base / PARTS, "score": -score / PARTS})

    added = runs.applyInArrow(add_up, "name_shard int, shard int, names binary, counts binary, seen binary")
    answers = added.groupBy("name_shard").applyInArrow(total, "shard int, name_shard int, counts binary, totals binary")
    sums = runs.cogroup(answers.groupBy("shard")).applyInArrow(score, "batch long, ids binary, total long, sums binary")
    return sums.mapInArrow(_added, sums.schema).groupBy("batch").applyInArrow(gather, SCHEMA)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what a task's shards found for the same documents, before it is sent; what goes beyond ``HELD_BYTES`` is sent as it is."""
    held, size = {}, 0
    for rows in batches:
        for batch, ids, total, sums in zip(*(rows[name].to_pylist() for name in SUMS), strict=True):
            if batch not in held and size > HELD_BYTES:
                yield from _table([(batch, ids, total, sums)], SUMS).to_batches()
                continue
            values = _unpack(sums, 8)
            if batch in held:
                held[batch][0] = held[batch][0] or ids
                held[batch][2] += values
            else:
                held[batch] = [ids, total, values]
                size += values.nbytes
    for batch, (ids, total, values) in held.items():
        yield from _table([(batch, ids, total, _pack(values, 8))], SUMS).to_batches()


def _send(number: int, ids: pa.Array, texts: pa.Array, train: pa.Array, order: int, layout: Layout) -> Iterator[pa.RecordBatch]:
    """The runs of a batch of documents, a row for each shard; the ids go with one of them."""
    tokens, places, docs = [], [], []
    for at, part in text_chunks(texts):
        found = split_words(part, lower=True)
        n = found.counts() + 1
        ends = np.cumsum(n)  # each text's words and its end
        some = np.full(ends[-1], END)
        inner = np.ones(len(some), bool)
        inner[ends - 1] = False
        some[inner] = hash_words(found)
        tokens.append(some)
        places.append(np.arange(len(some)) - np.repeat(ends - n, n))
        docs.append(at + np.repeat(np.arange(len(n)), n))
    place, doc = np.concatenate(places), np.concatenate(docs)
    names, codes = np.unique(np.concatenate([[BEGIN], *tokens]), return_inverse=True)
    begin, codes = codes[0], codes[1:].astype(np.int32)
    codes = np.stack([np.where(place >= k, np.roll(codes, k), begin) for k in range(order)])
    shard = layout.shards(names[codes[1]], names[codes[0]])
    by = _sorted([shard, codes[1], codes[0], *codes[2:]])
    codes, doc, shard = codes[:, by], doc[by], shard[by]
    bounds = np.searchsorted(shard, np.arange((1 << layout.bits) + 1))
    sink = pa.BufferOutputStream()
    listed = pa.table({"doc_id": ids})
    with pa.ipc.new_stream(sink, listed.schema) as out:
        out.write_table(listed)
    stored = sink.getvalue().to_pybytes()
    flags = train.to_numpy(zero_copy_only=False).astype(bool).tobytes()
    places, rows = _places(names, layout.common), []
    for s, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
        if a == b:
            continue
        first = _starts(codes[:, a:b])
        times = np.diff(np.append(first, b - a))
        words = places[codes[:, a:b][:, first]]
        rows.append((s, number, None if rows else stored, flags, *_coded(words, names, layout.common), _pack(times, 5), _pack(doc[a:b], 4)))
    yield from _table(rows, COLUMNS).to_batches()


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    kinds = {"shard": pa.int32(), "name_shard": pa.int32(), "batch": pa.int64(), "total": pa.int64()}
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    return pa.table({name: pa.array(column, kinds.get(name, pa.binary())) for name, column in zip(names, columns, strict=True)})
