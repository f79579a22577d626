"""Remove passages that an earlier document already has.

A passage is a run of words; every word covered by a run that also occurs in a document
with a smaller id goes. Two passes find the runs:

1. Documents are dealt to blocks, and each block sketches its runs: one counter for
   every hash cell, in two rows of cells. Merged over all blocks, the smaller of a
   run's two counters is never below the number of blocks that have it (count-min).
2. Only runs estimated to be in several blocks are grouped exactly, by 96 bits of two
   hashes, to find whether a smaller id has them elsewhere. None that repeats is lost.

Sketches are spread over shards whose number follows the size of the corpus, so no task
ever holds more than one shard, and answers return to each block as one bit for every
entry that it sent.

Null texts count as empty. Rows without an id come after all others. Rows that repeat an
id don't remove anything from each other, whatever their texts. Only the id and the text
are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.storage import written
from marketbars.llm.words import Words, covered, hash_windows, hash_words, joined, mix, split_words, text_chunks

BLOCK_BYTES = 6 << 20
SHARD_RUNS = 2_000_000
CELL_BITS = 24
ROWS = 2
# Kinds of answers to a block: below ROWS, a row of cells; ROWS, runs that stand earlier elsewhere; SENT, which runs these are about.
SENT = ROWS + 1

SCHEMA = "doc_id long, n_words long, n_removed long, text string"


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``values`` in rising order, and the place of each value among them.

    Then the order that sorts all values, and where each distinct one begins in it. Most
    hashes are distinct, and these are sorted many times faster than ``np.unique`` finds them.
    """
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    begin = np.flatnonzero(new)
    return ordered[begin], place, order, begin


class _Runs:
    """The distinct runs of words in a block of documents, and the smallest id that has each.

    ``checked`` adds a second hash to each run.
    """

    def __init__(self, table: pa.Table, size: int, checked: bool = False) -> None:
        self.size = size
        self.ids = table["doc_id"].combine_chunks()
        self.keys = self.ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        self.chunks: list[tuple[int, Words, np.ndarray]] = []
        hashes, checks, keys = [np.empty(0, np.uint64)], [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for at, texts in text_chunks(table["text"]):
            words = split_words(texts)
            values = hash_words(words)
            runs, begin = hash_windows(values, words.first, size)
            if checked:
                checks.append((hash_windows(values, words.first, size, factor=0xC2B2AE3D27D4EB4F)[0] >> np.uint64(32)).astype(np.uint32))
            hashes.append(runs)
            keys.append(self.keys[at + np.searchsorted(words.first, begin, side="right") - 1])
            self.chunks.append((at, words, begin))
        self.all, self.of = np.concatenate(hashes), np.concatenate(keys)
        self.hashes, self.place, order, begin = distinct(self.all)
        self.checks = np.concatenate(checks)[order][begin] if checked else None
        self.first = np.minimum.reduceat(self.of[order], begin) if len(begin) else self.of


def _cells(hashes: np.ndarray, row: int, shard_bits: int) -> np.ndarray:
    return (mix(hashes + np.uint64(row + 1)) >> np.uint64(64 - CELL_BITS - shard_bits)).astype(np.int64)


def _slices(sorted_shards: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins."""
    return np.searchsorted(sorted_shards, np.arange(shards + 1))


def _flags(answers: list[tuple[int, int, bytes, int]], row: int) -> np.ndarray:
    """The bits that shards sent back for one row of cells, in the order of what was sent."""
    parts = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n) for of, _, bits, n in sorted(answers) if of == row]
    return np.concatenate([np.empty(0, np.uint8), *parts]).astype(bool)


def _planes(values: np.ndarray) -> bytes:
    """Fixed-width numbers, bytes of equal weight together: small numbers then compress to little."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unplanes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def drop_repeated_passages(docs: DataFrame, size: int = 13, block_bytes: int = BLOCK_BYTES, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) with its words less the repeated ones, joined by one space."""
    docs = docs.select("doc_id", "text")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = int(max(0, n_bytes // 6 // shard_runs)).bit_length()
    shards = 1 << shard_bits
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_bytes // block_bytes + 1))).groupBy("block")
    answer = "block long, kind int, shard int, bits binary, n long"

    def sketch(key: tuple, table: pa.Table) -> pa.Table:
        hashes = [np.empty(0, np.uint64)]
        for _, texts in text_chunks(table["text"]):
            words = split_words(texts)
            hashes.append(hash_windows(hash_words(words), words.first, size)[0])
        runs, out = np.concatenate(hashes), []
        for row in range(ROWS):
            cells = np.sort(_cells(runs, row, shard_bits))
            cells = cells[np.diff(cells, prepend=-1) > 0]
            bounds = _slices(cells >> CELL_BITS, shards)
            for s in np.flatnonzero(np.diff(bounds)).tolist():
                part = cells[bounds[s] : bounds[s + 1]]
                tops = np.bincount(part >> 16 & 255, minlength=256).astype(np.uint32)
                out.append((key[0].as_py(), row, s, tops.tobytes() + (part & 0xFFFF).astype(np.uint16).tobytes()))
        return _table(out, ("block", "kind", "shard", "cells"))

    def merge(table: pa.Table) -> pa.Table:
        blocks = []
        for part in table["cells"].to_pylist():
            tops = np.frombuffer(part, np.uint32, 256)
            blocks.append(np.repeat(np.arange(256) << 16, tops) | np.frombuffer(part, np.uint16, offset=1024))
        counters = np.zeros(1 << CELL_BITS, np.uint8)
        for cells in blocks:  # a block has each cell once; two is as good as more
            counters[cells] = np.minimum(counters[cells] + 1, 2)
        bits = [np.packbits(counters[cells] > 1).tobytes() for cells in blocks]
        return table.drop_columns(["cells"]).append_column("bits", pa.array(bits, pa.binary())).append_column("n", pa.array([len(x) for x in blocks], pa.int64()))

    def suspects(runs: _Runs, answers: pa.Table) -> np.ndarray:
        """Whether every row of cells estimates each distinct run to be in several blocks."""
        rows = list(zip(*(answers[c].to_pylist() for c in ("kind", "shard", "bits", "n")), strict=True))
        several = np.ones(len(runs.hashes), bool)
        for row in range(ROWS):
            several &= _flags(rows, row)[distinct(_cells(runs.hashes, row, shard_bits))[1]]
        return several

    def send(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _table([], ("block", "shard", "runs", "checks", "first"))
        runs = _Runs(table, size, checked=True)
        several = suspects(runs, answers)
        some = np.flatnonzero(several)
        bounds = _slices((runs.hashes[some] >> np.uint64(1)).astype(np.int64) >> (63 - shard_bits), shards)
        # The block itself is told which runs it sent.
        out = [(key[0].as_py(), -1, np.packbits(several).tobytes(), b"", b"")]
        for s in np.flatnonzero(np.diff(bounds)).tolist():
            part = some[bounds[s] : bounds[s + 1]]
            out.append((key[0].as_py(), s, _planes(runs.hashes[part]), _planes(runs.checks[part]), _planes(runs.first[part])))
        return _table(out, ("block", "shard", "runs", "checks", "first"))

    def compare(table: pa.Table) -> pa.Table:
        runs, checks, first = (
            [_unplanes(x, kind) for x in table[c].to_pylist()] for c, kind in (("runs", np.uint64), ("checks", np.uint32), ("first", np.int64))
        )
        lengths = [len(x) for x in runs]
        every, check, ids = np.concatenate(runs), np.concatenate(checks), np.concatenate(first)
        order = np.lexsort((check, every))
        new = np.ones(len(order), bool)
        new[1:] = (every[order][1:] != every[order][:-1]) | (check[order][1:] != check[order][:-1])
        begin = np.flatnonzero(new)
        least = np.empty(len(order), np.int64)
        least[order] = np.repeat(np.minimum.reduceat(ids[order], begin), np.diff(np.append(begin, len(order))))
        bits = [np.packbits(x).tobytes() for x in np.split(least < ids, np.cumsum(lengths)[:-1])]
        out = {"block": table["block"], "kind": pa.array([ROWS] * len(bits), pa.int32()), "shard": table["shard"]}
        return pa.table(out | {"bits": pa.array(bits, pa.binary()), "n": pa.array(lengths, pa.int64())})

    def strip(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
        runs = _Runs(table, size)
        rows = list(zip(*(answers[c].to_pylist() for c in ("kind", "shard", "bits", "n")), strict=True))
        sent = next(bits for kind, _, bits, _ in rows if kind == SENT)
        elsewhere = np.unpackbits(np.frombuffer(sent, np.uint8), count=len(runs.hashes)).astype(bool)
        elsewhere[elsewhere] = _flags(rows, ROWS)
        repeated = elsewhere[runs.place] | (runs.of > runs.first[runs.place])
        out, done = [], 0
        for at, words, begin in runs.chunks:
            gone = covered(begin[repeated[done : done + len(begin)]], size, len(words.start))
            done += len(begin)
            doc = np.repeat(np.arange(len(words.first) - 1), words.counts())
            removed = np.bincount(doc[gone], minlength=len(words.first) - 1)
            out.append(pa.table({"doc_id": runs.ids.slice(at, len(removed)), "n_words": words.counts(), "n_removed": removed, "text": joined(words, ~gone)}))
        return pa.concat_tables(out)

    cells = blocks.applyInArrow(sketch, "block long, kind int, shard int, cells binary")
    counted = cells.groupBy("kind", "shard").applyInArrow(merge, answer)
    sent = blocks.cogroup(counted.groupBy("block")).applyInArrow(send, "block long, shard int, runs binary, checks binary, first binary")
    sent = written(sent, "repeated-runs")
    compared = sent.where("shard >= 0").groupBy("shard").applyInArrow(compare, answer)
    own = sent.where("shard < 0").select("block", F.lit(SENT).alias("kind"), "shard", F.col("runs").alias("bits"), F.lit(0).cast("long").alias("n"))
    return blocks.cogroup(own.union(compared).groupBy("block")).applyInArrow(strip, SCHEMA)


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    kinds = {"block": pa.int64(), "kind": pa.int32(), "shard": pa.int32()}
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    return pa.table({name: pa.array(column, kinds.get(name, pa.binary())) for name, column in zip(names, columns, strict=True)})
