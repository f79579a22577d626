"""Pack tokenized documents into sequences of a fixed length with little room left over.

A document is its token ids and one end token. Only a document longer than a sequence is
cut: into full sequences, of which the first may be shorter. Packing is hierarchical:

1. Every task packs what it tokenized, longest piece first, each into the fullest
   sequence that still holds it (best fit).
2. Nearly full sequences are done. The others are dealt anew to fewer groups, where each
   counts as one piece and is packed again, and so on.

Rounds end when one group has seen all sequences that are left, or when another round
would hardly close any. A group never holds more than a few thousand sequences, and
texts are read only once.

Null texts count as empty: they are an end token alone. Repeated rows are packed once
for each row. Rows without an id are packed too. Other columns are ignored, and an empty
table gives no sequences.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.byte_pairs import SPLIT_PATTERN, vocabulary
from marketbars.llm.storage import written
from marketbars.llm.words import text_chunks

LENGTH = 2048
GROUP = 4000  # sequences that are packed again in one task
PIECES = 200_000  # pieces that a task packs at once
MEMBER = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("offset", pa.int64())])
SCHEMA = "used long, members array<struct<doc_id: long, piece: int, start: long, length: long, ids_crc32: long, offset: long>>"


def english_vocabulary(folder: str = "") -> list[bytes]:
    """The byte-pair tokens of ``folder``, by default of the one that TOKENIZER_DIR names."""
    return vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: the longest come first, each into the fullest bin that still holds it."""
    bins = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by their room
    rooms, count = 0, 0  # bit i of rooms: some bin has room for exactly i
    for item, length in zip(np.argsort(-lengths, kind="stable").tolist(), np.sort(lengths)[::-1].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, count
            count += 1
        bins[item] = target
        if room > length:
            with_room[room - length].append(target)
            rooms |= 1 << (room - length)
    return bins


def merged(used: np.ndarray, members: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """Fewer sequences with the same ``members``, each old sequence being moved as a whole."""
    bins = best_fit(used, capacity)
    order = np.argsort(bins, kind="stable")
    bins, used, lists = bins[order], used[order], members.take(pa.array(order))
    first = np.searchsorted(bins, np.arange(bins[-1] + 2 if len(bins) else 1))
    ends = np.concatenate([[0], np.cumsum(used)])
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    moved = ends[:-1] - np.repeat(ends[first[:-1]], np.diff(first))
    columns = dict(zip(MEMBER.names, lists.flatten().flatten(), strict=True))
    columns["offset"] = pa.array(columns["offset"].to_numpy(zero_copy_only=False) + np.repeat(moved, counts), pa.int64())
    flat = pa.StructArray.from_arrays(list(columns.values()), fields=list(MEMBER))
    offsets = np.concatenate([[0], np.cumsum(counts)])[first].astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(np.diff(ends[first]), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), flat)], names=["used", "members"])


@functools.lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...]) -> tiktoken.Encoding:
    """One encoder for each worker process, kept between tasks."""
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def _pieces(doc_id: int | None, ids: np.ndarray, length: int) -> Iterator[tuple]:
    """The cuts of one document, as members of a sequence of their own."""
    start, end = 0, len(ids) % length or length
    piece = 0
    while start < len(ids):
        yield doc_id, piece, start, min(end, len(ids)) - start, zlib.crc32(ids[start:end]), 0
        start, end, piece = end, end + length, piece + 1


def pack_documents(docs: DataFrame, tokens: list[bytes], length: int = LENGTH, end_id: int = 0, group: int = GROUP) -> DataFrame:
    """One row for each piece of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(tokens))  # a vocabulary has a fixed size

    def alone(pieces: list[tuple]) -> pa.RecordBatch:
        flat = pa.StructArray.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*pieces, strict=True), MEMBER, strict=True)], fields=list(MEMBER))
        members = pa.ListArray.from_arrays(pa.array(np.arange(len(pieces) + 1, dtype=np.int32)), flat)
        return merged(flat.field("length").to_numpy(), members, length)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces = _encoder(shared.value).encode_ordinary, []
        for batch in batches:
            for at, texts in text_chunks(batch["text"]):
                for doc_id, text in zip(batch["doc_id"].slice(at, len(texts)).to_pylist(), texts.to_pylist(), strict=True):
                    pieces += _pieces(doc_id, np.array([*encode(text or ""), end_id], "<u4"), length)
                if len(pieces) >= PIECES:
                    yield alone(pieces)
                    pieces = []
        if pieces:
            yield alone(pieces)

    def again(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([merged(table["used"].to_numpy(), table["members"].combine_chunks(), length)])

    full = F.col("used") >= length - length // 200
    packed = written(docs.select("doc_id", "text").mapInArrow(tokenize, SCHEMA), "packed-0")
    done, left = [], packed
    count = left.where(~full).count()
    while count > 1:
        done.append(left.where(full))
        groups = -(-count // group)
        # Each round deals in another way, so that sequences meet new ones.
        dealt = left.where(~full).withColumn("group", F.pmod(F.xxhash64(F.lit(len(done)), "members"), F.lit(groups)))
        left = written(dealt.groupBy("group").applyInArrow(again, SCHEMA), f"packed-{len(done)}")
        sequences, before = left.count(), count
        count = left.where(~full).count()
        if groups == 1 or before - sequences <= before // 100:
            break
    sequences = functools.reduce(DataFrame.union, done, left)
    placed = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members").select("sequence_id", F.explode("members").alias("m"))
    return placed.select("m.doc_id", "m.piece", "m.start", "m.length", "m.ids_crc32", "sequence_id", "m.offset")
