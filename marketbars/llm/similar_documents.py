"""Near-duplicate documents by an exact n-gram Jaccard join over prefix trees.

Documents whose rarest word runs meet form candidate groups, less those that differ too
much by length or by a few bits that stand for their sets. In each group the sets,
in one global order, make a prefix tree. One walk down the tree counts the overlap of
every set with all others, shared by all sets below a branch; branches that can no
longer reach the similarity, by what remains of their length, are cut.

Null, empty and blank texts have an empty set and are linked with nothing. Equal texts
are one set. Rows without an id are left out of the comparison and keep no component;
rows that repeat an id are compared each by its own text, as one document. Only the id
and the text are read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.components import connected, in_blocks
from marketbars.llm.rarity import bucket, count_buckets
from marketbars.llm.shingles import candidate_groups, shingle_sets, shingles, signatures
from marketbars.llm.storage import broadcast_if_small, written
from marketbars.llm.words import text_chunks

# Sets of one candidate group that are compared in one task.
BLOCK = 2000


def group_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if the Jaccard similarity of their sets of ``size``-word runs is
    at least ``percent``; ``component_id`` is the smallest id reachable over links.
    """
    docs = docs.select("doc_id", "text")
    rarity = count_buckets(docs, lambda texts: np.concatenate([shingles(x, size)[0] for _, x in text_chunks(texts)] or [np.empty(0, np.uint64)]))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_chunks(batch["text"]):
                members, bounds = shingle_sets(texts, size)
                ids, prefixes = signatures(members, bounds, rarity, percent)
                columns = [batch["doc_id"].slice(at, len(texts)), pa.array(np.diff(bounds)), pa.array(ids), prefixes, parities(members, bounds)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_id", "prefix", "parity"])

    sets = written(docs.mapInArrow(sign, "doc_id long, n_shingles long, set_id long, prefix array<long>, parity binary"), "document-sets")
    compared = sets.where("doc_id is not null and n_shingles > 0")
    first = compared.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("length"), F.first("parity").alias("parity"))
    # Texts are large, so they are fetched only for sets that may still be similar by their parity bits.
    group = ["leader", "left", "right"]
    candidates = in_blocks(written(candidate_groups(compared).join(first, "set_id"), "document-candidates"), ["leader"], "set_id", BLOCK)
    dealt = candidates.repartition(*group).sortWithinPartitions(*group)
    near = dealt.mapInArrow(lambda batches: with_near_parity(batches, percent), "leader long, set_id long, first_id long")
    groups = written(near.distinct(), "document-groups")
    texts = docs.join(broadcast_if_small(groups.select("first_id").distinct()), F.col("doc_id") == F.col("first_id"), "left_semi")
    # A repeated id may have several texts; only the one whose set is in the group belongs there.
    members = in_blocks(groups, ["leader"], "set_id", BLOCK).join(texts, F.col("first_id") == F.col("doc_id"))

    def link(table: pa.Table) -> pa.Table:
        found = tree_links(table, size, percent, rarity)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    links = members.select("leader", "left", "right", "block", "doc_id", "text").groupBy("leader", "left", "right").applyInArrow(link, "a long, b long")
    # Copies of one id with different texts, and equal texts, are linked through their first id.
    same = compared.join(first, "set_id").where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected(links.union(same))
    joined = sets.join(groups, F.col("doc_id") == F.col("id"), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def parities(members: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each set, one bit for each of at least as many buckets as it has members: whether the bucket holds an odd number.

    Where the bits of two sets differ, the sets differ too, by at least one member for each bit.
    """
    lengths = np.diff(bounds)
    bits = 1 << np.ceil(np.log2(np.maximum(lengths, 64))).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(bits)])
    place = np.repeat(ends[:-1], lengths) + (members & np.repeat(bits - 1, lengths).astype(np.uint64)).astype(np.int64)
    odd = np.packbits(np.bincount(place, minlength=ends[-1]) & 1, bitorder="little")
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends // 8), pa.py_buffer(odd)]).cast(pa.binary())


def _fold(parity: int, bits: int, fewer: int) -> int:
    """The parities of ``fewer`` buckets, from those of ``bits`` buckets."""
    while bits > fewer:
        bits //= 2
        parity = (parity >> bits) ^ (parity & ((1 << bits) - 1))
    return parity


def with_near_parity(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Those rows that another row of their group may be similar to, by length and parity bits.

    Rows come sorted by group (``leader``, ``left``, ``right``), which :func:`in_blocks` keeps small.
    """
    columns = ("leader", "left", "right", "length", "set_id", "first_id", "parity")
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns)))
    for (leader, _, _), group in itertools.groupby(rows, key=lambda row: row[:3]):
        sets = sorted((n, set_id, first_id, int.from_bytes(parity, "little"), 8 * len(parity)) for *_, n, set_id, first_id, parity in group)
        near = [False] * len(sets)
        for i, (n, _, _, x, bits) in enumerate(sets):
            for j in range(i + 1, len(sets)):
                m, _, _, y, more = sets[j]
                if percent * m > 100 * n:
                    break
                if not (near[i] and near[j]) and (100 + percent) * (x ^ _fold(y, more, bits)).bit_count() <= (100 - percent) * (n + m):
                    near[i] = near[j] = True
        found = [s for s, is_near in zip(sets, near) if is_near]
        if found:
            yield pa.RecordBatch.from_pydict({"leader": pa.array([leader] * len(found)), "set_id": pa.array([s[1] for s in found]), "first_id": pa.array([s[2] for s in found])})


def tree_links(table: pa.Table, size: int, percent: int, rarity: np.ndarray) -> np.ndarray:
    """Links that connect the similar documents of one group: no link is given between documents already connected.

    If the group is made of two blocks, only documents of different blocks are compared.
    """
    ids = table["doc_id"].to_numpy()
    block = table["block"].to_numpy()
    across = table["left"][0].as_py() != table["right"][0].as_py()
    parts = [shingle_sets(x, size) for _, x in text_chunks(table["text"])]
    members = np.concatenate([m for m, _ in parts])
    lengths = np.concatenate([np.diff(b) for _, b in parts])
    k = len(ids)
    owner = np.repeat(np.arange(k), lengths)

    # Frequent members first: near copies then share the top of the tree.
    names, local = np.unique(members, return_inverse=True)
    place = np.empty(len(names), np.int64)
    place[np.lexsort((names, -rarity[bucket(names)].astype(np.int64)))] = np.arange(len(names))
    local = place[local]
    order = np.lexsort((local, owner))
    rows = np.split(local[order].astype(">u4"), np.cumsum(lengths)[:-1])
    by_member = np.argsort(local, kind="stable")
    holder = owner[by_member]
    holders = np.searchsorted(local[by_member], np.arange(len(names) + 1))

    def overlap(run: np.ndarray) -> np.ndarray:
        """How many members of ``run`` each document holds."""
        run = run.astype(np.int64)
        n = holders[run + 1] - holders[run]
        spots = np.repeat(holders[run] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        return np.bincount(holder[spots], minlength=k)

    sorted_rows = sorted(range(k), key=lambda i: rows[i].tobytes())
    rows = [rows[i] for i in sorted_rows]
    at = np.array(sorted_rows)
    sizes = lengths[at]
    common = np.zeros(k + 1, np.int64)  # members that a row shares with the row before it, from the top
    for i in range(1, k):
        n = min(len(rows[i]), len(rows[i - 1]))
        differ = np.flatnonzero(rows[i][:n] != rows[i - 1][:n])
        common[i] = differ[0] if len(differ) else n

    label = np.arange(k)  # component of each document
    found = []
    stack = [(0, k, 0, np.zeros(k, np.int64))]
    while stack:
        low, high, depth, counts = stack.pop()
        end = int(common[low + 1 : high].min()) if high - low > 1 else len(rows[low])
        counts = counts + overlap(rows[low][depth:end])
        # What a document can still share with a set below here, against the least it must.
        rest = np.minimum(sizes[low:high].max() - end, lengths - counts)
        open_ = (100 + percent) * (counts + rest) >= percent * (lengths + sizes[low:high].min())
        below = at[low:high]
        if (label[below] == label[below[0]]).all():
            open_ &= label != label[below[0]]
        if across and (block[below] == block[below[0]]).all():
            open_ &= block != block[below[0]]
        if not open_.any():
            continue
        if high - low == 1 or len(rows[low]) == end == len(rows[high - 1]):
            for i in below:
                for j in np.flatnonzero(open_ & ((100 + percent) * counts >= percent * (lengths + lengths[i]))):
                    if label[i] != label[j] and (not across or block[i] != block[j]):
                        found.append((ids[i], ids[j]))
                        label[label == label[j]] = label[i]
            continue
        cuts = [low, *(low + 1 + np.flatnonzero(common[low + 1 : high] == end)).tolist(), high]
        stack += [(a, b, end, counts) for a, b in zip(cuts, cuts[1:], strict=False)]
    return np.array(found, np.int64).reshape(-1, 2)
