"""Line deduplication by an exact set-similarity join.

A line is the set of its word runs (with a ``size`` of 1, of its words), ordered by how rare they are in the corpus. A line
goes if an earlier one, by document id and place, has a similar set. Lines whose rarest
members meet are first compared by length, position and a few bits of their sets, before any text is
fetched. This leaves few pairs to verify, and a line is done with its first match.

Lines without words are always kept. Null texts, and rows without an id, stay as they
are. Rows that repeat an id count as one document: equal rows don't remove each other's
lines. A document that loses its last words goes too. All columns of the input stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.components import in_blocks
from marketbars.llm.rarity import bucket, count_buckets, log_count
from marketbars.llm.shingles import shingle_sets, shingles, signatures
from marketbars.llm.storage import broadcast_if_small, written
from marketbars.llm.words import text_chunks

# Lines of one candidate group that are compared in one task.
BLOCK = 5000


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of the texts, and for each the row of its text and its number there."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(texts)), lengths)
    return lists.flatten(), row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def repeated_lines(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``line_no`` of each line of ``docs`` (``doc_id``, ``text``) that is similar to an earlier one."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")

    def all_runs(texts: pa.Array) -> np.ndarray:
        return np.concatenate([shingles(_lines(x)[0], size)[0] for _, x in text_chunks(texts)] or [np.empty(0, np.uint64)])

    rarity = count_buckets(docs, all_runs)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_chunks(batch["text"]):
                lines, row, number = _lines(texts)
                members, bounds = shingle_sets(lines, size)
                ids, prefixes = signatures(members, bounds, rarity, percent)
                worded = pa.array(np.diff(bounds) > 0)
                short = pa.ListArray.from_arrays(prefixes.offsets, pa.array((prefixes.values.to_numpy() >> 32).astype(np.int32)))
                columns = [batch["doc_id"].slice(at, len(texts)).take(pa.array(row)), pa.array(number), pa.array(ids), short]
                columns += [pa.array(np.diff(bounds)), *map(pa.array, _parities(members, bounds)), _frequent(prefixes, short, rarity)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "line_no", "set_id", "prefix", "length", "parity", "half", "frequent"]).filter(worded)

    schema = "doc_id long, line_no long, set_id long, prefix array<int>, length long, parity long, half long, frequent array<int>"
    lines = written(docs.mapInArrow(sign, schema), "line-sets")
    first = lines.groupBy("set_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))

    # Each set once for each member of its prefix. The upper half of a member's hash tells it well enough apart.
    facts = F.struct("length", "parity", "half", "prefix")
    sets = lines.groupBy("set_id").agg(F.first(facts).alias("s")).select("set_id", "s.length", "s.parity", "s.half", F.posexplode("s.prefix").alias("place", "member"))
    crowded = lines.select(F.explode("frequent").alias("member")).groupBy("member").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    postings = _in_few_blocks(sets, broadcast_if_small(written(crowded, "crowded-members")))
    group = ["member", "left", "right"]
    dealt = postings.repartition(*group).sortWithinPartitions(*group, "length")
    near = dealt.mapInArrow(lambda batches: near_sets(batches, percent), "leader long, set_id long").distinct()
    groups = written(near.join(first, "set_id").select("leader", "set_id", "first.*"), "line-groups")

    # Fetch the first occurrence of each candidate line.
    place = ["doc_id", "line_no"]
    texts = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).withColumn("line_no", F.col("line_no").cast("long"))
    texts = texts.join(broadcast_if_small(groups.select(place).distinct(), 1_000_000), place, "left_semi")
    found = texts.join(groups, place).select("leader", "set_id", *place, "line")
    members = in_blocks(found, ["leader"], "set_id", BLOCK)

    # Most groups are tiny, so a task walks through its sorted groups instead of being called for each.
    group = ["leader", "left", "right"]
    dealt = members.repartition(*group).sortWithinPartitions(*group, "doc_id", "line_no")
    matches = dealt.mapInArrow(lambda batches: later_matches(batches, size, percent, rarity), "set_id long")
    later = matches.distinct().withColumn("later", F.lit(True))
    # A line stays if it is the first of its set and no earlier set is similar.
    judged = lines.select("set_id", "doc_id", "line_no").join(first.join(later, "set_id", "left"), "set_id")
    return judged.where("later or first <> struct(doc_id, line_no)").select("doc_id", "line_no").distinct()


def _in_few_blocks(postings: DataFrame, crowded: DataFrame) -> DataFrame:
    """``postings`` with the blocks (``left``, ``right``) that meet: one for most members, pairs of blocks for ``crowded`` ones."""
    met = postings.join(crowded, "member", "left")
    block = F.when(F.col("blocks").isNull(), 0).otherwise(F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    others = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = met.withColumn("block", block).withColumn("other", F.explode(others))
    return met.select(*postings.columns, F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))


def _frequent(prefixes: pa.ListArray, short: pa.ListArray, rarity: np.ndarray) -> pa.ListArray:
    """Of each of the ``short`` prefixes, the members that more than ``BLOCK`` lines may have.

    A bucket counts at least as many occurrences as any of its members has, so none is missed.
    """
    some = rarity[bucket(prefixes.values.to_numpy().view(np.uint64))] >= log_count(BLOCK)
    offsets = np.concatenate([[0], np.cumsum(some)])[prefixes.offsets.to_numpy()]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), short.values.filter(pa.array(some)))


def _parities(members: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set, whether each of 64 buckets holds an odd number of members, and the same for the first 64 of 128 buckets.

    Where bits of two sets differ, at least as many members do. The second half of the 128
    follows from both. Sets of up to 64 members do without it, to send less.
    """
    lengths = np.diff(bounds)
    bits = np.uint64(1) << (members & np.uint64(63))
    folded, first = np.zeros((2, len(lengths)), np.uint64)
    begins = bounds[:-1][lengths > 0]
    if len(begins):
        folded[lengths > 0] = np.bitwise_xor.reduceat(bits, begins)
        first[lengths > 0] = np.bitwise_xor.reduceat(np.where(members & np.uint64(64), np.uint64(0), bits), begins)
    return folded.view(np.int64), np.where(lengths > 64, first.view(np.int64), 0)


POSTING = ("member", "left", "right", "length", "place", "set_id", "parity", "half")
ROWS = 100_000  # postings that are compared at once


def near_sets(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Sets that another set of their group may be similar to, with the smallest of these sets as ``leader``.

    Rows come sorted by group (``member``, ``left``, ``right``) and length. Neighbours at
    growing distances are compared for all groups at once, as long as lengths allow.
    """
    held: list[tuple[np.ndarray, ...]] = []

    def compare(rows: tuple[np.ndarray, ...], last: bool) -> pa.RecordBatch:
        """Compare the whole groups of ``rows``; the last group is held back, as more of it may follow."""
        new = np.ones(len(rows[0]), bool)
        new[1:] = np.any([x[1:] != x[:-1] for x in rows[:3]], axis=0)
        starts = np.flatnonzero(new)
        held[:] = [] if last else [tuple(x[starts[-1] :] for x in rows)]
        if not last:
            rows, new, starts = tuple(x[: starts[-1]] for x in rows), new[: starts[-1]], starts[:-1]
        _, _, _, length, place, set_id, parity, half = rows
        end = np.repeat(np.append(starts[1:], len(new)), np.diff(np.append(starts, len(new))))
        near = np.zeros(len(new), bool)
        i, step = np.arange(len(new)), 1
        while len(i):
            i = i[i + step < end[i]]
            i = i[percent * length[i + step] <= 100 * length[i]]
            j = i + step
            both = length[i] + length[j]
            folded = (parity[i] ^ parity[j]).view(np.uint64)  # of signed numbers, only absolute values would be counted
            one = (half[i] ^ half[j]).view(np.uint64)
            differ = np.where(length[i] > 64, np.bitwise_count(one).astype(int) + np.bitwise_count(one ^ folded), np.bitwise_count(folded))
            # In the group of the first member in common, no more can follow than what is left of the shorter rest.
            rest = np.minimum(length[i] - place[i], length[j] - place[j])
            found = ((100 + percent) * differ <= (100 - percent) * both) & ((100 + percent) * rest >= percent * both) & (set_id[i] != set_id[j])
            near[i[found]] = near[j[found]] = True
            step += 1
        leader = np.minimum.reduceat(np.where(near, set_id, np.iinfo(np.int64).max), starts) if len(starts) else set_id
        leaders = np.repeat(leader, np.diff(np.append(starts, len(new))))
        return pa.RecordBatch.from_pydict({"leader": pa.array(leaders[near]), "set_id": pa.array(set_id[near])})

    for batch in batches:
        if len(batch):
            held.append(tuple(batch[c].to_numpy() for c in POSTING))
        if sum(len(x[0]) for x in held) >= ROWS:
            yield compare(tuple(map(np.concatenate, zip(*held, strict=True))), last=False)
    if held:
        yield compare(tuple(map(np.concatenate, zip(*held, strict=True))), last=True)


def later_matches(batches: Iterator[pa.RecordBatch], size: int, percent: int, rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The ``set_id`` of each line that is similar to an earlier one of its group.

    Rows come sorted by group (``leader``, ``left``, ``right``), document and line.
    """
    group = None
    for batch in batches:
        found = []
        for at, lines in text_chunks(batch["line"]):
            part = batch.slice(at, len(lines))
            members, bounds = shingle_sets(lines, size)
            ids, prefixes = signatures(members, bounds, rarity, percent)
            members, bounds = members.view(np.int64).tolist(), bounds.tolist()
            keys = zip(*(part[c].to_pylist() for c in ("leader", "left", "right")))
            # Where ids of documents repeat, a row may hold another text than the one meant.
            meant = (ids == part["set_id"].to_numpy()).tolist()
            for i, (key, set_id, prefix) in enumerate(zip(keys, ids.tolist(), prefixes.to_pylist())):
                if key != group:
                    group, earlier = key, _Earlier(percent)
                if meant[i] and earlier.has_similar(set_id, frozenset(members[bounds[i] : bounds[i + 1]]), prefix):
                    found.append(set_id)
        yield pa.RecordBatch.from_pydict({"set_id": pa.array(found, pa.int64())})


class _Earlier:
    """The sets of a group seen so far, found by the members of their prefixes."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.sets: dict[int, frozenset[int]] = {}
        self.index: dict[int, list[tuple[int, int]]] = {}  # member: sets with it in their prefix, and its position there

    def has_similar(self, set_id: int, members: frozenset[int], prefix: list[int]) -> bool:
        """Whether an earlier set is similar to this one, which then counts as earlier too."""
        if set_id in self.sets:
            return False
        similar = self._meets(members, prefix)
        self.sets[set_id] = members
        for p, member in enumerate(prefix):
            self.index.setdefault(member, []).append((set_id, p))
        return similar

    def _meets(self, members: frozenset[int], prefix: list[int]) -> bool:
        n, percent = len(members), self.percent
        tried: set[int] = set()
        for p, member in enumerate(prefix):
            for other, q in self.index.get(member, ()):
                m = len(self.sets[other])
                if other in tried or 100 * min(n, m) < percent * max(n, m):
                    continue
                # This is the first member in common, so no more can follow than what is left of the shorter rest.
                if (100 + percent) * min(n - p, m - q) < percent * (n + m):
                    continue
                tried.add(other)
                if (100 + percent) * len(members & self.sets[other]) >= percent * (n + m):
                    return True
        return False


def _without_lines(text: Column, gone: Column) -> Column:
    """``text`` less the lines at the places ``gone``, which rise: all stretches of lines between them."""

    def kept(lines: Column) -> Column:
        begins = F.concat(F.array(F.lit(0)), F.transform(gone, lambda i: i + 1))
        stretches = F.zip_with(begins, F.concat(gone, F.array(F.size(lines))), lambda a, b: F.slice(lines, a + 1, b - a))
        return F.array_join(F.flatten(stretches), "\n")

    # Bound to a name of its own, the text is split only once.
    return F.transform(F.array(F.split(text, "\n")), kept)[0]


def drop_repeated_lines(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without lines that are similar to an earlier line, and without documents that this leaves empty."""
    repeated = repeated_lines(docs, size, percent).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("line_no").cast("int"))).alias("lines"))
    gone = broadcast_if_small(written(repeated, "repeated-lines"))
    # As one struct, columns of any name pass the join untouched.
    joined = docs.select(F.struct("*").alias("doc")).join(gone, F.col("doc.doc_id") == F.col("doc_id"), "left")
    left = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(_without_lines(F.col("doc.text"), F.col("lines")))
    cut = joined.withColumn("left", left).where(F.col("lines").isNull() | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
    return cut.select(*[(F.col("left") if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])
