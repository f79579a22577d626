"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it is in it.

Rows are the leaves of one tree for each part of the dataset (such as a source), in id
order. As long as a tree has several nodes on a level, every three neighbours become one
node above. The roots of the parts, in part order, are the leaves of a last tree.

A tree is cut into superblocks of consecutive nodes. Going up, each superblock is reduced
to the one node above it, and those nodes are reduced in the same way, until a single
root is left. Going down, superblocks are cogrouped with the outer nodes that their proofs
need: a task then finishes its own levels, joins both halves of each proof and folds it.
No task holds more than a superblock, however large a part is.

Rows with a null part are a part of their own, before all others. Rows of a part that
share an id are ordered by their digests, so repeated rows are leaves side by side, and
rows without an id come first. A table without rows has no root and gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.storage import written

FANOUT = 3
BLOCK_LEVELS = 6  # a superblock is this many levels high: 729 nodes
NODES = "tree string, place long, size long, digest string"
PROOFS = "tree string, place long, proof string, subroot string, root string"
RESULT = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(values: Iterable[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; a minus sign if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(digests: list[str], whole: bool, levels: int) -> Iterator[list[str]]:
    """The nodes of each level of a superblock, its own first. A ``whole`` tree ends at its root."""
    yield digests
    for _ in range(levels):
        if whole and len(digests) == 1:
            return
        digests = [_digest("".join(digests[i : i + FANOUT])) for i in range(0, len(digests), FANOUT)]
        yield digests


def _siblings(digests: list[str]) -> list[str]:
    """For each node, its run of neighbours with a star in its own place."""
    out = []
    for i in range(len(digests)):
        run = digests[i - i % FANOUT : i - i % FANOUT + FANOUT]
        run[i % FANOUT] = "*"
        out.append("".join(run))
    return out


def fold(digest: str, proof: str) -> str:
    """The root that follows from a leaf and its ``proof``: runs of siblings, from the leaf up, each ended by a space."""
    for run in proof.split():
        digest = _digest(run.replace("*", digest))
    return digest


def _ranked(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their ``place`` within their ``tree`` (from 0) and its ``size``, in ``order``.

    Rows are sorted in ranges, so a large tree spans many tasks; only counts of each range are added up.
    """
    sorted_ = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = written(sorted_.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), name)
    counts = stored.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("at").alias("from"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("tree", "range", (F.coalesce(before, F.lit(0)) - F.col("from")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return stored.join(starts, ["tree", "range"]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def with_proofs(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Each row of ``leaves`` (``id``, ``part``, ``leaf``, ``claimed``) with its proof checked.

    ``claimed`` is the digest of the row as it is found now. Added are ``subroot`` (of the
    row's part), ``root``, ``proof_sha256`` (the digest of all siblings in a row) and
    ``folded_root``, which equals the root only if the claimed digest is the leaf's.
    """
    width = FANOUT**levels
    block = F.floor(F.col("place") / width).alias("block")

    def reduce(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        size = int(nodes["size"].iloc[0])
        *_, top = _levels(nodes.sort_values("place")["digest"].tolist(), size <= width, levels)
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size // width)], "digest": top})

    def proofs(nodes: pd.DataFrame, outer: pd.DataFrame) -> list[str]:
        """The whole proof of each of ``nodes``, which come in their order."""
        *below, _ = _levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]) <= width, levels)
        found = [outer["proof"].iloc[0]]
        for digests in reversed(below):
            found = [f"{run} {found[i // FANOUT]}" for i, run in enumerate(_siblings(digests))]
        return found

    def descend(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        return nodes[["tree", "place"]].assign(proof=proofs(nodes, outer), subroot=outer["subroot"].iloc[0], root=outer["root"].iloc[0])

    def finish(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        found = proofs(nodes, outer)
        return nodes[["id", "leaf"]].assign(
            subroot=outer["subroot"].iloc[0],
            root=outer["root"].iloc[0],
            proof_sha256=[_digest(p.replace("*", "").replace(" ", "")) for p in found],
            folded_root=[fold(*x) for x in zip(nodes["claimed"], found, strict=True)],
        )

    def climb(nodes: DataFrame) -> list[DataFrame]:
        """``nodes`` and the layers above them, up to one node for each tree."""
        layers, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
        while largest > 1:
            layers.append(written(layers[-1].select("tree", "place", "size", "digest").groupBy("tree", block).applyInPandas(reduce, NODES), "manifest-nodes"))
            largest = -(-largest // width)
        return layers

    # Parts in byte order, the null part first.
    tree = F.coalesce(F.concat(F.lit("="), "part"), F.lit(""))
    rows = _ranked(leaves.select("id", "leaf", "claimed", tree.alias("tree"), F.col("leaf").alias("digest")), ["id", "leaf", "claimed"], "manifest-leaves")
    parts = climb(rows)
    roots = parts[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest")
    tops = climb(_ranked(roots, ["part"], "manifest-parts"))

    outer = tops[-1].select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))

    def down(nodes: DataFrame, outer: DataFrame) -> DataFrame:
        return nodes.groupBy("tree", block).cogroup(outer.groupBy("tree", "place")).applyInPandas(descend, PROOFS)

    for nodes in reversed(tops[:-1]):
        outer = down(nodes, outer)
    outer = tops[0].join(outer.select("place", "proof", "root"), "place").select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(parts[1:-1]):
        outer = down(nodes, outer)
    # Ids travel as text: pandas would round large numbers beside nulls.
    rows = rows.withColumn("id", F.col("id").cast("string"))
    checked = rows.groupBy("tree", block).cogroup(outer.groupBy("tree", "place")).applyInPandas(finish, RESULT)
    return checked.withColumn("id", F.col("id").cast(leaves.schema["id"].dataType))
