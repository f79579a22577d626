"""Link embedding vectors by cosine similarity with an exact subspace join.

Vectors of length 1 are similar if their squared distance is small. Turned by a fixed
random rotation and cut into parts of a few dimensions, a close pair must be close in at
least one part, within the part's share of the squared distance. So each part is joined
by range, on cells of its first coordinate, and pairs found are verified on the whole
vectors. A pair that several parts find counts in the first of them, so pairs needn't
be collected.

Only vectors of one label and one length of array are compared. Vectors that are null or
zero, hold null, NaN or infinite values, or have no label link with nothing. Equal
vectors are linked like others. Rows that repeat an id count as one vertex whose links
are summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.components import connected, in_blocks
from marketbars.session import checkpoint_root

PART = 16  # dimensions
BLOCK = 2000  # vectors of one cell that are compared in one task


def _rotation(n: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]


def _turned(unit: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates on ``axes``; each row's are the same to the last bit whatever rows stand beside it."""
    return np.stack([(unit * axis).sum(axis=1) for axis in axes], axis=1)


def _unit(vectors: pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # squares of very large or small values stay finite
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def link_vectors(vectors: DataFrame, least: float = 0.93, block: int = BLOCK) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (``vec_id``, ``embedding``, ``label``)."""
    sound = "vec_id is not null and label is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    rows = vectors.select("vec_id", "label", "embedding").where(sound).withColumn("n", F.size("embedding"))
    checkpoint_root(vectors.sparkSession)
    apart = 2 - 2 * least + 1e-9  # squared distance of vectors that are just similar enough, and rounding

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["n"].to_numpy()
            for n in np.unique(lengths).tolist():
                some = batch.filter(pa.array(lengths == n))
                axes = _rotation(n)[::PART]
                for part, place in enumerate(_turned(_unit(some["embedding"]), axes).T):
                    width = np.sqrt(apart * min(PART, n - part * PART) / n)
                    for step in (0, 1):  # its own cell, and the next one as a visitor
                        added = {"part": np.full(len(place), part, np.int32), "cell": np.floor(place / width).astype(np.int32) + np.int32(step), "visits": np.full(len(place), step == 1)}
                        out = some
                        for name, column in added.items():
                            out = out.append_column(name, pa.array(column))
                        yield out

    dealt = rows.mapInArrow(deal, f"vec_id long, label {dict(rows.dtypes)['label']}, embedding {dict(rows.dtypes)['embedding']}, n int, part int, cell int, visits boolean")
    cell = ["label", "n", "part", "cell"]

    def compare(table: pa.Table) -> pa.Table:
        ids, own, visits = table["vec_id"].to_numpy(), table["block"].to_numpy(), table["visits"].to_numpy()
        across = table["left"][0].as_py() != table["right"][0].as_py()
        part, n = table["part"][0].as_py(), table["n"][0].as_py()
        unit = _unit(table["embedding"])
        turned = _turned(unit, _rotation(n))
        starts = np.arange(0, n, PART)
        limits = apart * np.minimum(PART, n - starts) / n
        here = turned[:, part * PART : (part + 1) * PART]
        squares = (here * here).sum(axis=1)
        links = np.zeros(len(ids), np.int64)
        label = np.arange(len(ids))
        found = []
        homes = np.flatnonzero(~visits)
        for rows in np.array_split(homes, len(homes) // 256 + 1):
            near = squares[rows, None] + squares - 2 * here[rows] @ here.T <= limits[part] + 1e-9
            near &= visits | (np.arange(len(ids)) > rows[:, None])  # each pair once
            if across:
                near &= own != own[rows, None]
            a, b = np.nonzero(near)
            a = rows[a]
            for a, b in zip(np.array_split(a, len(a) // 50_000 + 1), np.array_split(b, len(b) // 50_000 + 1), strict=True):
                within = np.add.reduceat((turned[a] - turned[b]) ** 2, starts, axis=1) <= limits
                first = within[:, part] & ~within[:, :part].any(axis=1)
                a, b = a[first], b[first]
                similar = (unit[a] * unit[b]).sum(axis=1) >= least
                found.append((a[similar], b[similar]))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        while True:  # the smallest vertex of each connected part
            low = np.minimum(label[a], label[b])
            before = label.copy()
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
            label = label[label]
            if (label == before).all():
                break
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some], "root": ids[label[some]]})

    met = in_blocks(dealt, cell, "vec_id", block).groupBy(*cell, "left", "right").applyInArrow(compare, "vec_id long, links long, root long")
    met = met.groupBy("vec_id", "root").agg(F.sum("links").alias("links")).checkpoint()
    counts = met.groupBy(F.col("vec_id").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected(met.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    joined = vectors.select("vec_id").join(counts, F.col("vec_id") == counts["id"], "left").drop("id").join(groups, F.col("vec_id") == groups["id"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
