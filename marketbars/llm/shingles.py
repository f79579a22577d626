"""Sets of word runs, and groups of sets that may be similar.

Two sets of high Jaccard similarity share a member among the first few of each, in any
order that all sets agree on. With rare members first these prefixes seldom meet by
chance, so grouping sets by shared prefix members leaves little to compare.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.rarity import bucket
from marketbars.llm.words import hash_windows, hash_words, mix, split_words


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in the texts, in no order, and the text of each.

    Letters A to Z are lower-cased. A text of fewer words has one run, of all its words;
    one without words has none.
    """
    words = split_words(texts, lower=True)
    hashes, counts = hash_words(words), words.counts()
    runs, at = hash_windows(hashes, words.first, size)
    found, where = [runs], [at]
    for n in np.unique(counts[(counts > 0) & (counts < size)]).tolist():
        begins = words.first[:-1][counts == n]
        runs, _ = hash_windows(hashes[begins[:, None] + np.arange(n)].ravel(), np.arange(len(begins) + 1) * n, n)
        found.append(mix(runs + np.uint64(n)))
        where.append(begins)
    runs, at = np.concatenate(found), np.concatenate(where)
    return runs, np.repeat(np.arange(len(counts)), counts)[at]


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct :func:`shingles` of each text, and each text's offsets into them."""
    runs, doc = shingles(texts, size)
    order = np.argsort(runs)
    order = order[np.argsort(doc[order].astype(np.uint16 if len(texts) < 1 << 16 else np.int64), kind="stable")]
    runs, doc = runs[order], doc[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (doc[1:] != doc[:-1])
    return runs[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def signatures(members: np.ndarray, bounds: np.ndarray, rarity: np.ndarray, percent: int) -> tuple[np.ndarray, pa.Array]:
    """A fingerprint of each set, and the members in its prefix for a similarity of ``percent``.

    Sets with equal fingerprints of 64 bits are taken as equal.
    """
    sizes = np.diff(bounds)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members + np.uint64(1)))])
    fingerprints = mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64))
    doc = np.repeat(np.arange(len(sizes)), sizes)
    # Members are sorted by hash within their set; two stable sorts put the rare ones first.
    order = np.argsort(rarity[bucket(members)], kind="stable")
    order = order[np.argsort(doc[order].astype(np.uint16 if len(sizes) < 1 << 16 else np.int64), kind="stable")]
    lengths = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
    rank = np.arange(len(members)) - np.repeat(bounds[:-1], sizes)
    taken = members[order[rank < np.repeat(lengths, sizes)]]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return fingerprints.view(np.int64), pa.ListArray.from_arrays(pa.array(offsets), pa.array(taken.view(np.int64)))


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``leader`` and ``set_id`` for sets (``set_id``, ``prefix``) that share a prefix member with another set.

    The leader of a member is the smallest set that has it in its prefix. Sets that
    share the member get the same leader and so meet in its group, while near copies,
    which share most members, meet in few groups.
    """
    postings = sets.select("set_id", F.explode("prefix").alias("member"))
    shared = postings.groupBy("member").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")).where("leader < last")
    return postings.join(shared, "member").select("leader", "set_id").distinct()
