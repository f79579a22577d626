"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from marketbars.llm.manifest import fold, row_digest, with_proofs

H = lambda text: hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the siblings before and after it on every level."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for proof, i in zip(proofs, at, strict=True):
            run = i - i % 3
            proof.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])))
        nodes = [H("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 6])
@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 4, "b": 1, "é": 3, "": 10, "Z": 82}])
def test_proofs_equal_those_of_a_plain_tree(spark, levels, sizes):
    rows = [(None if i == 1 and part == "Z" else i // 2 * 5, part, H(f"{part} {i // 2}")) for part, n in sizes.items() for i in range(n)]
    data = [(i, part, leaf, H("changed") if i == 10 else leaf, 1, "x") for i, part, leaf in rows]
    leaves = spark.createDataFrame(data, "id long, part string, leaf string, claimed string, place int, root string").repartition(5)
    got = with_proofs(leaves, levels)

    want, parts = [], sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    trees = {}
    for part in parts:
        members = sorted(((i, leaf) for i, p, leaf in rows if p == part), key=lambda x: (x[0] is not None, x))
        trees[part] = members, *plain_tree([leaf for _, leaf in members])
    root, above = plain_tree([trees[part][1] for part in parts])
    for part, outer in zip(parts, above, strict=True):
        members, subroot, proofs = trees[part]
        for (i, leaf), proof in zip(members, proofs, strict=True):
            folded = H("changed") if i == 10 else leaf
            for before, after in proof + outer:
                folded = H(before + folded + after)
            want.append((i, leaf, subroot, root, H("".join(a + b for a, b in proof + outer)), folded))
            assert (folded == root) == (i != 10)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_row_digest_tells_nulls_blanks_and_borders_apart(spark):
    rows = [(1, "é", None), (None, "", "a"), (12, "3", "4"), (1, "23", "4")]
    got = spark.createDataFrame(rows, "a long, b string, c string").select(row_digest([F.col("a"), F.col("b"), F.col("c")]).alias("d"))
    assert [r.d for r in got.collect()] == [H("1:12:é-"), H("-0:1:a"), H("2:121:31:4"), H("1:12:231:4")]


def test_fold_puts_a_digest_between_its_siblings():
    assert fold("b", "a*c * ") == H(H("abc"))
    assert fold("b", "") == "b"


def test_no_rows_have_no_proofs(spark):
    assert with_proofs(spark.createDataFrame([], "id long, part string, leaf string, claimed string")).collect() == []
