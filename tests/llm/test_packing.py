"""Packing: every token of every document has a place, and sequences are nearly full."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketbars.llm.packing import best_fit, english_vocabulary, pack_documents

DDL = "doc_id long, text string, length int, members string, used int, group int"
ODD = [None, "", " \n\t ", "<|endoftext|> it's", "é 😀   x\x85y", "a   b \n\n c  ", "x" * 5000, "9" * 40, "don't DON'T we'll 3rd §§!!"]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeghinorstu", k=rng.randint(1, 9))) for _ in range(300)]
    made = [" ".join(rng.choices(words, k=rng.choice([1, 5, 20, 60, 150]))) for _ in range(150)]
    return [*enumerate(ODD + made), (7, "a repeated id"), (7, "a repeated id"), (None, "no id")]


def ids_of(texts) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for _, t in texts]


@pytest.mark.parametrize("group", [4000, 5])
def test_pieces_hold_all_tokens_and_fill_their_sequences(spark, texts, group):
    docs = spark.createDataFrame([(*row, 1, "x", 2, 3) for row in texts], DDL).repartition(4)
    rows = pack_documents(docs, english_vocabulary(), length=128, group=group).collect()

    want = []
    for (doc_id, _), ids in zip(texts, ids_of(texts), strict=True):
        cuts = [0, *range(len(ids) % 128 or 128, len(ids), 128), len(ids)]
        want += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    order = lambda rows: sorted(rows, key=str)
    assert order(tuple(r)[:5] for r in rows) == order(want)

    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for members in sequences.values():
        members.sort()
        assert [a for a, _ in members] == [sum(n for _, n in members[:i]) for i in range(len(members))]
        assert sum(n for _, n in members) <= 128
    least = best_fit(np.array([r.length for r in rows]), 128).max() + 1
    assert len(sequences) <= (1.03 if group == 4000 else 1.15) * least


def test_best_fit_prefers_the_fullest_bin():
    assert best_fit(np.array([4, 6, 7, 3, 10]), 10).tolist() == [2, 2, 1, 1, 0]
    assert best_fit(np.array([], np.int64), 10).tolist() == []


def test_pieces_that_never_fit_together_end_the_rounds(spark):
    docs = spark.createDataFrame([(i, "a " * 70) for i in range(60)], "doc_id long, text string").repartition(6)
    rows = pack_documents(docs, english_vocabulary(), length=128, group=7).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) == 60


def test_no_documents_give_no_sequences(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), english_vocabulary()).collect() == []
