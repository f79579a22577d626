"""Byte-pair encoding and decoding with a table of last tokens.

For every prefix of a byte string there is exactly one token that ends the prefix's
encoding. Storing these last tokens gives the whole encoding by walking backwards,
lets bytes be appended without touching what is there, and lets an edit re-encode only
from the changed byte on.

The last token of a prefix is found from shorter prefixes: a token that ends the
prefix is right if it may follow the last token of what is before it. Two tokens may be
neighbours if merging their bytes from scratch gives the same two tokens again.

Null texts count as empty: no tokens. Rows are encoded one by one, so repeated rows get
equal results, and other columns play no part.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from marketbars.llm.words import text_chunks

# How texts are cut before merging; it belongs to the vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encodings of single pieces that a worker remembers.
CACHED_PIECES = 400_000

SCHEMA = "doc_id long, ids binary, n_tokens long, decoded binary"


class BytePairs:
    """A vocabulary of byte strings ranked by merge order."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.codes = [i.to_bytes(4, "little") for i in range(len(tokens))]
        self.longest = max(map(len, tokens))
        self.parts = [self._parts(t) for t in tokens]
        # For everything that a token may begin with: the lengths and ranks of the tokens that it ends with, longest first.
        begins = {t[:n] for t in tokens for n in range(len(t) + 1)}
        self.endings = {b: [(len(b) - i, self.ranks[b[i:]]) for i in range(len(b)) if b[i:] in self.ranks] for b in begins}
        self.neighbours: dict[tuple[int, int], bool] = {}

    def _parts(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; none for single bytes."""
        if len(token) == 1:
            return None
        pieces = [token[i : i + 1] for i in range(len(token))]
        while len(pieces) > 2:
            _, i = min((self.ranks.get(a + b, len(self.tokens)), i) for i, (a, b) in enumerate(zip(pieces, pieces[1:], strict=False)))
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
        return self.ranks[pieces[0]], self.ranks[pieces[1]]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their joined bytes are encoded.

        Undo the merges of both, latest first. If the bytes that then meet at the border
        form a token that ranks before the merge undone last, that merge would have come
        first, across the border.
        """
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) > 4 * CACHED_PIECES:
                self.neighbours.clear()
            known = self.neighbours[left, right] = self._may_follow(left, right)
        return known

    def _may_follow(self, left: int, right: int) -> bool:
        tokens, ranks, parts = self.tokens, self.ranks, self.parts
        limit = len(tokens)
        while True:
            if ranks.get(tokens[left] + tokens[right], limit) < limit:
                return False
            before, after = parts[left], parts[right]
            if before is None and after is None:
                return True
            if after is None or (before is not None and left > right):
                limit, left = left, before[1]
            else:  # of equal merges the one further left comes first, so the border's goes before this one
                limit, right = right + 1, after[0]

    def extend(self, last: list[int], text: bytes) -> list[int]:
        """Add the last tokens of the prefixes of ``text`` that ``last`` doesn't cover yet."""
        endings, may_follow = self.endings, self.may_follow
        # text[start:end] is the longest ending that a token begins with; its start never moves back.
        start = max(0, len(last) + 1 - self.longest)
        for end in range(len(last) + 1, len(text) + 1):
            while (tokens := endings.get(text[start:end])) is None:
                start += 1
            for length, token in tokens:
                if length == end or may_follow(last[end - length - 1], token):
                    last.append(token)
                    break
        return last

    def walk(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return out[::-1]

    def edit(self, last: list[int], text: bytes, first_change: int) -> list[int]:
        """The table for ``text``, which equals the old text before byte ``first_change``."""
        return self.extend(last[:first_change], text)

    def encode_piece(self, piece: bytes) -> list[int]:
        token = self.ranks.get(piece)
        return [token] if token is not None else self.walk(self.extend([], piece))

    def encode_pieces(self, pieces: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each piece with its encoding, in byte order: a table is kept as far as the next piece begins alike."""
        last, before = [], b""
        for piece in sorted(pieces):
            token = self.ranks.get(piece)
            if token is not None:
                yield piece, [token]
                continue
            same = 0
            for a, b in zip(before, piece, strict=False):
                if a != b:
                    break
                same += 1
            last, before = self.edit(last, piece, same), piece
            yield piece, self.walk(last)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def read_ranks(lines: Iterable[bytes]) -> list[bytes]:
    """The tokens of a rank file (``base64 rank`` lines), in rank order."""
    return [base64.b64decode(token) for token, _ in sorted(map(bytes.split, lines), key=lambda x: int(x[1]))]


def vocabulary(path: str = "") -> list[bytes]:
    """The tokens of the rank file at ``path``, or of the multilingual one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return read_ranks(lines)


@functools.lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...]) -> tuple[BytePairs, dict[str, bytes]]:
    """One encoder and piece cache for each worker process, kept between tasks."""
    return BytePairs(list(tokens)), {}


def encode_texts(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The encoding of each text of ``docs`` (``doc_id``, ``text``), and the bytes it decodes to.

    ``ids`` holds little-endian unsigned 32-bit token ids.
    """
    # A vocabulary has a fixed size, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, cache = _encoder(shared.value)
        split = regex.compile(pattern).findall
        for batch in batches:
            for at, texts in text_chunks(batch["text"]):
                split_texts = [split(text or "") for text in texts.to_pylist()]
                for piece, tokens in pairs.encode_pieces(map(str.encode, set().union(*split_texts).difference(cache))):
                    cache[piece.decode()] = b"".join(map(pairs.codes.__getitem__, tokens))
                ids = [b"".join(map(cache.__getitem__, pieces)) for pieces in split_texts]
                if len(cache) > CACHED_PIECES:
                    cache.clear()
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                decoded = pa.array([pairs.decode(np.frombuffer(x, "<u4")) for x in ids], pa.binary())
                columns = [batch["doc_id"].slice(at, len(texts)), pa.array(ids, pa.binary()), counts, decoded]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "n_tokens", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
