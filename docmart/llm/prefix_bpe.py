"""Byte-level BPE encoding by dynamic programming over prefixes.

Every prefix of a byte string has exactly one BPE encoding, so one number per byte
describes them all: the last token of the prefix that ends there. A token may follow
the encoding of a shorter prefix if the pair (last token before, token) is one that
BPE would leave alone. That makes appends exact without encoding anything twice, and
an edit costs only the bytes from the edit to the end of its piece.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from docmart.llm.documents import slices
from docmart.llm.tokens import PieceCache

#: How the vocabulary's texts are split before encoding; published with the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_ranks() -> str:
    """Path of the rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class PrefixEncoder:
    """BPE over one split piece. ``ranks`` maps the bytes of each token to its rank, which is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: b for b, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self._edges: dict[tuple[int, bool], list[int]] = {}
        self._pairs: dict[tuple[int, int], bool] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made this one: the last that plain BPE over its bytes leaves."""
        parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
        while len(parts) > 2:
            merged = [self.ranks.get(self.tokens[a] + self.tokens[b], 1 << 40) for a, b in zip(parts, parts[1:])]
            i = merged.index(min(merged))
            parts[i : i + 2] = [merged[i]]
        return tuple(parts) if len(parts) == 2 else None

    def _edge(self, token: int, right: bool) -> list[int]:
        """The tokens that stood at one edge of ``token`` while it was merged, in order."""
        key = (token, right)
        if key not in self._edges:
            halves = self._halves(token)
            self._edges[key] = [*self._edge(halves[right], right), token] if halves else [token]
        return self._edges[key]

    def _apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves these neighbours apart.

        Merges happen in order of rank, so the tokens at the border meet in a fixed
        order. None of the pairs that meet may have a merge that comes before the next
        merge on its own side; of equal ranks, the leftmost goes first.
        """
        a, b = self._edge(left, True), self._edge(right, False)
        i = j = 0
        never = 1 << 40
        while True:
            joined = self.ranks.get(self.tokens[a[i]] + self.tokens[b[j]], never)
            next_a = a[i + 1] if i + 1 < len(a) else never
            next_b = b[j + 1] if j + 1 < len(b) else never
            if joined < next_a and joined <= next_b:
                return False
            if next_a == next_b == never:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def extend(self, data: bytes, last: array) -> array:
        """Complete ``last`` (the last token of each non-empty prefix) for all of ``data``.

        Entries that are there must belong to the same bytes; to append, pass the longer
        data with the old table, and to edit, cut the table at the edit first.
        """
        get, pairs = self.ranks.get, self._pairs
        if len(pairs) > 1_000_000:
            pairs.clear()
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = get(data[start:end])
                if token is None:
                    continue
                if not start:
                    break
                pair = (last[start - 1], token)
                apart = pairs.get(pair)
                if apart is None:
                    apart = pairs[pair] = self._apart(*pair)
                if apart:
                    break
            last.append(token)
        return last

    def read(self, last: array) -> list[int]:
        """The encoding of the whole piece, read backwards from its last token."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        return self.read(self.extend(data, array("I")))


class EditableText:
    """An encoded text that can be changed in place, re-encoding only the pieces touched."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self._encoder, self._split = encoder, regex.compile(PATTERN)
        self.text = ""
        self._pieces: list[tuple[str, array]] = []
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of the characters from ``start`` to ``end``."""
        before, place = 0, 0
        # where a piece ends depends on two characters after it at most
        while before < len(self._pieces) and place + len(self._pieces[before][0]) + 2 <= start:
            place += len(self._pieces[before][0])
            before += 1
        old = self._pieces[before:]
        starts, at = {}, place
        for i, (piece, _) in enumerate(old):
            starts[at] = i
            at += len(piece)
        moved = len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        pieces = self._pieces[:before]
        for match in self._split.finditer(self.text, place):
            back = starts.get(match.start() - moved)
            if match.start() >= start + len(new) and back is not None:
                pieces += old[back:]
                break
            piece, table = match[0], array("I")
            if len(pieces) - before < len(old):
                known, known_table = old[len(pieces) - before]
                shared = len(os.path.commonprefix([known.encode(), piece.encode()]))
                table = known_table[:shared]
            pieces.append((piece, self._encoder.extend(piece.encode(), table)))
        self._pieces = pieces

    def ids(self) -> list[int]:
        return [i for _, table in self._pieces for i in self._encoder.read(table)]


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: base64 of a token's bytes and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def prefix_encoder(path: str) -> PrefixEncoder:
    return PrefixEncoder(load_ranks(path))


@lru_cache(maxsize=2)
def _prefix_cache(path: str) -> PieceCache:
    encoder, split = prefix_encoder(path), regex.compile(PATTERN)

    def encode_new(strings: list[str]) -> list[bytes]:
        found, before, last = {}, b"", array("I")
        # in order, each string begins like the one before, and keeps that part of its table
        for string in sorted(strings):
            ids = array("I")
            for piece in split.findall(string):
                data, shared = piece.encode(), 0
                for a, b in zip(before, data):
                    if a != b:
                        break
                    shared += 1
                del last[shared:]
                ids.extend(encoder.read(encoder.extend(data, last)))
                before = data
            found[string] = ids.tobytes()
        return [found[s] for s in strings]

    return PieceCache(encode_new)


def encode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Ids of every text: doc_id, n_tokens, ids (little-endian unsigned 32-bit).

    A null or empty text has no ids. Repeated rows are encoded each for itself.
    """
    path = ranks_path or default_ranks()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _prefix_cache(path)
        for batch in slices(batches, "text"):
            ids = cache.encode(batch.column("text").to_pylist())
            lengths = pa.array([len(i) // 4 for i in ids], type=pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lengths, pa.array(ids, type=pa.binary())], names=["doc_id", "n_tokens", "ids"]
            )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to rows of ``encode_texts``."""
    path = ranks_path or default_ranks()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = prefix_encoder(path).tokens.__getitem__
        for batch in slices(batches, "ids"):
            texts = [b"".join(map(token, array("I", i))) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, type=pa.binary())], names=[*batch.schema.names, "decoded"]
            )

    return encoded.mapInArrow(decode, "doc_id long, n_tokens long, ids binary, decoded binary")
