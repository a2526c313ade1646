"""Token ids of whole texts from a byte-level BPE file of the ``tokenizers`` library.

Byte-level BPE never merges across a single space that stands before a
non-space character, so a text can be cut there and each piece encoded by
itself. Pieces repeat, so most are answered from a bounded cache and only new
ones reach the tokenizer.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa

from docmart.llm.wordhash import hash_spans, text_buffer

_BREAK = re.compile(r" (?=\S)")
_MARKS = ".,!?|*%$&#;:"
_CACHED = 800_000
_SEGMENT = 1 << 20


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def segments(text: str, size: int = _SEGMENT) -> Iterator[str]:
    """Cut a long text at places where no token can cross."""
    start = 0
    while len(text) - start > size:
        cut = _BREAK.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class PieceCache:
    """Encode texts piece by piece, remembering up to ``most`` pieces.

    ``encode_new`` turns a list of new strings into the ids of each, as bytes.
    """

    def __init__(self, encode_new, most: int = _CACHED):
        self._encode_new, self._most = encode_new, most
        self._after_space: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {"": b""}

    def _learn(self, pieces: set[str]) -> None:
        known = self._after_space
        if len(known) + len(pieces) > self._most:
            known.clear()
        new = [p for p in pieces if p not in known]
        # marks after a letter or digit are always tokens of their own
        cores = [c if (c := p.rstrip(_MARKS)) and c[-1].isalnum() else p for p in new]
        missing = list({c for c in cores if c not in known})
        for many in iter(lambda rest=iter(missing): list(islice(rest, 10_000)), []):
            known.update(zip(many, self._encode_new([" " + c for c in many])))
        tails = {p[len(c) :] for p, c in zip(new, cores)} - self._marks.keys()
        if tails:
            if len(self._marks) + len(tails) > self._most:
                self._marks = {"": b""}
                tails = {p[len(c) :] for p, c in zip(new, cores)} - {""}
            tails = list(tails)
            self._marks.update(zip(tails, self._encode_new(tails)))
        for p, c in zip(new, cores):
            if p is not c:
                known[p] = known[c] + self._marks[p[len(c) :]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text as little-endian 32-bit integers; a null text has none."""
        out = []
        for text in texts:
            parts = []
            for segment in segments(text) if text else ():
                head, *pieces = _BREAK.split(segment)
                if head:
                    parts += self._encode_new([head])
                parts.append(pieces)
            out.append(parts)
        lists = [p for parts in out for p in parts if isinstance(p, list)]
        new = set(chain.from_iterable(lists))
        if not new <= self._after_space.keys():
            self._learn(new)
        get = self._after_space.__getitem__
        return [b"".join(p if isinstance(p, bytes) else b"".join(map(get, p)) for p in parts) for parts in out]


_LONGEST = 100  # characters of a piece that is worth taking apart
_REMEMBERED = 1_500_000  # pieces; with their ids they take about 50 MB

#: Bytes that can't begin white space, nor be one. A few others can't either, but fewer cuts do no harm.
_SOLID = np.ones(256, dtype=bool)
_SOLID[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
_MARK, _ALNUM = (np.isin(np.arange(256), list(chars)) for chars in (_MARKS.encode(), (string.digits + string.ascii_letters).encode()))


class BatchEncoder:
    """Encode many texts at once: their pieces are found, hashed and put together as arrays.

    So only new pieces are looked at one by one. The ids of earlier ones are kept in arrays,
    by 64-bit hash, until these are full; then it starts again with empty ones.
    """

    def __init__(self, encode_new):
        self._encode_new = encode_new
        self._pieces = PieceCache(encode_new, most=100_000)
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # in order
        self._places = np.zeros((2, 0), np.int64)  # first of its ids, and how many
        self._ids = np.zeros(0, np.uint32)

    def _remember(self, hashes: np.ndarray, ids: list[bytes]) -> None:
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        places = np.stack([len(self._ids) + np.cumsum(sizes) - sizes, sizes])
        self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(ids), np.uint32)])
        both = np.concatenate([self._hashes, hashes])
        order = np.argsort(both, kind="stable")  # two sorted runs
        self._hashes, self._places = both[order], np.concatenate([self._places, places], axis=1)[:, order]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is, and whether it is there."""
        at = np.searchsorted(self._hashes, hashes)
        inside = at < len(self._hashes)
        inside[inside] = self._hashes[at[inside]] == hashes[inside]
        return at, inside

    def _encode_strings(self, strings: list[str]) -> list[bytes]:
        words = [s[0] == " " and len(s) <= _LONGEST for s in strings]
        tails = {s[1:] for s, is_word in zip(strings, words) if is_word}
        if tails:
            self._pieces._learn(tails)
        others = iter(self._encode_new([s for s, is_word in zip(strings, words) if not is_word]))
        known = self._pieces._after_space
        return [known[s[1:]] if is_word else next(others) for s, is_word in zip(strings, words)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text as little-endian 32-bit integers; a null text has none."""
        data, offsets = text_buffer(pa.array(texts, type=pa.large_string()))
        if not len(data):
            return [b""] * len(texts)
        cuts = np.zeros(len(data), dtype=bool)
        cuts[:-1] = (data[:-1] == 0x20) & _SOLID[data[1:]]
        cuts[1:] |= _ALNUM[data[:-1]] & _MARK[data[1:]]
        filled = offsets[:-1] < offsets[1:]
        cuts[offsets[1:][filled] - 1] &= data[offsets[1:][filled] - 1] != 0x20  # what follows belongs to another text
        cuts[offsets[:-1][filled]] = True
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], len(data))
        hashes, first, piece = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) + len(hashes) > _REMEMBERED or len(self._ids) > 4 * _REMEMBERED:
            self._forget()
        missing = ~self._find(hashes)[1]
        if missing.any():
            text, at = data.tobytes(), first[missing]
            strings = [text[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            self._remember(hashes[missing], self._encode_strings(strings))
        # every piece's ids are a stretch of all known ones
        before, lengths = self._places[:, self._find(hashes)[0][piece]]
        after = np.append(0, np.cumsum(lengths))
        found = self._ids[np.repeat(before - after[:-1], lengths) + np.arange(after[-1])].tobytes()
        bounds = (4 * after[np.searchsorted(starts, offsets)]).tolist()
        return [found[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others follow from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def token_cache(path: str) -> BatchEncoder:
    """The encoder for one tokenizer file, kept for the life of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    model, symbols = tokenizer.model, _byte_symbols()

    def encode_new(strings: list[str]) -> list[bytes]:
        # letters after a space are one word to the tokenizer, so its model can take them directly
        whole = {i for i, s in enumerate(strings) if s[0] == " " and s[1:].isalpha()}
        rest = iter(tokenizer.encode_batch_fast([s for i, s in enumerate(strings) if i not in whole], add_special_tokens=False))
        return [
            array(
                "I",
                [t.id for t in model.tokenize(s.encode().decode("latin-1").translate(symbols))] if i in whole else next(rest).ids,
            ).tobytes()
            for i, s in enumerate(strings)
        ]

    return BatchEncoder(encode_new)
