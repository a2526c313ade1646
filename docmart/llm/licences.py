"""Licence notices found through a positional index of rare words.

Notices are short texts with key phrases that they must contain. The index holds the
rarest words of these phrases (highest inverse document frequency over the corpus) and
where in the notice each stands. Only those words are looked up in a file. Where all of
a notice's rare words stand at about the distances that the notice gives them, its key
phrases are checked word by word. Around the phrases, words may be added, changed or
left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.documents import slices
from docmart.llm.wordhash import NOT_ALPHANUMERIC, Words, hash_words, scan_words

#: Phrases whose every place is reported, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class Notice(NamedTuple):
    """A licence notice, and its key phrases: parts of it that must stand in a file word by word."""

    label: str
    text: str
    required: tuple[str, ...]


#: Customary notices, in lower case without punctuation.
NOTICES = (
    Notice("mit-notice", "released under the mit license", ("the mit license",)),
    Notice(
        "mit-terms",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction",
        ("permission is hereby granted", "free of charge"),
    ),
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "2 0")),
    Notice(
        "gpl-3.0",
        "this work is licensed under the gnu general public license version 3",
        ("general public license", "version 3"),
    ),
    Notice(
        "gpl-terms",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation",
        ("free software", "redistribute it", "general public license"),
    ),
    Notice(
        "bsd-terms",
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
        ("redistribution and use", "source and binary forms"),
    ),
    Notice(
        "mpl-2.0",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        ("mozilla public license", "2 0"),
    ),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", ("cc by nc 4 0",)),
    Notice("cc-by-4.0", "licensed under cc by 4 0", ("cc by 4 0",)),
    Notice("all-rights-reserved", "all rights reserved", ("all rights reserved",)),
)


#: Rare words of a notice that are looked up.
_ANCHORS = 3


class Template(NamedTuple):
    """A text to be found. Places are counted in words from its beginning."""

    label: str
    base: bool
    hashes: np.ndarray
    weights: np.ndarray
    phrases: tuple[tuple[int, int], ...]  #: first and last place (exclusive) of each key phrase
    anchors: tuple[int, ...]  #: places of its rarest words, rarest first
    drift: int  #: by how many words parts of it may have moved


def word_frequencies(docs: DataFrame, words: list[str]) -> tuple[int, dict[str, int]]:
    """Number of documents, and in how many each of the given words occurs."""
    known = np.unique(hash_words(words, NOT_ALPHANUMERIC))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, found = 0, np.zeros(len(known), dtype=np.int64)
        for batch in slices(batches, "text"):
            scanned = scan_words(batch.column("text"), NOT_ALPHANUMERIC)
            place = np.minimum(np.searchsorted(known, scanned.hashes), len(known) - 1)
            hits = np.flatnonzero(known[place] == scanned.hashes)
            text = np.searchsorted(scanned.bounds, hits, side="right")
            pairs = np.unique(text * len(known) + place[hits])
            found += np.bincount(pairs % len(known), minlength=len(known))
            n += batch.num_rows
        hashes = pa.array(np.append(known, 0).view(np.int64))
        yield pa.RecordBatch.from_arrays([hashes, pa.array(np.append(found, n))], names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    by_hash = {r.word % (1 << 64): r.n for r in counts.collect()}  # one row per known word
    return by_hash.pop(0, 0), {w: by_hash.get(int(h), 0) for w, h in zip(words, hash_words(words, NOT_ALPHANUMERIC))}


def _place_of(phrase: list[str], words: list[str]) -> tuple[int, int]:
    at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
    return at, at + len(phrase)


def compile_templates(n_docs: int, frequencies: dict[str, int], notices: tuple[Notice, ...] = NOTICES) -> list[Template]:
    """Give each notice and phrase the weights and the rare words that the corpus suggests."""
    weight = lambda word: math.log((n_docs + 1) / (frequencies[word] + 0.5))
    templates = []
    texts = [(Notice(label, phrase, (phrase,)), True) for phrase, label in PHRASES.items()]
    for notice, base in texts + [(n, False) for n in notices]:
        words = notice.text.split()
        phrases = tuple(_place_of(phrase.split(), words) for phrase in notice.required)
        places = sorted((i for first, last in phrases for i in range(first, last)), key=lambda i: (-weight(words[i]), i))
        drift = 0 if base else 2 + len(words) // 10
        weights = np.array([weight(w) for w in words])
        hashes = hash_words(words, NOT_ALPHANUMERIC)
        templates.append(Template(notice.label, base, hashes, weights, phrases, tuple(places[:_ANCHORS]), drift))
    return templates


def _near(postings: np.ndarray, places: np.ndarray, drift: int) -> np.ndarray:
    """Which places have a posting at most ``drift`` words away."""
    return np.searchsorted(postings, places + drift, side="right") > np.searchsorted(postings, places - drift)


def _places(template: Template, words: Words, postings: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts that hold a template, where it begins in each, and the weighted share of its words there."""
    rarest, *others = template.anchors
    start = postings[int(template.hashes[rarest])] - rarest
    for place in others:
        start = start[_near(postings[int(template.hashes[place])], start + place, template.drift)]
    text = np.searchsorted(words.bounds, start + rarest, side="right") - 1
    first, last = words.bounds[text], words.bounds[text + 1]

    shifts = range(-template.drift, template.drift + 1)
    matched = np.zeros((len(shifts), len(template.hashes), len(start)), dtype=bool)
    for shift, found in zip(shifts, matched):
        for i, h in enumerate(template.hashes):
            at = start + i + shift
            inside = (at >= first) & (at < last)
            found[i, inside] = words.hashes[at[inside]] == h
    good = np.ones(len(start), dtype=bool)
    for begin, end in template.phrases:
        good &= matched[:, begin:end].all(axis=1).any(axis=0)
    shares = template.weights @ matched.any(axis=0)[:, good] / template.weights.sum()
    return text[good], (start - first)[good], shares


_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double"
)
_NAMES = [field.split()[0] for field in _SCHEMA.split(", ")]
_TYPES = [*[pa.int64()] * 5, pa.string(), pa.string(), pa.float64()]


def scan_licences(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence phrases and notices in every text.

    Returns doc_id, n_words, n_base (places of PHRASES), first_word and last_word (their
    smallest and largest start, null without any), base_labels, labels (those of
    the notices too) and score (0 to 1: the best match of a notice, by weight of its words;
    a phrase alone counts half). Words are runs of letters, digits and non-ASCII
    characters, lower-cased A-Z. A null text is empty. Repeated rows get equal results, an
    empty table gives an empty one, and further columns of the documents are left out.
    """
    vocabulary = sorted({w for n in notices for w in n.text.split()} | {w for p in PHRASES for w in p.split()})
    templates = compile_templates(*word_frequencies(docs, vocabulary), notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = np.unique(np.concatenate([t.hashes[list(t.anchors)] for t in templates]))
        for batch in slices(batches, "text"):
            words = scan_words(batch.column("text"), NOT_ALPHANUMERIC)
            place = np.minimum(np.searchsorted(index, words.hashes), len(index) - 1)
            rare = np.flatnonzero(index[place] == words.hashes)
            postings = {int(h): rare[place[rare] == i] for i, h in enumerate(index)}
            base: dict[int, list[int]] = {}
            labels: dict[int, set[str]] = {}
            base_labels: dict[int, set[str]] = {}
            scores = np.zeros(batch.num_rows)
            for template in templates:
                for own, start, share in zip(*map(np.ndarray.tolist, _places(template, words, postings))):
                    labels.setdefault(own, set()).add(template.label)
                    if template.base:
                        base.setdefault(own, []).append(start)
                        base_labels.setdefault(own, set()).add(template.label)
                    scores[own] = max(scores[own], min(1.0, share / 2 if template.base else share))
            rows = range(batch.num_rows)
            columns = [
                batch.column("doc_id"),
                np.diff(words.bounds),
                [len(base.get(i, ())) for i in rows],
                [min(base[i]) if i in base else None for i in rows],
                [max(base[i]) if i in base else None for i in rows],
                [",".join(sorted(base_labels.get(i, ()))) for i in rows],
                [",".join(sorted(labels.get(i, ()))) for i in rows],
                scores,
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) if not isinstance(c, pa.Array) else c for c, t in zip(columns, _TYPES)], names=_NAMES)

    return docs.select("doc_id", "text").mapInArrow(scan, _SCHEMA)
