"""Removing personal data, and the terms that give it away.

Identifiers (email, IP and card numbers, phones) are found by their form. The words
of a text can reveal the same person even when the identifier is gone. How strongly
a term reveals an identifier is the information they share over the corpus: their
pointwise mutual information, as a part of the information in the identifier itself.
At 1 the term occurs only together with it. Both are counted over whole texts, copies
of a text once, and only where chance hardly explains how often they meet. Short names
and customer numbers are terms like any other. Terms over a first threshold are replaced
by a general placeholder, those over a second one are removed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.components import stored
from docmart.llm.documents import SIEVE_MASK, sieve, slices, unused
from docmart.llm.wordhash import NOT_ALPHANUMERIC, combine, hash_words, mix, scan_words
from docmart.session import work_dir

KINDS = ("email", "ip", "card", "phone")
_SEEDS = mix(np.arange(1, 9, dtype=np.uint64))  # edited copies agree in one of eight minima at least

# Runs that can't begin a match are consumed whole, so no text is scanned twice.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of every identifier, in order."""
    spans = []
    if "@" in text:
        spans += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if m[1] and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_DIGIT.findall(m[0])) <= 15:
                    spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _key(*parts: object) -> int:
    """A 64-bit key of some values."""
    return int.from_bytes(hashlib.blake2b(repr(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _entity(text: str, span: tuple[int, int, int]) -> int:
    """Key of an identifier, however it is written."""
    start, kind, end = span
    value = text[start:end].translate(_LOWER)
    return _key(kind, value if kind == 0 else "".join(_DIGIT.findall(value)) if kind > 1 else value)


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text with identifiers: these, all terms outside them, and minima of its hashed five-word runs."""
    for batch in slices(batches, "text"):
        rows = []
        for text, text_key in zip(batch.column("text").to_pylist(), batch.column("text_key").to_pylist()):
            spans = identifiers(text) if text else []
            if spans:
                words, at = set(), 0
                for start, _, end in [*spans, (len(text), 0, len(text))]:
                    words.update(_TERM.findall(text[at:start].translate(_LOWER)))
                    at = max(at, end)
                terms = sorted(words)
                hashes = hash_words(terms, NOT_ALPHANUMERIC).view(np.int64)
                found = scan_words(pa.array([text])).hashes
                minima = mix(combine(found, min(5, len(found))) ^ _SEEDS[:, None]).min(axis=1).view(np.int64)
                rows.append((text_key, sorted({_entity(text, span) for span in spans}), hashes, minima))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(zip(*rows), [pa.int64()] + [pa.list_(pa.int64())] * 3)],
                names=["text_key", "entities", "terms", "minima"],
            )


def _document_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many different texts each of the given terms occurs: term, n_term.

    Each of n copies of a text counts as one n-th.

    A filter of fixed size keeps nearly all other words from being counted; those that
    slip through are dropped by the join.
    """
    wanted = sieve(terms, "term")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = scan_words(batch.column("text"), NOT_ALPHANUMERIC)
            hits = np.flatnonzero(wanted[words.hashes & np.uint64(SIEVE_MASK)])
            text = np.searchsorted(words.bounds, hits, side="right")
            text, found = np.unique(np.stack([text.astype(np.int64) - 1, words.hashes[hits].view(np.int64)]), axis=1)
            if len(found):
                terms, at = np.unique(found, return_inverse=True)
                counts = np.bincount(at, 1 / batch.column("copies").to_numpy()[text])
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(counts)], names=["term", "n"])

    keys = docs.select(F.xxhash64("text").alias("text_key"))
    repeated = keys.groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1")
    repeated = stored(repeated, work_dir(docs.sparkSession, "repeated"), "texts")
    weighed = docs.select("text", F.xxhash64("text").alias("text_key")).join(repeated, "text_key", "left")
    weighed = weighed.select("text", F.coalesce("copies", F.lit(1)).alias("copies"))
    counted = weighed.mapInArrow(count, "term long, n double").groupBy("term").agg(F.round(F.sum("n")).alias("n_term"))
    return counted.join(terms, "term", "left_semi")


def disclosing_terms(docs: DataFrame, mentions: DataFrame, generalise_at: float, chance: float) -> DataFrame:
    """Terms that reveal an identifier: entity, term, disclosure (up to 1).

    One text alone can't tell which of its words belong to an identifier, nor can edited
    copies of it. From two on that differ, a pair counts if fewer than ``chance`` terms would be expected to meet an identifier
    as often, were all terms spread at random (Chernoff's bound).
    """
    folder = work_dir(docs.sparkSession, "disclosing")
    texts = mentions.dropDuplicates(["text_key"])
    seen = texts.select("text_key", F.explode("entities").alias("entity"))
    per_entity = seen.groupBy("entity").agg(F.count("*").alias("n_entity")).where("n_entity > 1")
    minima = [F.col("minima")[i] for i in range(len(_SEEDS))]
    differ = reduce(and_, (F.min(m) < F.max(m) for m in minima))
    pairs = stored(
        seen.join(per_entity, "entity").join(texts.select("text_key", "terms", "minima"), "text_key")
        .select("entity", "n_entity", "minima", F.explode("terms").alias("term"))
        .groupBy("entity", "n_entity", "term").agg(F.count("*").alias("n_both"), differ.alias("differ"))
        .where("differ").drop("differ"),
        folder, "pairs",
    )
    n_terms = texts.select(F.explode("terms").alias("term")).distinct().count()
    n_docs = float(docs.select(F.xxhash64("text")).distinct().count())
    expected = F.col("n_entity") * F.col("n_term") / F.lit(n_docs)
    shared = F.log(F.col("n_both") / expected)
    whole = F.log(F.lit(n_docs) / F.col("n_entity"))
    by_chance = F.lit(float(n_terms)) * F.exp(F.col("n_both") * (1 - shared) - expected)
    return (
        pairs.join(_document_counts(docs, pairs.select("term").distinct()), "term")
        .where((shared > 0) & (by_chance < chance))
        .select("entity", "term", F.try_divide(shared, whole).alias("disclosure"))
        .where(F.col("disclosure") >= generalise_at)
    )


_ADDED = {
    **{f"n_{kind}": "long" for kind in KINDS},
    "base_sha256": "string",
    "spans": "string",
    "sanitised": "string",
}


def with_sanitised(
    docs: DataFrame, generalise_at: float = 0.8, remove_at: float = 0.95, chance: float = 0.1
) -> DataFrame:
    """Find personal data in every text and add the text without it.

    Adds n_email, n_ip, n_card, n_phone, base_sha256 (of all identifiers, as
    kind:start:end joined by commas), spans (identifiers and disclosing terms, joined
    likewise) and sanitised. Identifiers become placeholders such as ``<EMAIL>``. A term
    counts as disclosing in texts that hold the identifier it reveals, and only if
    fewer than ``chance`` terms would meet an identifier as often by chance; it becomes ``<TERM>``, or nothing
    from ``remove_at`` on. A null text has no spans and stays null. Repeated rows get
    equal results. Columns that already have these names are replaced, all others stay. An
    empty table gives no rows.
    """
    docs = docs.drop(*_ADDED)
    key_column, terms_column = unused("text_key", docs.columns), unused("terms", docs.columns)
    folder = work_dir(docs.sparkSession, "sanitise")
    keyed = docs.select("text", F.xxhash64("text").alias("text_key"))
    mentions = stored(
        keyed.mapInArrow(_mentions, "text_key long, entities array<long>, terms array<long>, minima array<long>"),
        folder, "mentions",
    )
    terms = disclosing_terms(docs, mentions, generalise_at, chance)
    revealed = (
        mentions.select("text_key", F.explode("entities").alias("entity")).distinct().join(terms, "entity")
        .groupBy("text_key", "term").agg(F.max("disclosure").alias("disclosure"))
        .groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias(terms_column))
    )
    # once written its size is known, and Spark broadcasts it only if that is small
    revealed = stored(revealed.withColumnRenamed("text_key", key_column), folder, "revealed")
    joined = docs.join(revealed, F.xxhash64(docs["text"]) == revealed[key_column], "left").drop(key_column)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [_clean(t, dict(m or ()), remove_at) for t, m in zip(*(batch.column(c).to_pylist() for c in ("text", terms_column)))]
            added = [pa.array(c, type=pa.int64() if t == "long" else pa.string()) for c, t in zip(zip(*rows), _ADDED.values())]
            kept = batch.drop_columns([terms_column])
            yield pa.RecordBatch.from_arrays([*kept.columns, *added], names=[*kept.schema.names, *_ADDED])

    schema = docs.schema
    for name, kind in _ADDED.items():
        schema = schema.add(name, kind)
    return joined.mapInArrow(clean, schema)


def _clean(text: str | None, terms: dict[int, float], remove_at: float) -> tuple:
    """The values of _ADDED for one text."""
    base = identifiers(text) if text else []
    named = [(start, end, KINDS[kind], f"<{KINDS[kind].upper()}>") for start, kind, end in base]
    if terms:
        words = list(_TERM.finditer(text.translate(_LOWER)))
        for m, h in zip(words, hash_words([m[0] for m in words], NOT_ALPHANUMERIC).view(np.int64).tolist()):
            if h in terms and not any(start < m.end() and m.start() < end for start, _, end in base):
                named.append((m.start(), m.end(), "term", "" if terms[h] >= remove_at else "<TERM>"))
    listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in base)
    spans = ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in sorted(named, key=lambda s: (s[0], (*KINDS, "term").index(s[2]))))
    parts, at = [], 0
    for start, end, _, new in sorted(named):
        if start >= at:
            parts += (text[at:start], new)
        at = max(at, end)
    clean = None if text is None else "".join(parts) + text[at:]
    counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
    return (*counts, hashlib.sha256(listed.encode()).hexdigest(), spans, clean)
