"""Rules, personal data, fingerprints, shards and licences against plain Python."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest

from docmart.llm.licences import PHRASES, scan_licences
from docmart.llm.quality import RULES, Rule, with_quality
from docmart.llm.sanitise import identifiers, with_sanitised
from docmart.llm.sharding import with_shard, write_shards
from docmart.llm.syncmers import edit_fingerprints, fingerprint, likeness
from tests.llm.odd_rows import no_documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def small_docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


def measured(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    covered = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 5)}
    counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    return (*counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0])


def test_quality_measures(spark, small_docs):
    repeats = spark.createDataFrame([(1, "a b c d e f " * 9), (2, "x " * 30), (3, "same line\n" * 3 + "a # b")], "doc_id long, text string")
    for docs in (small_docs, odd_documents(spark), repeats):
        for r in with_quality(docs).collect():
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measured(r.text or "")
            assert r.kept == (not r.base_failed and not r.failed_rules)
    assert with_quality(no_documents(spark)).count() == 0


def test_quality_rules_are_a_table(spark):
    clean = "the cat sat on the mat and it was warm " * 1 + "so nobody moved until the evening came"
    docs = spark.createDataFrame([(1, clean), (2, clean + " #" * 9)], "doc_id long, text string")
    verdicts = {r.doc_id: r.failed_rules for r in with_quality(docs).collect()}
    assert verdicts == {1: [], 2: ["symbols"]}
    strict = (*RULES, Rule("long_words", "mean_word_chars", low=9))
    assert with_quality(docs, strict).where("kept").count() == 0


def test_identifiers():
    # all numbers and addresses are made up; the card number is a public test number
    text = "a.b@c.example.com_d@e.fr 300.1.1.1 10.0.0.255.7 card 4111 1111 1111 1111, +1 (555) 010-9999 x@y 4111111111111112"
    found = [("email ip card phone".split()[k], text[s:e]) for s, k, e in identifiers(text)]
    assert found == [
        ("email", "a.b@c.example.com"), ("email", "_d@e.fr"), ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert identifiers("@" + "a" * 200_000 + " " + "1" * 200_000) == []


def test_terms_that_disclose(spark):
    # invented people: "zorblatt" is only ever seen with one address, in different surroundings
    noise = [f"ordinary text number {i} about nothing at all" for i in range(60)]
    told = [f"{w} {w}er wrote zorblatt at zo@example.com {w}ly {w}ish today" for w in ("green", "quick", "small", "loud")]
    copies = ["unique quibbix near qu@example.com said once"] * 5
    docs = spark.createDataFrame(list(enumerate(noise + told + copies + [None, ""])), "doc_id long, text string")
    rows = {r.doc_id: r for r in with_sanitised(docs, remove_at=2.0).collect()}
    assert rows[60].sanitised == "green greener wrote <TERM> at <EMAIL> greenly greenish today".replace("wrote", "<TERM>").replace("at <", "at <").replace("today", "<TERM>")
    assert "term:" in rows[60].spans and "email:" in rows[60].spans and rows[60].n_email == 1
    start = told[0].index("zo@")
    assert rows[60].base_sha256 == hashlib.sha256(f"email:{start}:{start + 14}".encode()).hexdigest()
    assert rows[64].sanitised == "unique quibbix near <EMAIL> said once"
    assert all(rows[i].sanitised == noise[i] and rows[i].spans == "" for i in range(60))
    assert rows[69].sanitised is None and rows[70].sanitised == ""
    odd = odd_documents(spark)
    assert with_sanitised(odd).count() == odd.count() and with_sanitised(no_documents(spark)).count() == 0


def test_terms_far_from_rare_or_signed_identifiers(spark):
    # invented people: one is named far from an address seen twice, the other in a fixed signature
    noise = [f"plain{i} text{i} on nothing at all" for i in range(300)]
    far = [f"quibbix {' '.join(f'{w}{i}' for i in range(40))} qu@example.com" for w in ("red", "blue")]
    signed = [f"letter{i} on matter{i} regards zorblatt zo@example.com phone" for i in range(20)]
    edited = [f"{' '.join(f'same{i}' for i in range(60))} ed@example.com {end}" for end in ("first", "second")]
    docs = spark.createDataFrame(list(enumerate(noise + far + far + signed + edited)), "doc_id long, text string")
    rows = {r.doc_id: r.sanitised for r in with_sanitised(docs, remove_at=2.0).collect()}
    assert all(rows[300 + i] == far[i % 2].replace("quibbix", "<TERM>").replace("qu@example.com", "<EMAIL>") for i in range(4))
    assert all("zorblatt" not in rows[304 + i] and f"letter{i} on matter{i}" in rows[304 + i] for i in range(20))
    assert all(rows[i] == noise[i] for i in range(300))
    assert all(rows[324 + i] == edited[i].replace("ed@example.com", "<EMAIL>") for i in range(2))


def test_short_names_and_numbers_disclose(spark):
    # an invented person, known by a name of two letters and a customer number
    noise = [f"order {i} of item {i + 1000} is on its way to us" for i in range(300)]
    told = [f"{w}{w} to Li at li@example.com is {w}er 48213 {w}ly" for w in ("green", "quick", "small", "loud", "new", "old")]
    docs = spark.createDataFrame(list(enumerate(noise + told)), "doc_id long, text string")
    rows = {r.doc_id: r.sanitised for r in with_sanitised(docs, remove_at=2.0).collect()}
    assert all(rows[i] == noise[i] for i in range(300))
    for i in range(300, 306):
        assert "Li " not in rows[i] and "48213" not in rows[i] and " to <TERM>" in rows[i] and " is " in rows[i]


def test_fingerprints(spark, small_docs):
    for docs in (small_docs, odd_documents(spark).dropDuplicates(["doc_id"]), small_docs.limit(1)):
        rows = docs.select("doc_id", "text").collect()
        order = sorted(rows, key=lambda r: -1 if r.doc_id is None else r.doc_id)
        found = {r.doc_id: r for r in edit_fingerprints(docs).collect()}
        assert len(found) == len(rows)
        for r, follower in zip(order, order[1:] + order[:1]):
            text, after, got = r.text or "", follower.text or "", found[r.doc_id]
            edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
            assert got.n_chars == len(text) and got.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert got.fingerprint == str(fingerprint(text)) and got.edited_fingerprint == str(fingerprint(edited))
            assert got.near_next == likeness(fingerprint(text), fingerprint(after))
    assert edit_fingerprints(no_documents(spark)).count() == 0


def test_likeness():
    words = [f"{i * 7919 % 10007}" for i in range(4000)]
    text, other = " ".join(words[:2000]), " ".join(words[2000:])
    own = fingerprint(text)
    assert likeness(own, fingerprint(text)) == 1 and likeness(own, fingerprint(other)) < 0.1
    assert 0.3 < likeness(own, fingerprint(text[: len(text) // 2] + other[: len(text) // 2])) < 0.7
    assert likeness(own, fingerprint("new beginning " + text)) > 0.8
    assert likeness(fingerprint(""), fingerprint("")) == 1 and likeness(own, fingerprint("")) == 0


def test_likeness_of_a_long_text_with_many_insertions():
    words = [f"{i * 7919 % 100003}" for i in range(20_000)]
    edited = [w for i, word in enumerate(words) for w in ([word, "insert"] if i % 100 == 0 else [word])]
    assert likeness(fingerprint(" ".join(words)), fingerprint(" ".join(edited))) > 0.85


def test_likeness_shows_a_passage_that_long_texts_share():
    words = [f"{i * 7919 % 100003}" for i in range(42_400)]
    one, other = words[2400:22_400], words[22_400:]
    apart = likeness(*(fingerprint(" ".join(w)) for w in (one, other)))
    for first in range(0, 2400, 300):
        passage = words[first : first + 300]
        texts = [" ".join(w[:at] + passage + w[at:]) for w, at in ((one, 5000), (other, 12_000))]
        assert likeness(*map(fingerprint, texts)) > apart


def test_shards_fit_their_limit(spark, small_docs, scratch_dir):
    for docs, limit in ((small_docs, 20_000), (odd_documents(spark), 500)):
        rows = with_shard(docs, limit).collect()
        assert len(rows) == docs.count()
        shards = defaultdict(list)
        for r in rows:
            shards[r.shard].append(r)
        assert len(shards) > 3
        for own in shards.values():
            assert sum(r.n_bytes for r in own) <= limit or len({(r.doc_id, r.text) for r in own}) == 1
            assert len({r.shard_depth for r in own}) == 1
    whole = with_shard(small_docs, 1 << 40).collect()
    assert {(r.shard, r.shard_depth) for r in whole} == {(0, 0)}
    write_shards(small_docs, f"{scratch_dir}/shards", 20_000)
    back = spark.read.parquet(f"{scratch_dir}/shards").select(small_docs.columns)
    assert back.exceptAll(small_docs).isEmpty() and back.count() == small_docs.count()
    assert with_shard(no_documents(spark), 10).count() == 0


def test_columns_named_like_internal_ones_stay(spark):
    schema = "doc_id long, text string, text_key string, terms string, _key string, _terms string, place string, Place_ string, _place string"
    docs = spark.createDataFrame([(1, "write to a@example.com", *"abcdefg"), (2, None, *"abcdefg")], schema)
    for result in (with_sanitised(docs), with_shard(docs, 5)):
        assert result.select(docs.columns).exceptAll(docs).isEmpty() and result.count() == 2


def test_licences(spark, small_docs):
    made = spark.createDataFrame(
        [
            (1, "MIT License, the Apache-License and a (mit) license"),
            (2, "license"),
            (3, "Licensed under the Apache License, Version 2.0 (the License)"),
            (4, "mit"),
            (5, "License. All rights reserved. General Public"),
            (6, "License Apache"),
        ],
        "doc_id long, text string",
    )
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for docs in (made, small_docs, odd_documents(spark)):
        texts = defaultdict(set)
        for r in docs.collect():
            texts[r.doc_id].add(r.text)
        for r in scan_licences(docs).where("doc_id is not null").collect():
            (text,) = texts[r.doc_id]
            words = split.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
            places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
            starts = [i for i, _ in places]
            assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
            assert r.base_labels == ",".join(sorted({label for _, label in places})) and 0 <= r.score <= 1
    labels = {r.doc_id: r.labels for r in scan_licences(made).collect()}
    assert labels == {1: "apache,mit", 2: "", 3: "apache,apache-2.0", 4: "", 5: "all-rights-reserved", 6: ""}
    assert scan_licences(no_documents(spark)).count() == 0


def test_notices_with_words_added_or_left_out(spark):
    # texts made up for the test
    texts = {
        "Licensed under the Apache License 2.0": "apache,apache-2.0",
        "Licensed under the Apache Software License, Version 2.0": "",
        "Permission is hereby granted, entirely free of charge, to any person": "mit-terms",
        "Permission is hereby granted to Jane": "",
        "free of charge is the permission that is hereby granted": "",
        "under the General Public License, at least version 3": "gpl,gpl-3.0",
        "under the General Public License. The second edition of the book is version 3": "gpl",
        "Redistribution and use of it in source and binary forms": "bsd-terms",
        "licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
        "licensed under CC BY 4.0": "cc-by-4.0",
        "free software: redistribute it or modify it under the terms of the GNU General Public License": "gpl,gpl-terms",
        "free software is what many people like, and it often comes under the GNU General Public License": "gpl",
        "free software; you can redistribute it and/or modify it under the terms of the General Public License": "gpl,gpl-terms",
    }
    # a key phrase that one text ends with and the next begins with is in neither
    rows = list(enumerate([*texts, "all rights", "reserved"]))
    found = {r.doc_id: r.labels for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert found == dict(enumerate([*texts.values(), "", ""]))
