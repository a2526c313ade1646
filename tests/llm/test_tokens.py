"""Token operators against the tokenizer libraries run on whole texts."""

import os
import random
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from docmart.llm import tokens
from docmart.llm.lengths import context_limits, length_histogram, length_quantile, truncated_total
from docmart.llm.packing import pack_documents, piece_lengths
from docmart.llm.prefix_bpe import PATTERN, EditableText, decode_ids, default_ranks, encode_texts, load_ranks, prefix_encoder
from docmart.llm.tokens import default_tokenizer, segments, token_cache
from docmart.llm.wavelet import WaveletMatrix, read_token_files, write_token_files
from tests.llm.odd_rows import ODD_TEXTS, no_documents, odd_documents


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    return ODD_TEXTS + [r.text for r in docs.select("text").collect()]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def random_text(rng):
    return "".join(rng.choice([" ", " ", "\n", "'", "s", "'ll", "é", "9", ".", "word", "　", "\x1f", "-", "😀"]) for _ in range(30))


def test_pieces_equal_whole_texts(texts, whole):
    rng = random.Random(5)
    texts = texts + [random_text(rng) for _ in range(3000)]
    assert token_cache(default_tokenizer()).encode(texts) == [packed(whole(t)) for t in texts]


def test_long_texts_are_cut_where_no_token_crosses():
    text = "".join(random_text(random.Random(i)) for i in range(100))
    assert "".join(segments(text, 50)) == text and len(list(segments(text, 50))) > 10
    cache = token_cache(default_tokenizer())
    assert b"".join(b for s in segments(text, 50) for b in cache.encode([s])) == cache.encode([text])[0]


def test_memory_is_bounded_in_long_pieces(whole, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED", 20_000)
    encoder = token_cache(default_tokenizer())
    texts = [chr(0x4E00 + i) * 3000 + f" end{i} " for i in range(200)] + ["", None, " ", "a ", " b", "  c  "]
    for first in range(0, len(texts), 10):
        some = texts[first : first + 10]
        assert encoder.encode(some) == [packed(whole(t)) for t in some]
        assert len(encoder._ids) < 4 * 20_000 + sum(len(own) for own in encoder.encode(some))
    assert max(map(len, encoder._pieces._after_space)) <= 100


@pytest.mark.parametrize("n,top", [(0, 1), (1, 1), (513, 2), (5000, 50_000), (4096, 1 << 20)])
def test_wavelet_matrix(n, top):
    ids = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
    ids[1::3] = ids[:1]
    matrix = WaveletMatrix.from_parts(*WaveletMatrix.build(ids).parts())
    assert matrix.ids().tolist() == ids.tolist()
    for i in range(0, n, max(1, n // 50)):
        token = int(ids[i])
        places = np.flatnonzero(ids == token)
        assert matrix.access(i) == token
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 2, i) == ((places >= 2) & (places < i)).sum() or i < 2
        assert matrix.find(token, int(np.searchsorted(places, i))) == i
        assert matrix.find(token, len(places)) is None
    assert matrix.count(top) == 0 and matrix.find(1 << 30) is None


def test_token_files_round_trip(spark, scratch_dir, whole):
    docs = odd_documents(spark)
    write_token_files(docs, f"{scratch_dir}/files", shard_tokens=1000)
    rows = sorted(read_token_files(spark, f"{scratch_dir}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows[2:]] == sorted(r.doc_id for r in docs.collect() if r.doc_id is not None)
    expected = Counter((r.doc_id, packed([*whole(r.text), 0])) for r in docs.collect())
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == expected
    start = 0
    for r in rows:
        assert r.start == start and r.n_tokens * 4 == len(r.ids)
        start += r.n_tokens
    write_token_files(no_documents(spark), f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_packing_covers_every_id_once(spark, whole):
    assert piece_lengths(2048 * 2 + 5, 2048) == [2048, 2048, 4, 1] and piece_lengths(1, 2048) == [1]
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = pack_documents(docs, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    pieces = defaultdict(list)
    for r in rows:
        assert r.length == 1 << r.bucket <= 64 and r.offset == 0 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
    for r in docs.collect():
        own = sorted(pieces.pop(r.doc_id))
        ids = b"".join(p[1] for p in own)
        assert ids == packed([*whole(r.text), 1]) and own[0][2] * 4 == len(ids)
        assert [4 * p[0] for p in own] == [sum(len(q[1]) for q in own[:i]) for i in range(len(own))]
    assert not pieces and pack_documents(no_documents(spark)).count() == 0


def test_length_histogram_answers_every_limit(spark, whole):
    docs = odd_documents(spark)
    sizes = [len(whole(r.text)) for r in docs.collect()]
    histogram = length_histogram(docs).cache()
    assert {r.n_tokens: r.n_docs for r in histogram.collect()} == Counter(sizes)
    limits = context_limits(histogram)
    for r in limits.collect():
        over = [n for n in sizes if n > r.n_tokens]
        assert (r.docs_longer, r.tokens_longer, r.total_tokens) == (len(over), sum(over), sum(sizes))
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in sizes)
    assert truncated_total(histogram, 7) == sum(min(n, 7) for n in sizes)
    assert length_quantile(limits, 0.5) == sorted(sizes)[(len(sizes) + 1) // 2 - 1]
    assert context_limits(length_histogram(no_documents(spark))).count() == 0


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=load_ranks(default_ranks()), special_tokens={})


def test_prefix_encoding_equals_merging(spark, texts, reference):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in decode_ids(encode_texts(docs)).collect():
        text = texts[r.doc_id] or ""
        assert bytes(r.ids) == packed(reference.encode_ordinary(text)) and r.n_tokens * 4 == len(r.ids)
        assert bytes(r.decoded) == text.encode()
    assert decode_ids(encode_texts(no_documents(spark))).count() == 0


def test_prefix_encoding_of_random_bytes(reference):
    encoder, rng = prefix_encoder(default_ranks()), random.Random(3)
    for _ in range(3000):
        data = bytes(rng.choice(b"aeinorst -=\xc3\xa9") for _ in range(rng.randrange(1, 40)))
        assert encoder.encode(data) == reference._encode_single_piece(data)


def test_edits_equal_encoding_anew(reference):
    rng, text = random.Random(4), ""
    edited = EditableText(prefix_encoder(default_ranks()))
    for _ in range(600):
        start = rng.randrange(len(text) + 1)
        end, new = min(len(text), start + rng.randrange(8)), random_text(rng)[: rng.randrange(12)]
        edited.replace(start, end, new)
        text = text[:start] + new + text[end:]
        assert edited.text == text and edited.ids() == reference.encode_ordinary(text)
    edited.append(" and more")
    assert edited.ids() == reference.encode_ordinary(text + " and more")
