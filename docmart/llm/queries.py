"""The operators applied to the whole document table, one job each.

Every job takes the SparkSession and the folder that holds ``documents.parquet``. Where
an operator gives texts, ids or files, the job returns digests of them by document.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm import (
    ball_kmeans, lengths, licences, line_dedup, neardup, packing, prefix_bpe, prefix_trie, quality, sanitise, sharding,
    syncmers, wavelet,
)
from docmart.llm.documents import read_documents
from docmart.session import work_dir

SHARD_BYTES = 32 << 20  #: text bytes in a shard


def _sha256(binary: str) -> Column:
    return F.sha2(F.col(binary), 256)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as wavelet matrices and read them back: place, length and checksum."""
    path = f"{work_dir(spark, 'token-files')}/shards"
    wavelet.write_token_files(read_documents(spark, data_dir), path)
    return wavelet.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers and disclosing terms in every text."""
    found = sanitise.with_sanitised(read_documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every text and whether the quality rules keep it."""
    return quality.with_quality(read_documents(spark, data_dir).select("doc_id", "text")).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return neardup.near_duplicates(read_documents(spark, data_dir)).drop("text_key")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All training sequences, with a checksum in place of their ids."""
    packed = packing.pack_documents(read_documents(spark, data_dir))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens within every possible context limit."""
    folder = work_dir(spark, "lengths")
    lengths.length_histogram(read_documents(spark, data_dir)).write.parquet(f"{folder}/histogram")
    return lengths.context_limits(spark.read.parquet(f"{folder}/histogram"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of a half-replaced one, and how alike they are."""
    return syncmers.edit_fingerprints(read_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards of bounded size and read back which went where."""
    path = f"{work_dir(spark, 'shards')}/documents"
    sharding.write_shards(read_documents(spark, data_dir), path, SHARD_BYTES)
    return spark.read.parquet(path).select("doc_id", "shard", "shard_depth", "n_bytes")


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both."""
    decoded = prefix_bpe.decode_ids(prefix_bpe.encode_texts(read_documents(spark, data_dir)))
    return decoded.select("doc_id", "n_tokens", _sha256("ids").alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256"))


def licence_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every text."""
    return licences.scan_licences(read_documents(spark, data_dir))


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of a conversation: who has it, and what sharing it saves."""
    trie = prefix_trie.prefix_trie(turns, conversations)
    found = trie.nodes.join(prefix_trie.end_digests(trie.ends), "node", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector, its error, and the error of all vectors with the same label."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding", "label")
    rows, codebooks = ball_kmeans.vector_codes(vectors)
    totals = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return rows.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def texts_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because many documents have them, and a digest of what stays."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    kept = line_dedup.drop_common_lines(docs, line_dedup.line_index(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))
