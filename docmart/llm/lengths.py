"""Exact histogram of encoded document lengths, and what follows from it.

The corpus is encoded once. Every later question about a context limit (how many
documents fit, how many tokens are kept when longer ones are cut) is answered
from sums over the histogram, which has one row per distinct length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmart.llm.documents import slices
from docmart.llm.tokens import default_tokenizer, token_cache

_BLOCK = 1024  # lengths summed together before the running sums


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Documents by encoded length: n_tokens, n_docs.

    A null or empty text has length 0. Every row counts, repeated ones too. An
    empty table gives an empty histogram.
    """
    tokenizer_path = tokenizer_path or default_tokenizer()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_cache(tokenizer_path)
        for batch in slices(batches, "text"):
            lengths = [len(ids) // 4 for ids in encoder.encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, type=pa.int64())], names=["n_tokens"])

    lengths = docs.select("text").mapInArrow(measure, "n_tokens long")
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For every occurring length, taken as a context limit, what the corpus holds.

    Adds docs_longer and tokens_longer (documents over the limit and their
    tokens), truncated_tokens (tokens left when every document is cut to the
    limit), total_tokens, and fraction_fitting (share of documents within it).
    Between two occurring lengths the same sums hold, see ``truncated_total``.
    """
    block = F.floor(F.col("n_tokens") / _BLOCK)
    sized = histogram.select("n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens"), block.alias("block"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = sized.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("size")).select(
        "block",
        F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("size").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(every).alias("all_docs"),
        F.sum("size").over(every).alias("total_tokens"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("n_docs").over(within), F.lit(0)) + F.col("docs_above")
    tokens = F.coalesce(F.sum("tokens").over(within), F.lit(0)) + F.col("tokens_above")
    return (
        sized.join(blocks, "block")
        .select("n_tokens", "n_docs", longer.alias("docs_longer"), tokens.alias("tokens_longer"), "total_tokens", "all_docs")
        .select(
            "n_tokens",
            "n_docs",
            "docs_longer",
            "tokens_longer",
            (F.col("total_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias("truncated_tokens"),
            "total_tokens",
            (1 - F.col("docs_longer") / F.col("all_docs")).alias("fraction_fitting"),
        )
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit`` tokens."""
    kept = F.sum(F.least("n_tokens", F.lit(limit)) * F.col("n_docs"))
    return histogram.agg(F.coalesce(kept, F.lit(0))).first()[0]


def length_quantile(limits: DataFrame, fraction: float) -> int | None:
    """The smallest length that at least ``fraction`` of all documents don't exceed."""
    return limits.where(F.col("fraction_fitting") >= fraction).agg(F.min("n_tokens")).first()[0]
