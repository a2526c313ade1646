"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last
return the columns of documents. ``run`` writes the result of every stage to shared
storage and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.llm.components import stored
from docmart.llm.documents import read_documents
from docmart.llm.neardup import drop_near_duplicates
from docmart.llm.packing import pack_documents
from docmart.llm.quality import with_quality
from docmart.llm.sanitise import with_sanitised
from docmart.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    # stored first: pushed below the measures, the filter would compute them again and again
    judged = stored(with_quality(docs), work_dir(spark, "quality"), "judged")
    return judged.where("kept").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and the terms that disclose it, in every text."""
    clean = with_sanitised(docs).withColumn("text", F.col("sanitised"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast("long"))
    return clean.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut all documents into training sequences of power-of-two length."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_distinct),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    folder, docs = work_dir(spark, "corpus"), read_documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
