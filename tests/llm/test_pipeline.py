"""The stages of the corpus pipeline on small data."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.odd_rows import odd_documents


def test_stages_keep_columns_and_clean_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, "").cache()
        assert kept.columns == docs.columns and 0.5 * before < kept.count() <= before
    assert kept.where("text like '%@%'").isEmpty()
    sequences = corpus_pipeline.pack(spark, kept, "")
    assert sequences.agg(F.count_distinct("doc_id")).first()[0] == kept.count()


def test_odd_rows(spark):
    docs = odd_documents(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns
