"""Import the document store's JSON exports into typed collections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.sources.collections import collection_path, export_path
from docmart.sources.extended_json import read_export, read_lines, rejected_lines


def rejected_path(target: str) -> str:
    return f"{target.rstrip('/')}/rejected_lines"


def import_exports(spark: SparkSession, exports_dir: str, target: str, names: list[str]) -> DataFrame:
    """Store the exports ``<name>.json`` as Parquet collections under ``target``.

    Lines that are no JSON object go to the table ``rejected_lines`` there, as they are.
    Returns one row per collection: collection, lines_read, documents, rejected_lines.
    """
    counts = []
    for name in names:
        export = export_path(exports_dir, name)
        read_export(spark, export, name).write.mode("overwrite").parquet(collection_path(target, name))
        rejected = f"{rejected_path(target)}/collection={name}"
        rejected_lines(spark, export, name).select("line").write.mode("overwrite").parquet(rejected)
        tallies = {
            "lines_read": read_lines(spark, export),
            "documents": spark.read.parquet(collection_path(target, name)),
            "rejected_lines": spark.read.schema("line string").parquet(rejected),
        }
        counted = [rows.agg(F.count("*").alias(column)) for column, rows in tallies.items()]
        # one row each
        counts.append(reduce(DataFrame.crossJoin, counted).select(F.lit(name).alias("collection"), *tallies))
    return reduce(DataFrame.union, counts)
