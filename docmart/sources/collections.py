"""Readers for the raw document collections.

A collection is a folder or file of nested documents: ``<name>.parquet``, or
``<name>.json`` as the document store exports it. Both are read with the
collection's declared schema, so a missing field reads as NULL and no inference
pass runs over the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from docmart.schemas import COLLECTION_SCHEMAS
from docmart.session import ensure_utc
from docmart.sources.extended_json import read_export, rejected_lines

JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def collection_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def export_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.json"


def _exists(spark: SparkSession, path: str) -> bool:
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def is_json_export(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether the collection is there as a JSON export, and not as Parquet."""
    return not _exists(spark, collection_path(data_dir, name)) and _exists(spark, export_path(data_dir, name))


def arrivals(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern from which a stream reads a collection.

    A collection is one file in ``data_dir`` or a folder of part files.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(collection_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return collection_path(data_dir, name), "*.parquet"
    return data_dir, f"{name}.parquet"


def read_collection(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one collection under ``data_dir``, stored as Parquet or as a JSON export.

    Lines of an export that are no document are left out; ``unreadable_lines`` has them.
    """
    ensure_utc(spark)
    if is_json_export(spark, data_dir, name):
        return read_export(spark, export_path(data_dir, name), name)
    return spark.read.schema(COLLECTION_SCHEMAS[name]).parquet(collection_path(data_dir, name))


def unreadable_lines(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """What ``read_collection`` leaves out of the JSON exports in ``data_dir``; None without exports."""
    exported = [name for name in COLLECTION_SCHEMAS if is_json_export(spark, data_dir, name)]
    parts = [rejected_lines(spark, export_path(data_dir, name), name) for name in exported]
    return reduce(DataFrame.union, parts) if parts else None


def read_collection_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one collection stored as JSON Lines, with its declared schema."""
    ensure_utc(spark)
    return (
        spark.read.schema(COLLECTION_SCHEMAS[name])
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )


def read_shared_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the shared benchmark tables (orders, events, ...)."""
    ensure_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
