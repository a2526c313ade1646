"""Documents from the document store's own JSON exports.

An export has one object per line and writes what JSON lacks as objects: times as
``{"$date": ...}`` and whole numbers as ``{"$numberInt": ...}`` or ``{"$numberLong": ...}``.
Lines are decoded by the collection's declared schema, so any collection can be read:
its leaves are first read as text, then converted by their declared types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.operators.events import iso_timestamp, millis_timestamp
from docmart.schemas import COLLECTION_SCHEMAS
from docmart.session import ensure_utc

_NUMBERS = ("$numberInt", "$numberLong", "$numberDouble", "$numberDecimal")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files under ``path`` as it is: value."""
    return spark.read.option("lineSep", "\n").text(path).select("value")


def is_document(line: Column) -> Column:
    """Whether a line is one JSON object and nothing else."""
    # in brackets, what follows the object makes the line invalid or a second element
    elements = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.ltrim(line).startswith("{") & (F.size(elements) == 1), F.lit(False))


def _as_text(kind: T.DataType) -> T.DataType:
    """The same nesting with text for leaves."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in kind])
    return T.ArrayType(_as_text(kind.elementType)) if isinstance(kind, T.ArrayType) else T.StringType()


def _decoded(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*(_decoded(value[f.name], f.dataType).alias(f.name) for f in kind)))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda element: _decoded(element, kind.elementType))
    if isinstance(kind, T.StringType):
        return value
    if isinstance(kind, T.TimestampType):
        date = F.coalesce(F.get_json_object(value, "$['$date']"), value)
        millis = F.coalesce(F.get_json_object(date, "$['$numberLong']"), date)
        return F.coalesce(iso_timestamp(date), millis_timestamp(millis))
    written = F.coalesce(*(F.get_json_object(value, f"$['{n}']") for n in _NUMBERS), value)
    # a whole number may be written as 5.0
    return F.coalesce(written.try_cast(kind), F.when(written.try_cast("double") % 1 == 0, written.try_cast("double").try_cast(kind)))


def decode_documents(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """One row of ``schema`` per line that is a document.

    Unknown fields are ignored. A missing field, null, or a value that can't be of the
    declared type is null. Text stays as written; where text is declared but the export
    has something else, it is that value's JSON. Null array elements stay.
    """
    documents = F.array(F.from_json("value", _as_text(schema)))
    # as the element of an array, a line is parsed once and not again for every field
    decoded = F.transform(documents, lambda document: _decoded(document, schema))
    return lines.where(is_document(F.col("value"))).select(F.inline(decoded))


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The documents of one collection exported to ``path``."""
    ensure_utc(spark)
    return decode_documents(read_lines(spark, path), COLLECTION_SCHEMAS[name])


def rejected_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The lines under ``path`` that are no document: collection, line."""
    lines = read_lines(spark, path).where(~is_document(F.col("value")))
    return lines.select(F.lit(name).alias("collection"), F.col("value").alias("line"))
