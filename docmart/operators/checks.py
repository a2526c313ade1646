"""Integrity checks that return their violations as DataFrames.

Parquet tables accept NOT NULL, keys and CHECK constraints without enforcing
them, so every constraint of the relational model is a query here. Each check
reads a collection once: per document it builds an array of the violations
it holds, explodes that array and aggregates with a map-side combine. An
empty result means the check passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.digests import row_hash
from docmart.operators.events import member_text, parse_event_lines
from docmart.schemas import DOCUMENT_SPECS, FOREIGN_KEYS, TABLE_SOURCES

REQUIRED_COLUMNS = ("collection", "doc_key", "field", "occurrences")
UNIQUE_COLUMNS = ("collection", "key_value", "copies", "versions")
FOREIGN_KEY_COLUMNS = ("table_name", "id", "parent_key")
LENGTH_COLUMNS = ("collection", "doc_key", "field", "max_length", "occurrences")


def _violation(field: str, amount: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), amount.cast("long").alias("n"))


def _null_elements(array: Column) -> Column:
    return F.coalesce(F.size(F.filter(array, lambda x: x.isNull())), F.lit(0))


def _null_field(name: str):
    return lambda x: x.isNotNull() & x[name].isNull()


def _getter(name: str):
    return lambda x: x[name]


def _missing_values(collection: str) -> Column:
    """What one document lacks, as an array of (field, n)."""
    if collection == "event_lines":
        obj = F.col("is_object")
        found = [_violation("body", (~obj).cast("int"))]
        for name in ("event_id", "timestamp", "event_type"):
            found.append(_violation(name, (obj & (F.col(f"{name}_state") == "missing")).cast("int")))
    else:
        spec = DOCUMENT_SPECS[collection]
        found = [_violation(c, F.col(c).isNull().cast("int")) for c in spec.required]
        for child in spec.children:
            arr = F.col(child.array)
            found.append(_violation(f"{child.array}[]", _null_elements(arr)))
            for _, src in child.columns:
                if src is not None:
                    inner = F.filter(arr, _null_field(src))
                    found.append(_violation(f"{child.array}[].{src}", F.coalesce(F.size(inner), F.lit(0))))
    return F.filter(F.array(*found), lambda v: v["n"] > 0)


def _prepared(collection: str, docs: DataFrame) -> tuple[DataFrame, Column]:
    """The documents as the checks read them, and their key as text."""
    if collection == "event_lines":
        return parse_event_lines(docs), F.col("ingest_seq").cast("string")
    return docs, F.col(DOCUMENT_SPECS[collection].key).cast("string")


def required_field_violations(collection: str, docs: DataFrame) -> DataFrame:
    """Missing or NULL required fields and NULL array elements of documents."""
    source, doc_key = _prepared(collection, docs)
    rows = source.select(doc_key.alias("doc_key"), F.explode(_missing_values(collection)).alias("_v"))
    return rows.groupBy("doc_key", F.col("_v.field").alias("field")).agg(
        F.sum("_v.n").alias("occurrences")
    ).select(F.lit(collection).alias("collection"), "doc_key", "field", "occurrences")


def duplicate_keys(collection: str, docs: DataFrame) -> DataFrame:
    """Keys held by two or more documents, with their number of versions.

    The distinct count runs as a two-level aggregate keyed first by key and
    content, so a key with many copies is spread over many tasks. Two 64-bit hashes
    stand for the content, so that the documents themselves aren't shuffled.
    """
    if collection == "event_lines":
        parsed = parse_event_lines(docs).where(F.col("event_id_state") == "ok")
        key, content = F.col("event_id"), parsed.select("body").schema
    else:
        key, content = F.col(DOCUMENT_SPECS[collection].key), docs.schema
        parsed = docs.where(key.isNotNull())
    hashes = [row_hash(content, seed).alias(f"_hash_{seed}") for seed in (0, 1)]
    per_version = parsed.groupBy(key.alias("key_value"), *hashes).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_key = per_version.groupBy("key_value").agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where("copies > 1").select(
        F.lit(collection).alias("collection"), "key_value", "copies", "versions"
    )


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose parent key is NULL or matches no parent row."""
    found = None
    for child, (parent, key) in FOREIGN_KEYS.items():
        if child not in tables or parent not in tables:
            continue
        parents = tables[parent].select(key).where(F.col(key).isNotNull())
        orphans = tables[child].join(parents, key, "left_anti").select(
            F.lit(child).alias("table_name"), F.col("id"), F.col(key).alias("parent_key")
        )
        found = orphans if found is None else found.unionByName(orphans)
    return found


def rating_out_of_range(reviews: DataFrame) -> DataFrame:
    """Reviews whose non-null rating lies outside 1 to 5."""
    rating = F.col("rating")
    return reviews.where(rating.isNotNull() & ((rating < 1) | (rating > 5))).select(
        "review_id", "rating"
    )


def _trimmed_length(value: Column) -> Column:
    # rtrim drops trailing U+0020 spaces only; length counts characters, not bytes
    return F.char_length(F.rtrim(value))


def _length_violation(field: str, value: Column, limit: int) -> Column:
    n = _trimmed_length(value)
    return F.when(n > limit, F.struct(F.lit(field).alias("field"), n.alias("len")))


def _element_violations(field: str, array: Column, limit: int, getter=None) -> Column:
    values = F.transform(array, getter) if getter is not None else array
    long_ones = F.filter(values, lambda x: _trimmed_length(x) > limit)
    return F.transform(
        F.coalesce(long_ones, F.array().cast("array<string>")),
        lambda x: F.struct(F.lit(field).alias("field"), _trimmed_length(x).alias("len")),
    )


def _too_long_values(collection: str) -> Column:
    """The values of one document that exceed their limit, as an array of (field, len)."""
    scalars, arrays = [], []
    if collection == "event_lines":
        scalars = [_length_violation(f, F.col(f), 50) for f in ("event_id", "event_type")]
    else:
        for path, limit in DOCUMENT_SPECS[collection].length_limits:
            if "[]" not in path:
                scalars.append(_length_violation(path, F.col(path), limit))
            else:
                array, _, inner = path.partition("[]")
                inner = inner.lstrip(".")
                getter = _getter(inner) if inner else None
                arrays.append(_element_violations(path, F.col(array), limit, getter))
    empty = F.array().cast("array<struct<field:string,len:int>>")
    return F.concat(
        F.filter(F.array(*scalars), lambda v: v.isNotNull()) if scalars else empty,
        *arrays,
    )


def length_violations(collection: str, docs: DataFrame) -> DataFrame:
    """String values longer than their column's limit, trailing spaces ignored."""
    source, doc_key = _prepared(collection, docs)
    rows = source.select(doc_key.alias("doc_key"), F.explode(_too_long_values(collection)).alias("_v"))
    return rows.groupBy("doc_key", F.col("_v.field").alias("field")).agg(
        F.max("_v.len").cast("int").alias("max_length"), F.count(F.lit(1)).alias("occurrences")
    ).select(F.lit(collection).alias("collection"), *LENGTH_COLUMNS[1:])


def document_problems(collection: str, docs: DataFrame) -> DataFrame:
    """Missing and too long values of all documents, found in one pass without a shuffle.

    Returns check_name (``required_fields`` or ``length_limits``), doc_key, field, n and
    max_length (null for missing values). A document's values of one field may take
    several rows; ``sum_problems`` puts them together.
    """
    source, doc_key = _prepared(collection, docs)
    missing = F.transform(
        _missing_values(collection),
        lambda v: F.struct(
            F.lit("required_fields").alias("check_name"), v["field"].alias("field"),
            v["n"].alias("n"), F.lit(None).cast("int").alias("max_length"),
        ),
    )
    too_long = F.transform(
        _too_long_values(collection),
        lambda v: F.struct(
            F.lit("length_limits").alias("check_name"), v["field"].alias("field"),
            F.lit(1).cast("long").alias("n"), v["len"].alias("max_length"),
        ),
    )
    rows = source.select(doc_key.alias("doc_key"), F.explode(F.concat(missing, too_long)).alias("_p"))
    return rows.select("doc_key", "_p.*")


def sum_problems(problems: DataFrame, *by: str) -> DataFrame:
    """One row per check, document key and field: what the two single checks return."""
    return problems.groupBy(*by, "check_name", "doc_key", "field").agg(
        F.max("max_length").alias("max_length"), F.sum("n").alias("occurrences")
    )


def value_type_violations(lines: DataFrame) -> DataFrame:
    """Event fields present with a value that cannot become the column type."""
    parsed = parse_event_lines(lines).where("is_object")
    found = F.array(
        *[
            F.when(F.col(f"{f}_state") == "invalid", F.lit(f))
            for f in ("event_id", "timestamp", "event_type", "details")
        ]
    )
    rows = parsed.select("ingest_seq", "body", F.explode(F.filter(found, lambda v: v.isNotNull())).alias("field"))
    # Spark's JSON functions write values anew; the few bad ones are cut from the body instead
    as_written = F.udf(member_text, "string", useArrow=True)
    return rows.select("ingest_seq", "field", as_written("body", "field").alias("raw_value"))


def source_measures(collection: str) -> list[Column]:
    """Aggregates over a collection, named by table: the rows that each should get."""
    measures = []
    for table, (source, array) in TABLE_SOURCES.items():
        if source == collection:
            rows = F.count(F.lit(1)) if array is None else F.sum(F.coalesce(F.size(array), F.lit(0)))
            measures.append(F.coalesce(rows, F.lit(0)).cast("long").alias(table))
    return measures


def source_counts(collections: dict[str, DataFrame]) -> DataFrame:
    """Rows each target table should get: documents, or summed array sizes."""
    parts = []
    for collection, docs in collections.items():
        agg = docs.agg(*source_measures(collection))
        pairs = [F.struct(F.lit(n).alias("table_name"), F.col(n).alias("source_rows")) for n in agg.columns]
        parts.append(agg.select(F.explode(F.array(*pairs)).alias("_c")).select("_c.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, one row per table."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("target_rows")).select(
            F.lit(name).alias("table_name"), "target_rows"
        )
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Join source and target counts per table and flag mismatches."""
    joined = sources.join(targets, "table_name", "full_outer")
    return joined.select(
        "table_name",
        F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).cast("long").alias("target_rows"),
        (F.coalesce("source_rows", F.lit(0)) == F.coalesce("target_rows", F.lit(0))).alias("matched"),
    )
