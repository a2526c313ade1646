"""Load only the documents that are new, changed or gone since the last load.

The warehouse keeps a checksum of each document key beside the ten tables. A load
compares them with those of the documents given now, judges and flattens the documents
of keys that differ, and rewrites only the buckets of the tables that hold these keys.
The tables then hold what ``reload_with_quarantine`` would publish for all documents,
since the documents of one key never affect those of another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.functions.digests import checksums, row_hash
from docmart.operators import flatten, validation
from docmart.operators.compare import surplus_rows
from docmart.operators.events import parse_event_lines
from docmart.schemas import DOCUMENT_SPECS, TABLE_ORDER, TABLE_SCHEMAS
from docmart.session import work_dir
from docmart.sources.warehouse import Parts, Warehouse, new_run_id

_CHECKSUMS = T.StructType(
    [T.StructField("doc_key", T.StringType()), T.StructField("n_rows", T.LongType())]
    + [T.StructField(name, T.DecimalType(30, 0)) for name in ("sum_a", "sum_b")]
)
_QUARANTINE = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("collection", "doc_key")]
    + [T.StructField("rules", T.ArrayType(T.StringType())), T.StructField("document", T.StringType())]
)


def _key_checksums(collection: str, docs: DataFrame) -> DataFrame:
    """One row per document key; for events the content is the body, however often it arrived."""
    if collection == "event_lines":
        keyed, content = parse_event_lines(docs).select(F.col("event_id").alias("doc_key"), "body"), ["body"]
    else:
        keyed, content = docs.withColumn("doc_key", F.col(DOCUMENT_SPECS[collection].key)), docs.columns
    sums = keyed.groupBy("doc_key").agg(*checksums(T.StructType([keyed.schema[c] for c in content])))
    return sums.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in _CHECKSUMS))


def _of_keys(rows: DataFrame, column: str, keys: DataFrame, how: str) -> DataFrame:
    """Rows whose key is among ``keys``, or isn't in an anti join; null is a key."""
    return rows.join(keys.select(F.col("doc_key").alias("_of")), F.col(column).eqNullSafe(F.col("_of")), how)


def _documents_of(collection: str, docs: DataFrame, keys: DataFrame) -> DataFrame:
    if collection != "event_lines":
        return _of_keys(docs, DOCUMENT_SPECS[collection].key, keys, "left_semi")
    return _of_keys(parse_event_lines(docs), "event_id", keys, "left_semi").select(docs.columns)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = f"{work_dir(rows.sparkSession, name)}/rows"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _touched_keys(known: DataFrame, now: DataFrame) -> DataFrame:
    """Keys whose checksums differ, or that only one side has."""
    sums = T.StructType([f for f in _CHECKSUMS if f.name != "doc_key"])
    digests = [row_hash(sums, seed).alias(name) for seed, name in enumerate(("_digest_a", "_digest_b"))]
    return surplus_rows(known.select("doc_key", *digests), now.select("doc_key", *digests)).select("doc_key").distinct()


def load_changed_documents(wh: Warehouse, collections: dict[str, DataFrame], buckets: int = 16) -> DataFrame:
    """Bring the published tables up to date with ``collections``, all together or not at all.

    Invalid documents are kept with the rules that they break in ``quarantine_<collection>``,
    which is brought up to date in the same way. Unchanged child rows keep their ids; new
    ones get ids above all stored ones, in array order. Without checksums from an earlier
    load, as after a full reload, every document counts as changed. An empty warehouse is
    filled. ``buckets`` is the number of buckets for tables that have none yet.

    Returns table_name, rows_before, rows_added, rows_removed, rows_after; rows compare by
    all columns but child ids.
    """
    base, run_id = wh.published_run(), new_run_id()
    parts: dict[str, Parts] = {}
    changes: dict[str, tuple[DataFrame, DataFrame]] = {}
    for name, docs in collections.items():
        state = f"checksums_{name}"
        wh.write_run(state, _key_checksums(name, docs), run_id)
        parts[state] = Parts(0, {0: run_id})
        known = wh.parts(state, base)
        now = wh.read_parts(state, _CHECKSUMS, parts[state])
        if known.stored_in:
            touched = _stored(_touched_keys(wh.read_parts(state, _CHECKSUMS, known), now), "touched_keys")
            changed = _stored(_documents_of(name, docs, touched), "changed_documents")
        else:  # every document is new
            touched, changed = now.select("doc_key"), docs
        valid, invalid, _ = validation.split_documents(name, changed)
        if name == "event_lines":
            fresh = {"event_logs": ("event_id", valid)}
        else:
            key = DOCUMENT_SPECS[name].key
            fresh = {table: (key, rows) for table, rows in flatten.document_tables(name, valid).items()}
        fresh[f"quarantine_{name}"] = ("doc_key", invalid)
        for table, (key, rows) in fresh.items():
            schema = TABLE_SCHEMAS.get(table, _QUARANTINE)
            stored = wh.parts(table, base) if known.stored_in else Parts()
            if "id" in schema.fieldNames():
                top = wh.read_parts(table, schema, stored).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
                rows = rows.withColumn("id", F.col("id") + F.lit(top))
            rows = rows.select(schema.fieldNames())
            parts[table] = wh.replace_rows(
                table, schema, touched.select(F.col("doc_key").alias(key)), key,
                lambda old, key=key, touched=touched: _of_keys(old, key, touched, "left_anti"),
                rows, stored, run_id, buckets,
            )
            replaced = wh.read_parts(table, schema, wh.parts(table, base))
            if known.stored_in:  # else all stored rows are replaced
                replaced = _of_keys(replaced, key, touched, "left_semi")
            changes[table] = replaced, rows
    wh.take_over(run_id, parts)
    wh.publish(run_id)
    return reduce(DataFrame.union, [_table_changes(wh, t, *changes[t], wh.parts(t, base), parts[t]) for t in TABLE_ORDER])


def _table_changes(wh: Warehouse, table: str, replaced: DataFrame, fresh: DataFrame, before: Parts, after: Parts) -> DataFrame:
    """Rows of one table before and after, and those added and removed, from the rows of touched keys."""
    schema = TABLE_SCHEMAS[table]
    columns = [c for c in schema.fieldNames() if c != "id"]
    surplus = F.col("surplus")
    changes = surplus_rows(replaced.select(columns), fresh.select(columns)).agg(
        F.coalesce(F.sum(F.greatest(surplus, F.lit(0))), F.lit(0)).alias("rows_added"),
        F.coalesce(F.sum(F.greatest(-surplus, F.lit(0))), F.lit(0)).alias("rows_removed"),
    )
    sizes = wh.read_parts(table, schema, before).count(), wh.read_parts(table, schema, after).count()
    return changes.select(
        F.lit(table).alias("table_name"), F.lit(sizes[0]).cast("long").alias("rows_before"), "rows_added", "rows_removed",
        F.lit(sizes[1]).cast("long").alias("rows_after"),
    )
