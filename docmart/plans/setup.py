"""Jobs that set up a shop: demo data with loaded tables, and tables to query by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.plans import loads
from docmart.plans.generate import generate_collections
from docmart.schemas import COLLECTION_SCHEMAS, TABLE_ORDER, TABLE_SCHEMAS, TABLE_SOURCES
from docmart.session import work_dir
from docmart.sources.collections import collection_path, read_collection

OPTIONAL_COLUMNS = {"device", "details", "review_text", "session_duration_minutes", "resolution_time_minutes"}


def set_up_demo_shop(
    spark: SparkSession, data_dir: str, root: str | None = None, seed: int = 42, products: int = 800
) -> DataFrame:
    """Generate and store the collections, load the ten tables from them and fill both marts.

    The demo has as many documents as the collections in ``data_dir``. It is stored
    under ``root``: the collections in ``documents``, tables and marts in ``warehouse``.
    Returns, per table and mart, the documents behind it and the rows that readers see.
    """
    root = (root or work_dir(spark, "demo")).rstrip("/")
    documents, warehouse = f"{root}/documents", f"{root}/warehouse"
    sizes = {name: read_collection(spark, data_dir, name).count() for name in COLLECTION_SCHEMAS}
    users = max(2000, 2 * sizes["recommendation_docs"])
    for name, docs in generate_collections(spark, sizes, seed, users=users, products=products).items():
        docs.write.mode("overwrite").parquet(collection_path(documents, name))
    sources = {table: source for table, (source, _) in TABLE_SOURCES.items()}
    loaded = loads.run_full_reload(spark, documents, warehouse).select("table_name", "rows_visible", "published")
    marts = {
        "user_activity_mart": ("session_docs", loads.refresh_user_activity),
        "support_efficiency_mart": ("ticket_docs", loads.refresh_support_efficiency),
    }
    for mart, (source, refresh) in marts.items():
        sources[mart] = source
        rows = refresh(spark, warehouse).agg(F.count("*").alias("rows_visible"))
        loaded = loaded.union(rows.select(F.lit(mart), "rows_visible", F.lit(True)))
    made = spark.createDataFrame([(t, sizes[s]) for t, s in sources.items()], "table_name string, documents long")
    return made.join(loaded, "table_name").select("table_name", "documents", "rows_visible", "published")


def create_named_tables(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None, schema: str = "etl"
) -> DataFrame:
    """Create the ten typed tables in ``schema`` and fill them, so that SQL finds them by name.

    They get the rows that ``reload_with_quarantine`` publishes; tables that exist keep
    their place and have their rows replaced. Returns one row per column with its type,
    whether it is required, and how many of the stored rows lack it.
    """
    root = (warehouse_root or work_dir(spark, "warehouse")).rstrip("/")
    loads.run_reload_with_quarantine(spark, data_dir, root)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    profiles = []
    for name, rows in loads.read_published_tables(spark, root, list(TABLE_ORDER)).items():
        fields = TABLE_SCHEMAS[name].fields
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {schema}.{name} ({columns}) USING parquet LOCATION '{root}/named/{name}'")
        rows.write.insertInto(f"{schema}.{name}", overwrite=True)
        profiles.append(_column_profile(spark.table(f"{schema}.{name}"), name))
    return reduce(DataFrame.union, profiles)


def _column_profile(table: DataFrame, name: str) -> DataFrame:
    counts = table.agg(F.count("*").alias("_rows"), *[F.count(c).alias(c) for c in table.columns])
    columns = F.array(*[
        F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            F.lit(field.name not in OPTIONAL_COLUMNS).alias("required"),
            F.col("_rows").alias("rows_stored"),
            (F.col("_rows") - F.col(field.name)).alias("null_values"),
        )
        for position, field in enumerate(table.schema.fields, 1)
    ])
    return counts.select(F.lit(name).alias("table_name"), F.inline(columns))
