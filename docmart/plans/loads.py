"""Load jobs: full reload, resumable reload, reload with quarantine, mart
refreshes, user erasure and the current-version upserts.

Every job writes through ``Warehouse``: the ten tables of an attempt are
written under a fresh run id, audited from what was actually written, and
published together with one log row, or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.operators import checks, flatten, marts, validation, versions
from docmart.functions.durations import minutes_between
from docmart.operators.events import event_logs, parse_event_lines
from docmart.plans.quality import COLLECTIONS, read_all
from docmart.schemas import (
    COLLECTION_SCHEMAS,
    FOREIGN_KEYS,
    TABLE_ORDER,
    TABLE_SCHEMAS,
)
from docmart.session import work_dir
from docmart.sources.collections import read_collection, unreadable_lines
from docmart.sources.warehouse import Warehouse, new_run_id

RELOAD_COLUMNS = ("table_name", "rows_built", "rows_visible", "published")

FINDINGS_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("doc_key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("occurrences", T.LongType()),
    ]
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_tables(collections: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten tables, as the flatten jobs define them, from read collections."""
    tables: dict[str, DataFrame] = {}
    for name, docs in collections.items():
        if name == "event_lines":
            tables["event_logs"] = event_logs(docs)
        else:
            tables.update(flatten.document_tables(name, docs))
    return {t: tables[t] for t in TABLE_ORDER if t in tables}


def write_attempt(wh: Warehouse, tables: dict[str, DataFrame], run_id: str) -> dict[str, int]:
    """Write every table of one attempt under ``run_id`` (parents first); returns their row counts."""
    return {name: wh.write_run(name, tables[name], run_id) for name in TABLE_ORDER if name in tables}


def store_parsed_events(lines: DataFrame) -> DataFrame:
    """Parse the event records once, for the event table and all checks that read them."""
    spark = lines.sparkSession
    tasks = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < tasks:  # a single small file would be parsed by one task
        lines = lines.repartition(tasks)
    path = f"{work_dir(spark, 'parsed_events')}/rows"
    parsed = parse_event_lines(lines)
    parsed.write.parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def read_attempt(wh: Warehouse, run_id: str | None) -> dict[str, DataFrame]:
    return {t: wh.read_run(t, TABLE_SCHEMAS[t], run_id) for t in TABLE_ORDER}


def _document_findings(collections: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, int]]:
    """Missing and too long values, and the rows that each table should get.

    One pass over each collection finds the values, writes them and counts on the way.
    """
    parts, source_rows = [], {}
    for name, docs in collections.items():
        sizes = Observation()
        path = f"{work_dir(docs.sparkSession, 'document_problems')}/rows"
        problems = checks.document_problems(name, docs.observe(sizes, *checks.source_measures(name)))
        problems.write.parquet(path)
        source_rows |= sizes.get
        stored = docs.sparkSession.read.schema(problems.schema).parquet(path)
        parts.append(stored.withColumn("scope", F.lit(name)))
    found = checks.sum_problems(_union(parts), "scope").select(
        "check_name", "scope", "doc_key", "field", F.col("max_length").cast("string").alias("detail"), "occurrences"
    )
    return found, source_rows


def findings(
    collections: dict[str, DataFrame], written: dict[str, DataFrame], written_rows: dict[str, int]
) -> list[DataFrame]:
    """Every check finding of a load attempt, in one report schema, by check.

    They are apart because Spark plans a union of them all anew after each of its stages.
    Document checks read the collections; the foreign-key check reads the tables as they
    were written, and ``written_rows`` has their sizes.
    """
    s = F.col
    found, source_rows = _document_findings(collections)
    parts = [found]
    for name, docs in collections.items():
        parts.append(
            checks.duplicate_keys(name, docs).select(
                F.lit("unique_keys").alias("check_name"), s("collection").alias("scope"),
                s("key_value").alias("doc_key"), F.lit(None).cast("string").alias("field"),
                F.concat(F.lit("versions="), s("versions").cast("string")).alias("detail"),
                s("copies").alias("occurrences"),
            )
        )
    parts.append(
        checks.rating_out_of_range(collections["review_docs"]).select(
            F.lit("rating_range").alias("check_name"), F.lit("review_docs").alias("scope"),
            s("review_id").alias("doc_key"), F.lit("rating").alias("field"),
            s("rating").cast("string").alias("detail"), F.lit(1).cast("long").alias("occurrences"),
        )
    )
    parts.append(
        checks.value_type_violations(collections["event_lines"]).select(
            F.lit("value_types").alias("check_name"), F.lit("event_lines").alias("scope"),
            s("ingest_seq").cast("string").alias("doc_key"), "field",
            s("raw_value").alias("detail"), F.lit(1).cast("long").alias("occurrences"),
        )
    )
    parts.append(
        checks.foreign_key_violations(written).select(
            F.lit("foreign_keys").alias("check_name"), s("table_name").alias("scope"),
            s("parent_key").alias("doc_key"), F.lit("id").alias("field"),
            s("id").cast("string").alias("detail"), F.lit(1).cast("long").alias("occurrences"),
        )
    )
    unequal = [
        ("reconcile_counts", table, None, None, f"source={n} target={written_rows[table]}", 1)
        for table, n in source_rows.items()
        if n != written_rows[table]
    ]
    parts.append(found.sparkSession.createDataFrame(unequal, FINDINGS_SCHEMA))
    return parts


def _reload_result(wh: Warehouse, built: dict[str, int], published: bool) -> DataFrame:
    """One row per table; rows are counted again only where readers still see an earlier run."""
    visible = dict.fromkeys(built, 0)
    run_id = wh.published_run()
    if published:
        visible = built
    elif run_id is not None:
        visible = {r.table_name: r.target_rows for r in checks.table_counts(read_attempt(wh, run_id)).collect()}
    rows = [(table, n, visible[table], published) for table, n in built.items()]
    return wh.spark.createDataFrame(rows, "table_name string, rows_built long, rows_visible long, published boolean")


def _set_aside_unreadable_lines(wh: Warehouse, data_dir: str, run_id: str) -> None:
    """Store the lines of JSON exports that an attempt couldn't read: collection, line."""
    lines = unreadable_lines(wh.spark, data_dir)
    if lines is not None:
        lines.write.mode("overwrite").parquet(f"{wh.root}/reports/unreadable_lines/run_id={run_id}")


def run_full_reload(
    spark: SparkSession, data_dir: str, warehouse_root: str, resumed: tuple[str, ...] = ()
) -> DataFrame:
    """Build, write, audit and (only if clean) publish all ten tables.

    ``resumed`` names stopped attempts that this run takes the place of, for its report.
    """
    wh = Warehouse(spark, warehouse_root)
    collections = read_all(spark, data_dir)
    run_id = new_run_id()
    _set_aside_unreadable_lines(wh, data_dir, run_id)
    collections["event_lines"] = store_parsed_events(collections["event_lines"])
    built = write_attempt(wh, build_tables(collections), run_id)
    report_path = f"{wh.root}/reports/checks/run_id={run_id}"
    for part in findings(collections, read_attempt(wh, run_id), built):
        part.write.mode("append").parquet(report_path)
    if resumed:
        attempts = spark.createDataFrame([(r,) for r in resumed], "stopped_run string")
        attempts.write.mode("overwrite").parquet(f"{wh.root}/reports/stopped_attempts/run_id={run_id}")
    clean = spark.read.schema(FINDINGS_SCHEMA).parquet(report_path).limit(1).count() == 0
    if clean:
        wh.publish(run_id)
    return _reload_result(wh, built, clean)


def full_reload(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace the ten tables from the five collections, all or nothing.

    Without ``warehouse_root`` the job loads into a fresh warehouse under the
    checkpoint folder.
    """
    root = warehouse_root or work_dir(spark, "warehouse")
    return run_full_reload(spark, data_dir, root)


def unfinished_attempts(spark: SparkSession, warehouse_root: str) -> list[str]:
    """Run ids with written tables that were never published."""
    wh = Warehouse(spark, warehouse_root)
    published = set(wh.published_runs())
    seen: set[str] = set()
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for table in TABLE_ORDER:
        path = jvm.org.apache.hadoop.fs.Path(wh.table_path(table))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("run_id="):
                seen.add(name.split("=", 1)[1])
    return sorted(seen - published)


def resume_full_reload(spark: SparkSession, data_dir: str, warehouse_root: str) -> DataFrame:
    """Run the reload again after a stopped attempt.

    A stopped attempt's tables sit under a run id that was never published,
    so readers never see them and the new run never counts them; the rerun
    writes a fresh run and publishes it at most once. The run's report
    ``stopped_attempts`` names them.
    """
    return run_full_reload(spark, data_dir, warehouse_root, tuple(unfinished_attempts(spark, warehouse_root)))


RELOAD_QUARANTINE_COLUMNS = (
    "collection",
    "documents_read",
    "documents_loaded",
    "repeats_skipped",
    "documents_quarantined",
)


def run_reload_with_quarantine(spark: SparkSession, data_dir: str, warehouse_root: str) -> DataFrame:
    """Load valid documents once each, quarantine the rest, publish together."""
    wh, run_id = Warehouse(spark, warehouse_root), new_run_id()
    _set_aside_unreadable_lines(wh, data_dir, run_id)
    return load_valid_documents(wh, read_all(spark, data_dir), run_id)


def load_valid_documents(wh: Warehouse, collections: dict[str, DataFrame], run_id: str) -> DataFrame:
    """``reload_with_quarantine`` over collections that are already read."""
    loaded: dict[str, DataFrame] = {}
    quarantines, counts = [], []
    for name in COLLECTIONS:
        valid, quarantine, tally = validation.split_documents(name, collections[name])
        loaded[name] = valid
        quarantines.append(quarantine)
        counts.append(tally.select(F.lit(name).alias("collection"), "*"))
    tables = {}
    for name, docs in loaded.items():
        if name == "event_lines":
            tables["event_logs"] = docs.select(*TABLE_SCHEMAS["event_logs"].fieldNames())
        else:
            tables.update(flatten.document_tables(name, docs))
    write_attempt(wh, tables, run_id)
    quarantine_path = f"{wh.root}/quarantine/run_id={run_id}"
    _union(quarantines).write.mode("overwrite").parquet(quarantine_path)
    wh.publish(run_id)
    written = read_attempt(wh, run_id)
    parents = {
        "session_docs": "user_sessions",
        "event_lines": "event_logs",
        "ticket_docs": "support_tickets",
        "recommendation_docs": "user_recommendations",
        "review_docs": "moderation_queue",
    }
    loaded_counts = _union(
        [
            written[t].agg(F.count(F.lit(1)).alias("documents_loaded")).select(
                F.lit(c).alias("collection"), "documents_loaded"
            )
            for c, t in parents.items()
        ]
    )
    return _union(counts).join(loaded_counts, "collection").select(
        "collection",
        "documents_read",
        "documents_loaded",
        (F.col("documents_valid") - F.col("documents_loaded")).alias("repeats_skipped"),
        "documents_quarantined",
    )


def reload_with_quarantine(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Load only valid documents; set invalid ones aside with their rules."""
    root = warehouse_root or work_dir(spark, "warehouse")
    return run_reload_with_quarantine(spark, data_dir, root)


def restore_previous_load(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """Bring back the load of all ten tables that was published before the current one."""
    wh = Warehouse(spark, warehouse_root)
    return read_attempt(wh, wh.restore_previous())


def _refresh_mart(
    spark: SparkSession, warehouse_root: str, mart: str, result: DataFrame, key: list[str]
) -> DataFrame:
    """Store ``result`` as the new version of ``mart`` if its key is unique."""
    marts_wh = Warehouse(spark, f"{warehouse_root.rstrip('/')}/marts/{mart}", kind="mart")
    version = new_run_id()
    marts_wh.write_run(mart, result, version)
    stored = spark.read.parquet(marts_wh.run_path(mart, version))
    dupes = stored.groupBy(*key).count().where("count > 1").limit(1).count()
    if dupes:
        raise ValueError(f"{mart}: key {key} is not unique; the stored mart is unchanged")
    marts_wh.publish(version)
    return marts_wh.read_published(mart, stored.schema)


def read_published_tables(spark: SparkSession, warehouse_root: str, names: list[str]) -> dict[str, DataFrame]:
    wh = Warehouse(spark, warehouse_root)
    run_id = wh.published_run()
    return {t: wh.read_run(t, TABLE_SCHEMAS[t], run_id) for t in names}


def refresh_user_activity(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Recompute the user activity mart from the published tables and store it."""
    t = read_published_tables(
        spark, warehouse_root, ["user_sessions", "user_session_pages", "user_session_actions"]
    )
    result = marts.user_activity_from_tables(
        t["user_sessions"], t["user_session_pages"], t["user_session_actions"]
    )
    return _refresh_mart(spark, warehouse_root, "user_activity_mart", result, ["user_id"])


def refresh_support_efficiency(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Recompute the support efficiency mart from the published tickets."""
    t = read_published_tables(spark, warehouse_root, ["support_tickets"])
    result = marts.support_efficiency(t["support_tickets"])
    return _refresh_mart(
        spark, warehouse_root, "support_efficiency_mart", result, ["status", "issue_type"]
    )


def refresh_user_activity_mart(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Refresh the stored user activity mart from a warehouse's published run.

    Without ``warehouse_root``, the collections of ``data_dir`` are first
    loaded into a fresh warehouse by ``reload_with_quarantine`` (the full
    reload publishes nothing while the collections break a check).
    """
    root = warehouse_root
    if root is None:
        root = work_dir(spark, "warehouse")
        run_reload_with_quarantine(spark, data_dir, root).collect()
    return refresh_user_activity(spark, root)


def refresh_support_efficiency_mart(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Refresh the stored support efficiency mart from the published tickets."""
    root = warehouse_root
    if root is None:
        root = work_dir(spark, "warehouse")
        run_reload_with_quarantine(spark, data_dir, root).collect()
    return refresh_support_efficiency(spark, root)


ERASE_COLUMNS = ("table_name", "rows_before", "rows_removed", "rows_after")

_USER_PARENTS = {
    "user_sessions": "session_id",
    "support_tickets": "ticket_id",
    "user_recommendations": "user_id",
    "moderation_queue": "review_id",
}


def run_erase_user(spark: SparkSession, warehouse_root: str, user_id: str) -> DataFrame:
    """Publish the stored tables without ``user_id``, writing only the buckets that hold their rows.

    Removed keys are joined with the child rows by a shuffle, never broadcast: one user may
    own a large share of all sessions.
    """
    wh, run_id = Warehouse(spark, warehouse_root), new_run_id()
    base = wh.published_run()
    before = read_attempt(wh, base)
    parts = {name: wh.parts(name, base) for name in TABLE_ORDER}
    of_user = F.col("user_id").eqNullSafe(F.lit(user_id))
    for parent, key in _USER_PARENTS.items():
        gone = before[parent].where(of_user).select(key).distinct()
        removals = {parent: lambda rows: rows.where(~of_user)}
        for child, (owner, _) in FOREIGN_KEYS.items():
            if owner == parent:
                removals[child] = lambda rows, key=key, gone=gone: rows.join(gone, key, "left_anti")
        for name, keep in removals.items():
            parts[name] = wh.replace_rows(name, TABLE_SCHEMAS[name], gone, key, keep, None, parts[name], run_id)
    wh.take_over(run_id, parts)
    wh.publish(run_id)
    b = checks.table_counts(before).select("table_name", F.col("target_rows").alias("rows_before"))
    a = checks.table_counts(read_attempt(wh, run_id)).select(
        "table_name", F.col("target_rows").alias("rows_after")
    )
    return b.join(a, "table_name").select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        "rows_after",
    )


def erase_user_cascade(
    spark: SparkSession,
    data_dir: str,
    user_id: str = "user_000000042",
    warehouse_root: str | None = None,
) -> DataFrame:
    """Erase one user's rows from the ten tables, cascading to child rows.

    Without ``warehouse_root`` the ten tables are first built from
    ``data_dir`` as the flatten jobs define them and stored as the published
    run of a fresh warehouse.
    """
    root = warehouse_root
    if root is None:
        root = work_dir(spark, "warehouse")
        wh = Warehouse(spark, root)
        run_id = new_run_id()
        write_attempt(wh, build_tables(read_all(spark, data_dir)), run_id)
        wh.publish(run_id)
    return run_erase_user(spark, root, user_id)


CURRENT_TICKET_COLUMNS = tuple(COLLECTION_SCHEMAS["ticket_docs"].fieldNames()) + (
    "resolution_time_minutes",
)


class CurrentTable:
    """A table holding the current version of each document, merged by key."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType, pick):
        self.wh = Warehouse(spark, root, kind="current")
        self.name = name
        self.schema = schema
        self.pick = pick

    def read(self) -> DataFrame:
        return self.wh.read_published(self.name, self.schema)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a batch; the new version is published only once fully written.

        Merging is idempotent and order-free: the winner per key is a pure
        function of the union of all versions seen.
        """
        merged = self.pick(self.read().unionByName(batch.select(*self.schema.fieldNames())))
        version = new_run_id()
        self.wh.write_run(self.name, merged, version)
        self.wh.publish(version)
        return self.read()


def _split_batches(docs: DataFrame, batches: int) -> list[DataFrame]:
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in docs.columns]), F.lit(batches))
    return [docs.where(bucket == i) for i in range(batches)]


def upsert_ticket_versions(
    spark: SparkSession, data_dir: str, batches: int = 3, root: str | None = None
) -> DataFrame:
    """Merge ticket exports, batch by batch, into a current-tickets table."""
    table = CurrentTable(
        spark, root or work_dir(spark, "current"), "current_tickets",
        COLLECTION_SCHEMAS["ticket_docs"], versions.current_tickets,
    )
    for batch in _split_batches(read_collection(spark, data_dir, "ticket_docs"), batches):
        table.merge(batch)
    current = table.read()
    minutes = minutes_between(F.col("created_at"), F.col("updated_at"))
    return current.select(*current.columns, minutes.alias("resolution_time_minutes"))


def upsert_recommendations(
    spark: SparkSession, data_dir: str, batches: int = 3, root: str | None = None
) -> DataFrame:
    """Merge recommendation lists, batch by batch, into a current table."""
    table = CurrentTable(
        spark, root or work_dir(spark, "current"), "current_recommendations",
        COLLECTION_SCHEMAS["recommendation_docs"], versions.current_recommendations,
    )
    for batch in _split_batches(read_collection(spark, data_dir, "recommendation_docs"), batches):
        table.merge(batch)
    current = table.read()
    count = F.coalesce(
        F.size(F.filter("recommended_products", lambda p: p.isNotNull())), F.lit(0)
    ).cast("int")
    return current.select("user_id", "last_updated", "recommended_products", count.alias("product_count"))


def export_documents_json(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the five collections as JSON Lines folders and verify the read-back."""
    from docmart.sources.exports import round_trip_mismatches, write_collection_json

    root = (target or work_dir(spark, "json-export")).rstrip("/")
    parts = []
    for name, docs in read_all(spark, data_dir).items():
        path = f"{root}/{name}"
        write_collection_json(docs, path)
        rows = docs.agg(F.count(F.lit(1)).cast("long").alias("v")).select(
            F.lit(name).alias("collection"), F.lit("rows").alias("m"), "v"
        )
        mismatches = round_trip_mismatches(spark, docs, path, name).select(
            F.lit(name).alias("collection"), F.lit("mismatched").alias("m"), F.col("mismatched_rows").alias("v")
        )
        parts.extend([rows, mismatches])
    return _union(parts).groupBy("collection").agg(
        F.sum(F.when(F.col("m") == "rows", F.col("v"))).cast("long").alias("rows_written"),
        F.sum(F.when(F.col("m") == "mismatched", F.col("v"))).cast("long").alias("mismatched_rows"),
    )


def cluster_tables_by_key(
    spark: SparkSession, data_dir: str, location: str | None = None, buckets: int = 8
) -> DataFrame:
    """Store the ten tables bucketed, sorted and partitioned for keyed access.

    Returns each stored table's layout and row count, read from the catalog.
    """
    from docmart.sources.exports import stored_layout, write_clustered

    root = (location or work_dir(spark, "clustered")).rstrip("/")
    database = "docmart_clustered"
    saved = write_clustered(spark, build_tables(read_all(spark, data_dir)), root, database, buckets)
    parts = []
    for full in saved:
        name, layout = full.split(".", 1)[1], stored_layout(spark, full)
        parts.append(
            spark.table(full).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(layout).alias("layout"), "rows"
            )
        )
    return _union(parts)


def export_to_relational_db(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Copy the ten tables into a relational database, parents before children.

    With no ``url`` the target is an embedded Derby database in the job's
    work folder (in-process, for a single machine); on a cluster, pass the
    URL of a shared database such as PostgreSQL. The tables copied are the
    published run of ``reload_with_quarantine`` over ``data_dir``.
    """
    from docmart.sources.exports import write_jdbc

    root = work_dir(spark, "relational")
    run_reload_with_quarantine(spark, data_dir, root).collect()
    tables = read_published_tables(spark, root, list(TABLE_ORDER))
    if url is None:
        url = f"jdbc:derby:{root.replace('file:', '')}/derby;create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "numPartitions": "1"}
    props = dict(properties or {})
    write_jdbc(tables, url, props)
    parts = []
    for name in TABLE_ORDER:
        copied = spark.read.jdbc(url, name, properties=props)
        for label, frame in (("source", tables[name]), ("database", copied)):
            parts.append(
                frame.agg(F.count(F.lit(1)).alias("v")).select(
                    F.lit(name).alias("table_name"), F.lit(label).alias("m"), "v"
                )
            )
    return _union(parts).groupBy("table_name").agg(
        F.sum(F.when(F.col("m") == "source", F.col("v"))).cast("long").alias("rows_source"),
        F.sum(F.when(F.col("m") == "database", F.col("v"))).cast("long").alias("rows_in_database"),
    )
