"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.session import work_dir


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, which cuts its lineage."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``stored`` wrote, once nothing reads it any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or other) neighbours to its smallest neighbour."""
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    near = down.union(links.select(F.least("a", "b"), F.greatest("a", "b"))) if larger else down
    smallest = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    tied = near.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"), "u")
    if larger:
        return tied.where("a > u and a != b").select("a", "b").distinct()
    ends = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return tied.select("a", "b").union(ends).where("a != b").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: node, component.

    ``links`` has columns a and b, both long and not null. The number of passes
    grows with the logarithm of the longest chain. No links give no rows.
    """
    folder = work_dir(spark, "components")
    links = links.where("a != b")
    for step in range(100):
        links = stored(_stars(_stars(links, larger=True), larger=False), folder, f"links-{step}")
        # done when every node is tied to one root, and no root to another
        roots = links.select(F.col("b").alias("a"), F.lit(True).alias("root")).distinct()
        ties = links.groupBy("a").agg(F.count("*").alias("n")).join(roots, "a", "left")
        if ties.where("n > 1 or root").isEmpty():
            break
    else:
        raise RuntimeError("components did not settle")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
