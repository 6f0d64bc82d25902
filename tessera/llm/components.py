"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id, as (id, component).

    ``links`` has the columns a and b. Each round takes the smallest label among the neighbours and then
    the label of that label, so labels travel in jumps that double and few rounds are needed. Every round is
    written to the shared folder, which also bounds the lineage.
    """
    spark = links.sparkSession
    folder = fresh_folder(spark, "components")
    links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct() \
        .write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")) \
        .withColumn("moved", F.lit(True)).write.parquet(f"{folder}/round0")
    turn = 0
    while True:
        labels = spark.read.parquet(f"{folder}/round{turn}")
        if turn and labels.where("moved").isEmpty():
            return labels.select("id", "component")
        near = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("nearest")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                               F.least("component", "nearest").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        turn += 1
        (lower.join(jump, "component").select("id", F.least("component", "next").alias("component"), "old")
         .select("id", "component", (F.col("component") != F.col("old")).alias("moved"))
         .write.parquet(f"{folder}/round{turn}"))
