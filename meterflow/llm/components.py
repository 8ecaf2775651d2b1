"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``component`` (its smallest node) of every node in ``links`` (a, b).

    Each round a node takes the smallest label around it and then that label's
    own label, so labels travel along paths in doubling steps. Every round is
    written to the shared folder, from where the next one starts.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "links")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both.distinct().write.parquet(f"{path}/links")
    both = spark.read.parquet(f"{path}/links")
    labels = both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node")
    rounds, last = 0, None
    while True:
        labels.write.parquet(f"{path}/round-{rounds}")
        labels = spark.read.parquet(f"{path}/round-{rounds}")
        total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == last:  # labels only ever fall, so an equal sum means no change
            return labels.select("node", F.col("label").alias("component"))
        last, rounds = total, rounds + 1
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.least("label", "near").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        labels = lower.join(above, "label").select("node", F.least("label", "above").alias("label"))
