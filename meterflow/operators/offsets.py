"""Consumer-group commits against the records on each partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.decode import MESSAGE_KEY

BLOCK = 1 << 20


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's resume point per partition: its latest commit by time
    (ties: the larger offset)."""
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed_offset"))


def resume_points(commits: DataFrame, messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """Where each group resumes on each partition and how many records remain.

    Remaining records are counted without pairing every record with every
    group: whole offset blocks past the resume point are summed from a small
    per-block count table, and only the block holding the resume point is
    joined record by record."""
    records = messages.select(*MESSAGE_KEY).dropDuplicates(MESSAGE_KEY).withColumn(
        "_blk", F.floor(F.col("offset") / block).cast("long"))
    ends = records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.count("*").alias("_total"))
    # Every group has a resume point on every partition, so this product is the result itself.
    grid = ends.crossJoin(commits.select("group_id").distinct())
    r = grid.join(latest_commits(commits), ["group_id", "topic", "partition"], "left").withColumn(
        "_cblk", F.floor(F.col("committed_offset") / block).cast("long"))
    key = ["group_id", "topic", "partition"]
    block_counts = records.groupBy("topic", "partition", "_blk").agg(F.count("*").alias("_n"))
    later = r.where(F.col("committed_offset").isNotNull()).join(
        block_counts, ["topic", "partition"]).where(F.col("_blk") > F.col("_cblk")).groupBy(*key).agg(
        F.sum("_n").alias("_later"))
    inside = r.where(F.col("committed_offset").isNotNull()).join(
        records.withColumnRenamed("_blk", "_cblk"), ["topic", "partition", "_cblk"]).where(
        F.col("offset") >= F.col("committed_offset")).groupBy(*key).agg(F.count("*").alias("_inside"))
    out = r.join(later, key, "left").join(inside, key, "left")
    pending = F.when(F.col("committed_offset").isNull(), F.col("_total")).otherwise(
        F.coalesce("_later", F.lit(0)) + F.coalesce("_inside", F.lit(0)))
    return out.select("group_id", "topic", "partition", "committed_offset", "end_offset",
                      pending.cast("long").alias("pending"))


def commit_anomalies(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Commits that move backwards, or point past the end of their partition."""
    c = commits.distinct()
    w = Window.partitionBy("group_id", "topic", "partition").orderBy(
        "committed_at", "committed_offset").rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_prev", F.max("committed_offset").over(w))
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
    j = c.join(ends, ["topic", "partition"], "left")
    kind = (F.when(F.col("_prev").isNotNull() & (F.col("committed_offset") < F.col("_prev")), F.lit("backwards"))
            .when(F.col("_end").isNull() | (F.col("committed_offset") > F.col("_end")), F.lit("past_end")))
    return j.select("group_id", "topic", "partition", "committed_offset", "committed_at",
                    kind.alias("kind")).where(F.col("kind").isNotNull())


def _may_follow(resume: DataFrame) -> Column:
    """A condition that the Parquet scan can use to skip old records: each topic
    from its lowest resume point on. Only a row per topic comes to the driver."""
    topics = resume.groupBy("topic").agg(F.min("_resume").alias("first"), F.collect_set("partition").alias("partitions")).collect()
    known = F.lit(False)
    for t in topics:
        known = known | ((F.col("topic") == t["topic"]) & ((F.col("offset") >= t["first"]) | ~F.col("partition").isin(t["partitions"])))
    return known | ~F.col("topic").isin([t["topic"] for t in topics])


def records_after(messages: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records at or past ``group``'s resume points (all of a partition it has
    never committed on)."""
    resume = latest_commits(commits.where(F.col("group_id") == group)).select(
        "topic", "partition", F.col("committed_offset").alias("_resume"))
    return messages.where(_may_follow(resume)).join(resume, ["topic", "partition"], "left").where(
        F.col("_resume").isNull() | (F.col("offset") >= F.col("_resume"))).drop("_resume")


def records_before(messages: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records below ``group``'s resume points: what it has already processed."""
    resume = latest_commits(commits.where(F.col("group_id") == group)).select(
        "topic", "partition", F.col("committed_offset").alias("_resume"))
    return messages.join(resume, ["topic", "partition"]).where(
        F.col("offset") < F.col("_resume")).drop("_resume")
