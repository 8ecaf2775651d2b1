"""Moving topics to another number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.wire import site_of
from meterflow.operators.lateness import BLOCK_SIZE, block_of
from meterflow.operators.offsets import latest_commits

#: Sites are laid end to end in this many stretches, each put in order by itself.
STRETCHES = 1024


def place_sites(sizes: DataFrame, partitions: int) -> DataFrame:
    """The partition of each site of a topic: topic, site, partition.

    ``sizes`` has the number of ``records`` per topic and site. Sites are laid end
    to end, and each goes to the partition in whose equal share of the topic it
    starts. So a partition holds at most its share and one more site."""
    s = sizes.withColumn("_stretch", F.pmod(F.xxhash64("site"), F.lit(STRETCHES)))
    stretches = s.groupBy("topic", "_stretch").agg(F.sum("records").alias("_n"))
    topic = Window.partitionBy("topic")
    starts = stretches.select(
        "topic", "_stretch", F.sum("_n").over(topic).alias("_all"),
        (F.sum("_n").over(topic.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_start"))
    so_far = Window.partitionBy("topic", "_stretch").orderBy("site").rowsBetween(Window.unboundedPreceding, 0)
    placed = s.withColumn("_before", F.sum("records").over(so_far) - F.col("records")).join(starts, ["topic", "_stretch"])
    return placed.select("topic", "site", F.expr(f"cast((_start + _before) * {partitions} div _all as int)").alias("partition"))


def repartition_topics(records: DataFrame, partitions: int = 12, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Distinct broker records with their new and old partition and offset.

    All records of a site stay in order in one partition, whose offsets run from 0
    without gaps. Positions are counted in blocks of old offsets, so neither a
    busy site nor a partition is put in order by one task."""
    r = records.select("key", "value", "topic", site_of(F.col("key")).alias("site"), F.col("partition").alias("old_partition"),
                       F.col("offset").alias("old_offset"), block_of(F.col("offset"), block_size).alias("_blk"))
    blocks = r.groupBy("topic", "site", "_blk").agg(F.count("*").alias("records"))
    places = place_sites(blocks.groupBy("topic", "site").agg(F.sum("records").alias("records")), partitions)
    placed = blocks.join(places, ["topic", "site"])
    part = Window.partitionBy("topic", "partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, 0)
    starts = placed.groupBy("topic", "partition", "_blk").agg(F.sum("records").alias("_n")).select(
        "topic", "partition", "_blk", (F.sum("_n").over(part) - F.col("_n")).alias("_start"))
    in_block = Window.partitionBy("topic", "partition", "_blk").orderBy("old_offset", "old_partition")
    moved = r.join(placed.drop("records"), ["topic", "site", "_blk"]).withColumn("_i", F.row_number().over(in_block) - 1)
    return moved.join(starts, ["topic", "partition", "_blk"]).select(
        "key", "value", "topic", "partition", (F.col("_start") + F.col("_i")).alias("offset"), "old_partition", "old_offset")


def moved_resume_points(moved: DataFrame, commits: DataFrame, partitions: int = 12, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Where each group resumes on the new partitions: the first record that it
    hasn't processed, or the end. Records between that one and its last commit may
    be processed again, but none is left out.

    Whole blocks past a commit count by their first record; only the block that
    holds the commit is joined record by record."""
    m = moved.select("topic", "partition", "offset", "old_partition", "old_offset", block_of(F.col("old_offset"), block_size).alias("_blk"))
    ends = m.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    groups = commits.select("group_id").distinct()
    all_parts = m.select("topic").distinct().select("topic", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))).alias("partition"))
    # Every group gets a row for every partition, so these products are the result itself.
    grid = all_parts.crossJoin(groups)
    olds = m.select("topic", "old_partition").distinct().crossJoin(groups)
    latest = latest_commits(commits).withColumnRenamed("partition", "old_partition")
    resume = olds.join(latest, ["group_id", "topic", "old_partition"], "left").withColumn("_at", block_of(F.col("committed_offset"), block_size))
    firsts = m.groupBy("topic", "old_partition", "partition", "_blk").agg(F.min("offset").alias("offset"))
    later = resume.join(firsts, ["topic", "old_partition"]).where("committed_offset is null or _blk > _at")
    inside = resume.where("committed_offset is not null").withColumnRenamed("_at", "_blk").join(
        m, ["topic", "old_partition", "_blk"]).where("old_offset >= committed_offset")
    columns = ["group_id", "topic", "partition", "offset"]
    pending = later.select(*columns).unionByName(inside.select(*columns)).groupBy("group_id", "topic", "partition").agg(F.min("offset").alias("_first"))
    return grid.join(ends, ["topic", "partition"], "left").join(pending, ["group_id", "topic", "partition"], "left").select(
        "group_id", "topic", "partition", F.coalesce("_first", "end_offset", F.lit(0)).alias("committed_offset"))
