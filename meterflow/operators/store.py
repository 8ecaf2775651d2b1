"""The series store: points keyed by (site, layer, name, ts), last write wins.

Parquet files are immutable, so the store is a write log: each write adds
rows under a ``version`` and readers resolve each key to its newest version.
A retried or replayed write adds equal points, which resolve to one. Nothing
already stored is removed. Compaction is an ordinary Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.timecols import floor_time
from meterflow.operators import catalog as cat
from meterflow.functions.exact import added_states, exact_sum, merged_state, state_sum, sum_state
from meterflow.operators.lateness import BLOCK_SIZE, LATE_OK, ON_TIME, TOO_LATE, Tagged, block_of
from meterflow.session import spread
from meterflow.sources.tables import STORED_POINTS_SCHEMA

POINT_KEY = ["site", "layer", "name", "ts"]
POINT_COLUMNS = ["site", "layer", "category", "name", "ts", "value"]


#: Topics with one device per site, whose readings count under any name.
ANY_NAME_TOPICS = ("water", "motion", "totalenergy", "totalwater")


def last_write(rows: DataFrame, key: list[str], order) -> DataFrame:
    """The value of each key's newest row by ``order`` (partial aggregation
    first, so a hot key is pre-reduced before the shuffle)."""
    return rows.groupBy(*key).agg(F.max_by("value", order).alias("value"))


def raw_archive(readings: DataFrame, catalog: DataFrame, *extra: str) -> DataFrame:
    """Every catalogued device and meter reading in the raw layer, late ones
    included. Water, motion and the meters are archived under any name; other
    topics keep only readings named exactly after a series. ``extra`` may ask
    for ``arrival``, the (seq, partition) of the reading that was kept."""
    raw = cat.routing(catalog).where(F.col("layer") == "raw").select(
        F.col("topic").alias("_topic"), F.col("name").alias("_series"), "category")
    j = readings.join(raw, (F.col("topic") == F.col("_topic")) &
                      (F.col("topic").isin(*ANY_NAME_TOPICS) | (F.col("name") == F.col("_series"))))
    arrival = F.struct("seq", "partition")
    points = j.groupBy("site", "_series", "category", "ts").agg(F.max_by("value", arrival).alias("value"), F.max(arrival).alias("arrival"))
    return points.select("site", F.lit("raw").alias("layer"), "category",
                         F.col("_series").alias("name"), "ts", "value", *extra)


def late_side_output(tagged: Tagged, topic: str = "water") -> DataFrame:
    """Water readings whose window had expired on arrival, kept apart from
    the daily sums with their original time."""
    return tagged.rows.where((F.col("topic") == topic) & (F.col("lateness") == TOO_LATE)).select(
        "site", "topic", "name", "ts", "value", "partition", "seq")


def waterlate_points(tagged: Tagged) -> DataFrame:
    """Diverted water floored to its day; the newest arrival wins, values are
    not summed."""
    late = late_side_output(tagged).withColumn("day", floor_time(F.col("ts")))
    return last_write(late, ["site", "day"], F.struct("seq", "partition")).select(
        "site", F.lit("Waterlate").alias("name"), "day", "value")


def late_revisions(tagged: Tagged, block_size: int = BLOCK_SIZE, before: DataFrame | None = None) -> DataFrame:
    """Each revision of a day's water sum caused by a tolerably late reading.

    Every on-time reading of a day arrives before its first tolerably late
    one (the high watermark only grows), so a revision is the day's on-time
    total plus the running sum of the late readings so far. The running sum
    is a two-level prefix scan, like the arrival scan: per-block sums of one
    site-day's late readings are prefix-summed in a small table, and each
    block adds its own running sum, so no task holds a whole site-day.

    ``before`` holds the daily totals of earlier batches, on which the readings
    of this one build.
    """
    water = tagged.rows.where(F.col("topic") == "water").withColumn("day", floor_time(F.col("ts")))
    base = water.where(F.col("lateness") == ON_TIME).groupBy("site", "day").agg(sum_state("value").alias("_base"))
    if before is not None:
        counted = before.where((F.col("topic") == "water") & F.col("lateness").isin(ON_TIME, LATE_OK))
        base = base.unionByName(counted.select("site", "day", F.col("total").alias("_base"))).groupBy("site", "day").agg(
            merged_state("_base").alias("_base"))
    late = water.where(F.col("lateness") == LATE_OK).withColumn("_blk", block_of(F.col("seq"), block_size))
    blocks = late.groupBy("site", "day", "_blk").agg(sum_state("value").alias("_bsum"))
    wb = Window.partitionBy("site", "day").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("site", "day", "_blk", merged_state("_bsum", over=wb).alias("_before"))
    w = Window.partitionBy("site", "day", "_blk").orderBy("seq", "partition").rowsBetween(
        Window.unboundedPreceding, 0)
    running = late.join(prefix, ["site", "day", "_blk"]).withColumn("_run", added_states("_before", sum_state("value", over=w)))
    return running.join(base, ["site", "day"], "left").select(
        "site", F.lit("W1").alias("name"), "day", "partition", "seq", state_sum(added_states("_run", "_base")).alias("value"))


def water_revision_impact(tagged: Tagged) -> DataFrame:
    """Per site and day revised by tolerably late water: the sum first
    emitted (on-time readings only), the final sum, the number of revisions
    and the change. Shows how much late data moves the daily figures."""
    water = tagged.rows.where((F.col("topic") == "water") & F.col("lateness").isin(ON_TIME, LATE_OK))
    late = F.col("lateness") == LATE_OK
    g = water.groupBy("site", floor_time(F.col("ts")).alias("day")).agg(
        F.coalesce(exact_sum(F.when(~late, F.col("value"))), F.lit(0.0)).alias("first_value"),
        exact_sum("value").alias("final_value"), F.count(F.when(late, 1)).alias("revisions"),
        exact_sum(F.when(late, F.col("value"))).alias("change"))
    return g.where(F.col("revisions") > 0).select("site", "day", "first_value", "final_value", "revisions", "change")


def compact(log: DataFrame) -> DataFrame:
    """Resolve a write log (with ``version``) to the current point per key:
    the newest version wins; among equal versions the larger value. Most points
    have one version, so they are brought together first and sorted once."""
    order = F.struct("version", "value")
    g = spread(log, log.count(), *POINT_KEY).groupBy(*POINT_KEY).agg(F.max_by(F.struct("category", "value"), order).alias("_p"))
    return g.select("site", "layer", F.col("_p.category").alias("category"), "name", "ts",
                    F.col("_p.value").alias("value"))


def upsert(log: DataFrame, new: DataFrame, path: str) -> DataFrame:
    """Merge new points into the store that ``log`` holds, and return it: they
    are written to ``path`` above every version in ``log``. A new point replaces
    a stored one with the same key, other stored points stay. Merging the same
    new points twice gives the same store."""
    write_versioned(new, path, next_version(log))
    return compact(log.unionByName(read_log(log.sparkSession, path)))


def revision_audit(old: DataFrame, new: DataFrame, points: int | None = None) -> DataFrame:
    """Points present in both whose value the new run changes. ``points`` is about
    the number of new ones, if known: more of them then make more tasks."""
    o = old.select(*POINT_KEY, F.col("value").alias("old_value"))
    n = new.select(*POINT_KEY, F.col("value").alias("new_value"))
    if points is not None:
        # Both sides: a join would follow the few tasks of the stored points.
        o, n = spread(o, points, *POINT_KEY), spread(n, points, *POINT_KEY)
    return o.join(n, POINT_KEY).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def next_version(log: DataFrame) -> Column:
    """A version above every stored one, as a lazy scalar subquery."""
    return F.coalesce(log.select(F.max("version")).scalar(), F.lit(0)) + F.lit(1)


def write_versioned(points: DataFrame, path: str, version: int | Column) -> None:
    """Append ``points`` to the store at ``path`` under ``version``,
    partitioned by layer and day."""
    (points.select(*POINT_COLUMNS)
     .withColumn("day", F.date_format(floor_time(F.col("ts")), "yyyy-MM-dd"))
     .withColumn("version", F.lit(version).cast("long"))
     .hint("rebalance", "layer", "day")
     .write.mode("append").partitionBy("layer", "day", "version").parquet(path))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Every point written by :func:`write_versioned`, with its version."""
    partitions = [T.StructField("layer", T.StringType()), T.StructField("day", T.StringType()), T.StructField("version", T.LongType())]
    schema = T.StructType([f for f in STORED_POINTS_SCHEMA.fields if f.name not in ("layer", "version")] + partitions)
    return spark.read.schema(schema).parquet(path).select(*POINT_COLUMNS, "version")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The current contents of a store written by :func:`write_versioned`."""
    return compact(read_log(spark, path))


def compact_store(spark, path: str, out_path: str, version: int = 0) -> None:
    """Write the current contents of the store at ``path`` as a fresh store
    at ``out_path`` holding one version, so later reads scan one row per
    point instead of the whole write log. The source store is left as is."""
    write_versioned(read_store(spark, path), out_path, version)
