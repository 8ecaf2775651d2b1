"""Incremental refresh of the series store.

Reads only the records past a consumer group's resume points, continues
from the state the previous run left (high watermarks, last meter values,
daily totals, processed offsets), recomputes the days the new records touch,
writes them as a new version of the store, and finally commits the group's new
resume points. Days no new record touches are not rewritten.

Where a site's topic lies on several partitions, as that of keyless records
does, a new record can come before old ones in arrival order. It then changes
how old readings count, on any day. Such sites are recomputed from all their
decoded readings, which the earlier runs stored, and kept whole from then on, so
that points that no longer arise disappear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import store
from meterflow.operators.decode import READING_COLUMNS
from meterflow.operators.lateness import materialize, tag_lateness
from meterflow.operators.offsets import records_after
from meterflow.plans.series_job import points_of
from meterflow.streaming.engine import SeriesStream

ANALYTICS_GROUP = "building-analytics"


def _reordered_sites(engine: SeriesStream, spark: SparkSession, batch_id: int) -> DataFrame:
    """Sites with a record that precedes one of an earlier batch, in this batch
    or before."""
    first = engine.batch_readings(spark, batch_id).groupBy("site", "topic").agg(F.min(F.struct("seq", "partition")).alias("first"))
    sites = first.join(engine.keys_before(spark, batch_id), ["site", "topic"]).where(F.col("first") < F.col("last")).select("site")
    if batch_id > 1:
        sites = sites.unionByName(spark.read.parquet(f"{engine.path('reordered_sites')}/{batch_id - 1}"))
    path = f"{engine.path('reordered_sites')}/{batch_id}"
    sites.distinct().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refreshed_store(engine: SeriesStream, spark: SparkSession, batch_id: int) -> DataFrame:
    """The store after batch ``batch_id``, with sites whose records came out of
    order computed anew. Their stored points of before the first run stay where
    no series has a new one."""
    sites = _reordered_sites(engine, spark, batch_id)
    readings = engine.readings(spark).join(sites, "site", "left_semi").select(*READING_COLUMNS)
    points = points_of(materialize(tag_lateness(readings, dedupe=False)), engine.catalog).points
    kept = engine.seeded_points(spark).join(sites, "site", "left_semi").join(points, store.POINT_KEY, "left_anti")
    path = f"{engine.path('reordered_points')}/{batch_id}"
    points.unionByName(kept).write.mode("overwrite").parquet(path)
    return engine.store(spark).join(sites, "site", "left_anti").unionByName(spark.read.parquet(path))


def refresh(engine: SeriesStream, messages: DataFrame, commits: DataFrame, batch_id: int,
            group: str = ANALYTICS_GROUP, commits_path: str | None = None) -> DataFrame:
    """Process the records past ``group``'s resume points as batch ``batch_id``
    (from 1) of ``engine`` and return the store. With ``commits_path`` the new
    resume points are appended there once the store is written."""
    new = records_after(messages, commits, group)
    engine.process(new, batch_id)
    result = refreshed_store(engine, messages.sparkSession, batch_id)
    if commits_path:
        new_points = new.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
        (new_points.select(F.lit(group).alias("group_id"), "topic", "partition", "committed_offset",
                           F.current_timestamp().alias("committed_at"))
         .write.mode("append").parquet(commits_path))
    return result


def batch_engine(spark: SparkSession, out_dir: str, catalog: DataFrame) -> SeriesStream:
    """An engine with batch semantics: open days are stored too."""
    return SeriesStream(out_dir, catalog, closed_only=False)
