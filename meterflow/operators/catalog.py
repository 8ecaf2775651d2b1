"""The configured output series and their store paths.

Paths are ``root.<layer>.<category>.<name>.value``; processed series hold
results, raw series hold readings as they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["layer", "category", "name", "topic", "unit", "path"]


def expected_path(layer="layer", category="category", name="name"):
    return F.concat(F.lit("root."), F.col(layer), F.lit("."), F.col(category), F.lit("."),
                    F.col(name), F.lit(".value"))


def validated(catalog: DataFrame) -> DataFrame:
    """One row per (layer, name) with ``valid`` false when its path is not the
    expected one or the series is configured twice."""
    g = catalog.groupBy("layer", "name").agg(
        F.first("category").alias("category"), F.first("topic").alias("topic"),
        F.first("unit").alias("unit"), F.first("path").alias("path"),
        F.count("*").alias("_n"),
        F.min((F.col("path") == expected_path()).cast("int")).alias("_ok"))
    return g.select(*CATALOG_COLUMNS,
                    F.coalesce((F.col("_n") == 1) & (F.col("_ok") == 1), F.lit(False)).alias("valid"))


def routing(catalog: DataFrame) -> DataFrame:
    """One row per configured series: layer, name, category, topic, path."""
    return catalog.select("layer", "name", "category", "topic", "path").dropDuplicates(["layer", "name"])


def with_category(points: DataFrame, catalog: DataFrame, *extra: str) -> DataFrame:
    """Attach each point's category from the catalog; unknown series drop out.
    ``extra`` columns stay."""
    r = routing(catalog).select("layer", "name", "category")
    return points.join(r, ["layer", "name"]).select("site", "layer", "category", "name", "ts", "value", *extra)


def project_points(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Store points addressed by their series path."""
    r = routing(catalog).select("layer", "name", "path")
    return points.join(r, ["layer", "name"]).select("site", "path", "ts", "value")
