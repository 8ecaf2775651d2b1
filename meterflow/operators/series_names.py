"""Which raw series a reading belongs to, as a column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.operators.meters import METERS
from meterflow.operators.rollups import ENERGY_DEVICES, THERMOMETERS

#: Topics with one device per site, whose readings count under any name.
TOPIC_SERIES = {"water": "W1", "motion": "Mov1", **{topic: names[0] for topic, names in METERS.items()}}


def raw_series() -> Column:
    """The raw series that archives a reading (topic, name); null for none."""
    series = F.when(F.lit(False), F.lit(None).cast("string"))
    for topic, name in TOPIC_SERIES.items():
        series = series.when(F.col("topic") == topic, F.lit(name))
    for topic, names in {**ENERGY_DEVICES, **THERMOMETERS}.items():
        series = series.when((F.col("topic") == topic) & F.col("name").isin(*names), F.col("name"))
    return series


def topic_of_series() -> Column:
    """The topic that feeds the raw series ``name``; null for unknown names."""
    topics = {name: topic for topic, name in TOPIC_SERIES.items()}
    topics |= {name: topic for topic, names in {**ENERGY_DEVICES, **THERMOMETERS}.items() for name in names}
    topic = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, t in topics.items():
        topic = topic.when(F.col("name") == name, F.lit(t))
    return topic
