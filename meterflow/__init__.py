"""meterflow: building-sensor analytics on Apache Spark.

Decodes sensor messages from seven topics, tags late readings by arrival
order, computes daily sums, means, meter differences and leak figures, and
keeps raw and processed time series in a last-write-wins Parquet store, in
batch and with Structured Streaming.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
