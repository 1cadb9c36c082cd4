"""quayside: port-operations analytics on Apache Spark.

Lazy DataFrame operators and jobs that clean operational feeds (vessel calls,
crane spells, yard and gate readings, weather, AIS positions, cost rates),
align them in time, derive trailing features and future-looking targets, and
turn them into recommendations, cost and scenario analytics, heat tables,
data-quality reports and model scores, in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
