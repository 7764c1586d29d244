"""vigil: Spark-native telemetry and ratings analytics.

Raw broker messages and crash reports become typed, keyed tables; keyed tables are
read as their latest row per key; crash logs are counted in event-time buckets and
searched by term, wildcard and fuzzy match; ratings are joined, aggregated and
exported.  Every job is a DataFrame plan that Spark partitions and optimizes.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
