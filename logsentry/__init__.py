"""logsentry: security and operations log analytics as Spark DataFrame jobs.

Cloud audit entries, container log text and pod inventories are turned into one raw log
table, normalized, enriched with lookups, rolled up into per-service five-minute feature
windows, scored by detectors, models and declarative rules, and finally summarized into
alert digests and dashboard tables.  Every stage is a function from DataFrames to a
DataFrame, so the same code runs in batch and inside Structured Streaming micro-batches.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
