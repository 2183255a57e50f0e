"""martlane: an e-commerce warehouse on Spark.

The package loads raw shop data (users, products, a calendar, and three event
tables: web requests, purchases and clicks), validates and quarantines bad rows,
keeps three daily metric tables ("marts") current through idempotent upserts,
and answers business questions over the result. Everything is expressed with
Spark's DataFrame API so Catalyst plans it and the work scales with the cluster.

Layout:

- ``functions``: column expressions (dates, URLs, money, ratios).
- ``sources``: raw-table readers, row validation and quarantine, CSV and JDBC.
- ``operators``: reusable multi-step operators (upsert, sessionization,
  graph iterations, clustering).
- ``plans``: the marts, analytics, data-quality reports and pipelines.
- ``streaming``: incremental loaders and live metrics on Structured Streaming.
- ``jobs``: one function per named job, taking ``(spark, source_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
