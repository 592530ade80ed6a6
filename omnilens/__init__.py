"""omnilens: customer and sales analytics over omnichannel retail transactions on Spark.

Every analysis is a lazy function from DataFrames (and explicit date or period
parameters) to a DataFrame, built from Spark's own joins, aggregations and
window functions so Catalyst can push filters into the Parquet scan, prune
columns and plan the shuffles.

Sub-packages:

* ``functions`` - column expressions: fiscal calendar, order and customer keys,
  rolling-date predicates.
* ``sources``   - reading and validating the raw tables, parsing the delimited
  store report, ingesting clean tables, the channel customer base and the
  partitioned store copy.
* ``operators`` - reusable DataFrame compositions: de-duplication, skew-safe
  "best row per key", distributed exact positions and tiles, shares of a total,
  as-of lookups over a day table.
* ``plans``     - the analytic jobs (cohorts, revenue, customers, stores,
  products, churn, data quality, approximate measures, churn models).
* ``streaming`` - Structured Streaming versions of ingest and of the
  continuously maintained aggregates.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
