"""Warehouse and analytics jobs for a car-rental booking marketplace, written on Spark.

Raw sessions, searches, bookings, cancellations, partner records and a currency-rate
lookup are staged, validated and built into a star schema (partner and user dimensions,
booking and session facts, a daily funnel mart). Analytical reports, customer-success
metrics, data-quality checks, governance jobs and streaming variants read from it.

Layout:

* ``sources``   declared schemas, readers and sinks (tables, CSV reports, keyed upsert)
* ``functions`` column expressions (title case, non-NULL flags, guarded division, hashing)
* ``operators`` reusable DataFrame operators (newest version per key, as-of rate join,
  trailing time-range counts, z-scores, sessionization, history of changes)
* ``plans``     the table jobs and reports, from staging to customer metrics
* ``streaming`` Structured Streaming versions of the incremental jobs
* ``jobs``      one function per job taking ``(spark, source_dir)``
"""

from rentwise.session import build_session

__all__ = ["build_session"]
