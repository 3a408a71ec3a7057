"""orderlens: Spark batch and streaming analytics for retail orders, shipments and reviews.

The package lands raw CSV feeds and dimension snapshots, validates keys and references,
and builds three published reports (holiday orders by month, late and undelivered
shipments, and a profile of the best-reviewed product), together with the per-product
and monitoring queries those reports are made of.

Layout:

* ``sources``   -- reading tables, listing dropped CSV objects and parsing their lines
* ``functions`` -- shared column expressions (percentages, lateness, UTC dates)
* ``operators`` -- pure DataFrame -> DataFrame building blocks and reports
* ``plans``     -- jobs of ``(spark, root)`` that read tables and run the operators,
  including the all-or-nothing load and the daily report run
* ``sinks``     -- CSV export and run-folder commits
* ``streaming`` -- Structured Streaming versions of the feed merges and counters
"""

from orderlens.params import ReportParams

__all__ = ["ReportParams"]
