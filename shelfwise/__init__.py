"""shelfwise: retail analytics for a multi-store grocery chain on PySpark.

The package turns the chain's raw tables (catalogue, stores, assortment, shelf
scans, till receipts and JSON baskets) into dimensions, sales and availability
reports, assortment depth figures, data-quality findings, stored receipts, an
audit trail of catalogue changes and repeatable random samples.  Every job is
a plan of built-in DataFrame operations, so Catalyst prunes columns, pushes
filters into the Parquet scans and picks join strategies at run time.

Subpackages:

* ``sources``   -- typed table reads, delimited-file loads, layouts, exports.
* ``functions`` -- column expressions: text keys, dates and period labels,
                   money arithmetic, JSON baskets, repeatable random draws.
* ``operators`` -- DataFrame-to-DataFrame building blocks and reports.
* ``plans``     -- multi-step jobs that write: ingestion, loads, merges.
* ``streaming`` -- Structured Streaming versions of ingestion and audit.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
