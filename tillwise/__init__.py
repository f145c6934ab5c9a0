"""tillwise: retail invoice-line analytics as composable Spark DataFrame jobs.

The package turns raw invoice lines (text as exported from a point-of-sale
system, CSV files as they land, or rows typed by a SQL store) into a clean
line table, daily and monthly sales summaries, a bought-together product
report and dashboard-ready extracts.  Every step is a plain
``DataFrame -> DataFrame`` function built from Spark SQL built-ins, so
Catalyst can prune columns, push filters into the scan and plan the
shuffles; I/O lives at the edges in :mod:`tillwise.sources`.

Layout:

* :mod:`tillwise.functions` - column expressions (missing tokens, number
  and timestamp parsing, display formatting).
* :mod:`tillwise.operators` - DataFrame operators (cleaning, summaries,
  baskets and pairs, export formatting, data quality, customer analytics,
  graph and itemset mining, sketches).
* :mod:`tillwise.sources` - CSV, landed-file, table, JDBC and extract I/O.
* :mod:`tillwise.plans` - composed jobs (ingest, transform, publish, the
  whole run, incremental merges) and per-dataset report entry points.
* :mod:`tillwise.streaming` - Structured Streaming over landed files.
"""

__version__ = "0.1.0"
