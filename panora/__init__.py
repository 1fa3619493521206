"""panora: country-by-time panel analytics on Apache Spark.

The package works on two panels: daily epidemic reports per location and
annual fossil CO2 emissions per country.  Every analysis is a plain
``DataFrame -> DataFrame`` function built from Spark's own relational
operators, so the same code runs on a laptop or a large cluster.

Layout:

* ``panora.sources``   -- schemas, table loading, raw CSV text parsing, writers.
* ``panora.functions`` -- column expressions (calendar buckets that ignore the session time zone).
* ``panora.operators`` -- general panel operators (current versions, top-k,
  best row per group, period comparison, run-length intervals, ...).
* ``panora.plans``     -- the analyses and jobs themselves.
* ``panora.streaming`` -- Structured Streaming ingest and monitors.
"""

__version__ = "0.1.0"
