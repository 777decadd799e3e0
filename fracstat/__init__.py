"""fracstat: Spark-native analytics for well completion and production tables.

The library cleans wide well-record exports, totals fluid volumes across the
repeated fluid slots, builds overlapping fluid-system cohorts, summarises
distributions (exact quantiles, median curves, histograms, box summaries) and
compares cohorts with distributed Mann-Whitney and Kruskal-Wallis tests.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
expressions, so samples stay on the executors and results come back as tables.

Layout:

* ``fracstat.sources``   -- table loading, export-line parsing, schema reports, sinks
* ``fracstat.functions`` -- column-expression helpers (labels, erfc, bins, geo)
* ``fracstat.operators`` -- general operators (quantiles, rank tests, upserts, ...)
* ``fracstat.plans``     -- the well-study jobs composed from the operators
* ``fracstat.streaming`` -- Structured Streaming and incremental jobs
"""

__version__ = "0.1.0"
