"""reelforge: a PySpark engine for cleaning, reconciling and loading film data.

Scraped infobox records, a dirty film catalog and a large ratings table are
turned into typed, deduplicated and reconciled tables with native Spark
expressions.  Subpackages:

* ``functions`` -- column expressions: infobox value forms, money, dates,
  running times and strict casts.
* ``sources``   -- readers for the raw inputs (tables, JSON and CSV files).
* ``operators`` -- DataFrame-to-DataFrame steps: record filtering, key
  folding and consolidation, dedupe, profiling, reconciliation, rating
  aggregates, rating models and sinks.
* ``streaming`` -- Structured Streaming jobs over arriving ratings.
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
