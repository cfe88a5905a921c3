"""eventmart: batch and streaming analytics over dated company layoff events, on Spark.

The package reads raw, all-text layoff reports, profiles and cleans them under two
cleaning profiles, and answers ranking, share-of-total, year-over-year and rolling
trend questions as DataFrame plans. Every public operator takes and returns a
``DataFrame``; only sinks and jobs trigger Spark actions.

Subpackages:

* ``functions``  column expressions: null spellings, numbers, dates, stripping,
  both roundings, guarded division and SQL ``LIKE`` matching.
* ``sources``    declared-schema readers for reports, uploads and saved requests;
  table, CSV and mart sinks.
* ``operators``  cleaning, profiling, headline queries, views, slicers, ranked
  reports, marts, dashboard measures and chart datasets.
* ``plans``      end-to-end jobs and the ``(spark, data_dir)`` query catalog.
* ``streaming``  continuous ingestion and monthly totals with Structured Streaming.
"""

__version__ = "0.1.0"
