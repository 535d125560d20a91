"""tessera: batch and streaming analytics on Spark DataFrames.

The package is a set of small DataFrame operators (``operators``), readers,
writers and catalog helpers (``sources``), column and array helpers
(``functions``), ready-made analyses of emergency calls, flight delays,
candy counts, temperature series and plain text built from them (``plans``),
and incremental ingestion jobs (``streaming``).

Every operator takes and returns lazy DataFrames, so Spark's optimizer sees
the whole plan: filters reach the Parquet scan, only the needed columns are
read, and aggregations combine partially before any shuffle.
"""

__version__ = "0.1.0"
