"""meridian: Spark-native analytics for spatial, signal and numeric tables.

The package is a set of DataFrame -> DataFrame and Column -> Column functions:

* ``meridian.functions``  column expressions (rounding, great-circle distance,
  number formatting, text parsing)
* ``meridian.sources``    table loading, landed-text ingestion with quarantine,
  and sinks (named tables, text report folders)
* ``meridian.operators``  reusable relational, signal, clustering, PCA, series,
  raster, sketch and neural-regression operators
* ``meridian.plans``      end-to-end jobs that read a folder of tables and answer
  one analytical question each
* ``meridian.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
