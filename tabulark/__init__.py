"""tabulark: Spark-native cleaning, profiling, statistics and modelling of census-style survey records.

The package is organised by role:

* ``sources``   - readers for Parquet tables and raw CSV text, and the sinks that write results.
* ``functions`` - column expressions (label coding, trimming, seeded hashes, test statistics).
* ``operators`` - DataFrame-to-DataFrame building blocks (quality checks, quantiles, correlations, ...).
* ``model``     - feature preparation, boosted-tree training, scoring and evaluation on MLlib.
* ``plans``     - the named jobs a data team runs; each takes a SparkSession and a table folder.
* ``streaming`` - Structured Streaming versions of the intake jobs, restartable from checkpoints.
"""

__version__ = "0.1.0"
