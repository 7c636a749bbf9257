"""tessitura: profile and classify tagged music records with Spark DataFrames.

The package is organised by layer:

* ``functions`` - column expressions (list cells, genre taxonomy, series maths,
  word tokens, hash buckets). They build Catalyst expressions only.
* ``operators`` - DataFrame-to-DataFrame steps (current deliveries, validity,
  counts, metrics, encoders, LIBSVM parsing, heavy hitters).
* ``sources`` - table, TSV, text and LIBSVM readers and the sinks.
* ``plans`` - the end-to-end jobs and one function per report, each taking a
  ``SparkSession`` and the folder that holds the input tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
