"""quarry: retail feed analytics and tabular machine learning on Spark.

The package is a set of functions that take and return Spark DataFrames:

* ``quarry.sources``    reading and writing CSV, text feeds and Parquet tables
* ``quarry.functions``  column expressions (number parsing, hashing, formatting)
* ``quarry.operators``  cleaning, profiling, sampling, retail reports, models
* ``quarry.plans``      complete jobs over named tables, one function per job
* ``quarry.streaming``  incremental ingestion of the sales feed

Every job takes a ``SparkSession`` and the folder that holds its input tables.
"""

__version__ = "0.1.0"
