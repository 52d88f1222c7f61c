"""estatelab: clean, profile, correlate and model housing listings with Spark.

The package is organised by layer:

* ``sources``   - reading and writing tables, CSV exports and saved models.
* ``functions`` - column expressions (cell validity, cosine, keyed splits, name folding).
* ``operators`` - schema-independent DataFrame operators (profiling, encoding,
  scaling, similarity search, repair, correlation, regression).
* ``plans``     - the listing jobs: each takes a SparkSession and the folder
  holding the listing tables and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the listing jobs.
"""

__version__ = "0.1.0"
