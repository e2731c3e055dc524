"""ledgerpoint: Spark-native customer reporting and 2-D point mining.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``functions``  column expressions (age bands, strict number parsing, text
  rendering, grid cells, seeded hashing),
* ``sources``    table readers, parsers for delivered text lines, text sinks,
* ``operators``  reusable relational, spatial, clustering and generator steps,
* ``plans``      the end-to-end reports and mining jobs built from them,
* ``streaming``  Structured Streaming versions of the profile and ingest jobs.

No function creates a SparkSession; callers pass DataFrames or a session in.
"""

__version__ = "0.1.0"
