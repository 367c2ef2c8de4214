"""Fraud modelling, booking analytics and dynamic pricing on Apache Spark.

The library is organised by layer:

* ``tollgate.sources``   -- readers for the raw tables and the JSON-lines feed
* ``tollgate.functions`` -- column expressions (pricing rule, calendar weeks)
* ``tollgate.operators`` -- reusable DataFrame -> DataFrame operators
* ``tollgate.plans``     -- the named jobs, each a function of (spark, data_dir)
* ``tollgate.streaming`` -- Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
