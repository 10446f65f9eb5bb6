"""cabflow: taxi-trip ingestion, analytics and streaming on Apache Spark.

Subpackages:

* ``sources``   - reading trips, zones, landed CSV text, the lake and JDBC tables.
* ``functions`` - column expressions (null tokens, labels, money rounding, wall-clock
  times) and the Arrow-batch codec for framed Avro records.
* ``operators`` - reusable DataFrame operators (guarded zone joins, top-n per group,
  dense row index, duplicate detection).
* ``plans``     - the named analytical queries and ingestion jobs.
* ``streaming`` - Structured Streaming consumers and producers for the broker topics.
"""

__version__ = "0.1.0"
