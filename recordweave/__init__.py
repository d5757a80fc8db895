"""recordweave: integrate and reconcile personnel records with Spark.

The library is a set of DataFrame-in, DataFrame-out functions:

* ``functions``  column expressions: text and postal cleaning, timestamp
  parsing, reading name/value field lists.
* ``operators``  table-level work: decoding landed feed pages, business
  rules, joins, keyed merges, reconciliation of table copies.
* ``sources``    reading and writing: landed pages, CSV, JDBC, stored
  snapshots and reports.
* ``plans``      end-to-end jobs over the project's tables, each taking a
  ``SparkSession`` and the folder that holds the tables.
* ``streaming``  the same jobs run continuously with Structured Streaming.
"""

__version__ = "0.1.0"
