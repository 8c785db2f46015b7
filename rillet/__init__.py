"""rillet: streaming analytics and a real-time order warehouse on Spark.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs on a bounded table or on a Structured
Streaming source.  Sub-packages:

* ``sources``   - readers for message-log shaped tables, text, CSV, JSON, JDBC
* ``functions`` - column expressions (JSON fields, tokenizing, time formats)
* ``operators`` - reusable relational operators (ordered aggregates, windows,
  late-data tagging, joins, change-data-capture, keyed tables)
* ``plans``     - the named jobs over the shop, access-log and event tables
* ``streaming`` - micro-batch sinks and streaming drivers for the jobs
"""

__version__ = "0.1.0"
