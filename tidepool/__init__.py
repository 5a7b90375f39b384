"""tidepool: Spark-native ingestion, cleansing and delivery of messy files and feeds.

The package turns landed text (CSV, JSON lines, access logs, delimited records),
nested documents and keyed price feeds into clean, typed tables, and delivers
them to files, catalog tables and databases by append, replace or upsert.

Layout:

* ``sources``   - readers for files, line tables, databases and HTTP payloads
* ``sinks``     - writers for files, catalog tables and JDBC databases
* ``functions`` - column expressions (log fields, dates, validation, nesting)
* ``operators`` - DataFrame-to-DataFrame building blocks (hierarchies, merges,
  sessions, graph ranking, clustering, sketches)
* ``plans``     - end-to-end jobs over the project's tables, one function per job
* ``streaming`` - micro-batch ingestion that survives restarts
"""

__version__ = "0.1.0"
