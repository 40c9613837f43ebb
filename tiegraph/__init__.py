"""tiegraph: turn "who did what to whom, and when" event feeds into actor networks on Spark.

The package is a set of DataFrame -> DataFrame functions:

* ``functions``  - Column expressions: name parsing, dates, action classes, scores.
* ``sources``    - reading and writing the feed, dictionaries and result tables.
* ``operators``  - relational building blocks: current deliveries, coding, dedupe,
  membership (interval) joins, label rules, aggregates, panels, spells, graphs.
* ``plans``      - the named queries and end-to-end network jobs, each a function of
  ``(spark, tables_dir)`` that reads the input tables from a folder.
* ``streaming``  - Structured Streaming jobs that keep results current as reports arrive.
"""

__version__ = "0.1.0"
