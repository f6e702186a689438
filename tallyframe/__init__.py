"""Batch and streaming analytics on Spark DataFrames.

Every analysis is a plain function from DataFrames to a DataFrame. Nothing runs
until the caller triggers an action, so Catalyst plans each analysis as a whole:
filters and column selections reach the Parquet scan, aggregations run partially
before every shuffle, and adaptive execution picks join strategies at run time.

Subpackages:

* ``sources``   - table readers with declared schemas, CSV/text scans and sinks,
                  and the parser for raw registration CSV lines.
* ``functions`` - column expressions shared by several analyses.
* ``operators`` - reusable relational building blocks (group winners, previous
                  row, global rank, two-sided views, row replication).
* ``plans``     - the analyses, one module per subject, each next to the SQL
                  that states what it returns.
* ``streaming`` - incremental versions of some analyses on Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
