"""plyframe: Spark-native ETL, analytics and data-quality jobs for archives of chess games.

The package turns a raw export of games in algebraic notation into a games table and a
one-row-per-ply moves table, answers sequence questions over them, profiles and validates
the tables, and publishes them to files, catalog tables, views and JDBC databases.

Layout:

* ``functions``  column expressions (move notation, event recoding, dates)
* ``operators``  reusable DataFrame -> DataFrame building blocks (filters, dense ids,
  sequences, checks, profiles, sketches, graph and rating fits)
* ``sources``    readers and writers (Parquet tables, CSV, catalog, JDBC)
* ``plans``      the chess jobs and reports built from the operators
* ``streaming``  Structured Streaming versions of the landing jobs
* ``jobs``       one function per named job taking ``(spark, folder)``
"""

__version__ = "0.1.0"
