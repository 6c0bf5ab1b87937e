"""amity: friendship-graph analytics on Apache Spark.

Every job is a function from DataFrames to DataFrames, built from Spark's own
joins, aggregates, windows and array expressions, so Catalyst plans and
distributes the work. The layers are:

* ``amity.sources``   - parse raw adjacency, profile and change-log text; quarantine bad lines;
                        read and write the tab-separated text layouts.
* ``amity.functions`` - column expressions (id validation, ages, labels, report lines).
* ``amity.operators`` - graph and profile operators (edges, pairs, joins, rankings,
                        triangles, iterative graph algorithms, sketches, predictions).
* ``amity.plans``     - end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame.
* ``amity.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
