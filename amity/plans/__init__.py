"""End-to-end jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the raw Parquet tables (``adjacency_lines``,
``profile_lines``, ``friendship_changes``, ``pair_lookups``). Results are lazy
unless a job must write files; callers trigger the work.
"""
