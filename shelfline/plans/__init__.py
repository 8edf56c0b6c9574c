"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that persist data also take ``out_dir``; see :class:`shelfline.sources.workspace.Workspace`.
A ``.sql`` file next to a job holds its DuckDB reference query, and the tests compare the results.
"""
