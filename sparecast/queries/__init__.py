"""Ready-to-run standard analyses, each taking a SparkSession and the directory of input tables.

They use the default settings. Queries that persist data write to a new warehouse in the cluster's shared directory.
For custom settings or a permanent warehouse, use the jobs in `plans` and `streaming`, or the CLI.
"""
