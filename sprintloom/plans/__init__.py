"""Named queries. Each is a function that takes `(spark, data_dir)` and returns a DataFrame.

Queries that write results also accept an `output` path. If it is omitted, they write to a new directory
under the cluster's shared directory.
"""
