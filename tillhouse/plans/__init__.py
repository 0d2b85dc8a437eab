"""Named queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

They apply the library's functions to the input tables, for use from the command line or a notebook. Queries that
write data use a new scratch directory; to persist the output, call the underlying job with an output path.
"""
