"""Jobs: each reads the input tables under a root folder and returns its result.

Every job takes ``(spark, root)`` where ``root`` holds one Parquet folder per
input table, composes the operators lazily and runs actions only for key
guards and sinks.
"""
