"""Named queries: each is a function of ``(spark, folder)`` returning a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``.
"""
