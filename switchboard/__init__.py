"""switchboard: call-detail-record analytics on Apache Spark.

Raw switch records (one ``;``-delimited line per call) are parsed, filtered,
located by longest-prefix match, expanded into one row per routing attempt,
resolved against customer, vendor and release-code dimensions and loaded into
a star-schema fact table.  The same ``DataFrame -> DataFrame`` transformations
run on batch tables and on Structured Streaming micro-batches.
"""

__all__ = ["layout", "session"]
