"""Subscriber-attrition analytics on Spark.

Reads subscriber usage from monthly extracts or from a landed message
topic, decodes and cleans it, scores it with a boosted-tree ensemble
compiled into Spark column expressions, trains new ensembles with MLlib,
keeps the scored rows in an append-only prediction store, and builds the
reports a retention team reads, as lazy DataFrames, in batch or with
Structured Streaming.
"""

__all__ = ["schema"]
