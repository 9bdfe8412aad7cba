"""Jobs: each reads the landed tables under a base folder and returns the report as a DataFrame.

Jobs that must leave a table behind (a deduplicated topic, a model, a
quarantine, a stream's output) write it under the session's shared work
folder (``spark.checkpoint.dir``) unless given a location, and return
the written table read back.
"""
