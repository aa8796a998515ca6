"""Structured Streaming jobs.

Each ``start_*`` function takes streams and a folder, starts a query and returns a
:class:`~turnout.streaming.base.StreamJob`. The folder holds the query's checkpoint and its output
tables, whose commits are numbered by micro-batch id. A job restarted on the same folder resumes
with exactly-once semantics.

No job sets a watermark, because lines can arrive days late and must still be counted. State
therefore grows with the number of distinct keys, so use the RocksDB state store on a cluster.
"""
