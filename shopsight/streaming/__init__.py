"""Structured Streaming versions of the daily jobs.

Each job reads its input as a stream of files, keeps its state in Spark's
state store under a checkpoint location, and writes through an idempotent or
exactly-once sink, so a job stopped at any point and restarted from the same
checkpoint ends with the same result as an uninterrupted run. For large state
(one entry per customer or per review id) configure the RocksDB state store
provider on the cluster.
"""
