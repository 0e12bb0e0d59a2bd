"""Structured Streaming jobs that process files as they arrive.

Each micro-batch runs through the same plans as the batch jobs and is committed to a store together
with its batch ID. The sensor streams keep their working state (device rules, counters and recent
reading IDs) in Spark's state store. The other streams use their result tables as state, because
they must handle arbitrarily late data.
"""
