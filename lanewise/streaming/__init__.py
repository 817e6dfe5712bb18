"""Structured Streaming jobs that consume the message topic.

Results are independent of message order, micro-batch boundaries and restarts. No job uses a
watermark, because late messages must never be dropped.

Jobs whose key space grows over time keep state in their own tables, partitioned by period, so old
partitions are only processed when late data arrives for them. Jobs with low key cardinality and no
join use Spark's state store.
"""
