"""Checkpointed Structured Streaming jobs.

A *delivery* is one streaming micro-batch. A *batch* is the unit in which the lake drops late and
duplicate events. On Kafka the two are the same. An archived topic has its own batch IDs, so a
micro-batch may contain several batches or only part of one.
"""
