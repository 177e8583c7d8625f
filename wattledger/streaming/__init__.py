"""Structured Streaming jobs that incrementally update the lakehouse.

Late readings must never be dropped, so these streams do not use watermarks. History that would
cause unbounded state store growth is kept in partitioned tables instead. Every micro-batch writes
idempotently, so at-least-once processing produces exactly-once results.
"""
