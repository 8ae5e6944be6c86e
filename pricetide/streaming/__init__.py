"""Structured Streaming jobs that process price update messages.

Corrections arrive up to a year late and messages can be redelivered at any time, so no watermark
could safely evict state. The jobs store state in partitioned warehouse tables instead, and each
micro-batch reads only the affected partitions. Spark may retry a micro-batch after a failure, so
every job is idempotent.
"""
