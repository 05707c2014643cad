"""Structured Streaming jobs that incrementally update tables as bars and files arrive.

Bars may arrive arbitrarily late, so no watermark could evict state from Spark's state store. Each
job uses its output table as state instead, and rewrites only the partitions a batch affects.

Jobs resume from their checkpoints, and replaying a batch after a restart is idempotent. A table is
tied to its checkpoint: to start from scratch, give the job a new location for both.
"""
