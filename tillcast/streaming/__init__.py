"""Structured Streaming jobs that update tables incrementally.

Running aggregates are kept in Spark's state store. Each micro-batch emits only the updated aggregates, and the job
rewrites the affected table partitions. Order lines can arrive months late and must all be counted, so no job drops rows
behind a watermark. State is stored in RocksDB, so a closed month uses no memory until a late-arriving line updates it.
"""
