"""Structured Streaming jobs that incrementally update tables as observations and result files arrive.

Records may arrive days late and must still be included, so no watermark can bound the state. Unbounded
state is therefore stored in the output tables, partitioned by day or week, and each micro-batch reads and
overwrites only the affected partitions.
"""
