"""Structured Streaming jobs over landing folders.

Every job keeps its progress in a checkpoint folder, so stopping it and
starting it again with the same checkpoint neither loses nor repeats input.
Sinks are either Spark's exactly-once file sink or idempotent per-batch
overwrites, so a replayed micro-batch writes the same result again.
"""
