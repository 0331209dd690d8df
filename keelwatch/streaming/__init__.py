"""Structured Streaming jobs that update warehouse tables incrementally.

Events can arrive days or weeks late and some have incorrect timestamps, so any watermark would
drop data, while a state store without one would grow unbounded. The jobs therefore keep their
state in partitioned tables. Each micro-batch is read once and aggregated, its keys are looked up
in the affected date partitions or buckets, and only the changes are appended; existing files are
never rewritten. Spark replays interrupted batches, so every step is idempotent.
"""
