"""Structured Streaming jobs: cleaner, per-batch reports with a durable lookup,
event-time minute metrics, daily users and the table loader.

Sources are streaming frames with the raw-topic columns (Kafka or files);
every job is checkpointed and replays a micro-batch to the same output.
"""
