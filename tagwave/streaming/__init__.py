"""Structured Streaming jobs.

Each job reads a stream (Kafka, or a folder of captured files for replay),
keeps its running state in Spark's state store under a checkpoint, and
publishes through ``foreachBatch`` into per-batch folders: a retried batch
overwrites its own folder, so output is exactly-once even though the sink
call is at-least-once. Readers take the latest version of each key.
"""
