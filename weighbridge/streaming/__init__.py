"""Structured Streaming jobs: continuous ingest and running aggregates.

Each job reads a file stream with an explicit schema and keeps its progress
in a checkpoint. Sinks written from ``foreachBatch`` are idempotent, so a
batch replayed after a failure writes nothing twice.
"""
