"""Structured Streaming jobs: continuous ingest, hourly maxima, view refresh and archive replay.

Each job reads landed files as a stream, keeps its progress in a checkpoint
folder and writes through ``foreachBatch`` with writers that skip what a
previous attempt already stored, so a retried or restarted batch neither
loses nor doubles rows. Each one's final result equals its batch
counterpart.
"""
