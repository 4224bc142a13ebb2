"""Readers and writers: stored tables, landed responses, the raw archive, view outputs."""
