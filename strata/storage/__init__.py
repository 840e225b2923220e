"""Sinks: dated partitions, table notes, job progress markers and retention."""
