"""Structured Streaming jobs over the warehouse feeds.

Sources are file streams over the raw tables.  Sinks write one folder per
micro-batch id, so a batch replayed after a restart replaces its own output
instead of duplicating it, and the checkpoint tracks which input was done.
"""
