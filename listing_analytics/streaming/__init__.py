"""Structured Streaming jobs over the tip message stream and landed business lines.

Every job runs with a checkpoint folder, so a stopped job restarts where it
left off, and writes each micro-batch to a folder named after the batch id,
so a replayed batch replaces its own output instead of adding to it.
"""
