"""Reusable DataFrame operators: keyed latest record, line de-duplication,
top-k per group, graph iterations and spatial joins."""
