"""Spark jobs for business listings and the short tips users write about them.

The package loads landed business and tip records into typed tables, keeps
the latest record per key, validates raw JSON lines and stream messages, and
builds reports and analytics (rankings, word statistics, geography, graphs and
models) with DataFrame operations that Catalyst can optimise.
"""

__all__ = ["schemas", "tables", "session"]
