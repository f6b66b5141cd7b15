"""Readers for landed feeds and validators for raw JSON text."""
