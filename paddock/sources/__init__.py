"""Readers of the landed tables and raw files, and JSON Lines sinks."""
