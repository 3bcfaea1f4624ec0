"""Readers of the input tables and the archive, landing, CSV and history sinks."""
