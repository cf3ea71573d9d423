"""Readers of the input tables and delivered files, and the table sinks."""
