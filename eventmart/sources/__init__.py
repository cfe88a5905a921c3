"""Declared-schema readers and table, CSV and mart sinks."""
