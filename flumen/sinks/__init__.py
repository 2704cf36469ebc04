"""Sinks: text lines and archives, cell tables, topic logs and batch tables."""
